WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY league_id, team, date, comp ORDER BY scraped_at DESC, row_index DESC,
                result DESC NULLS LAST, gf DESC NULLS LAST, ga DESC NULLS LAST, notes DESC NULLS LAST) AS rn
        FROM match_log) WHERE rn = 1
), lg AS (
    SELECT c.* FROM cur c JOIN leagues l ON c.league_id = l.league_id AND c.comp = l.league_name
)
SELECT league_id, team, date, comp, result, gf, ga, notes FROM cur
WHERE gf IS NOT NULL AND ga IS NOT NULL AND result IS NOT NULL
  AND result <> CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END
  AND NOT coalesce(lower(notes) LIKE '%penalties%', false)
