WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY league_id, team, date, comp ORDER BY scraped_at DESC, row_index DESC,
                gf DESC NULLS LAST, sh DESC NULLS LAST, sot DESC NULLS LAST, season DESC NULLS LAST) AS rn
        FROM match_log) WHERE rn = 1
), lg AS (
    SELECT c.* FROM cur c JOIN leagues l ON c.league_id = l.league_id AND c.comp = l.league_name
)
SELECT league_id, season, team, CAST(count(*) AS BIGINT) AS n,
    sum(gf) AS goals, sum(sh) AS shots, sum(sot) AS on_target,
    CASE WHEN sum(sh) <> 0 THEN sum(gf) / sum(sh) END AS goals_per_shot,
    CASE WHEN sum(sot) <> 0 THEN sum(gf) / sum(sot) END AS goals_per_on_target
FROM lg
WHERE gf IS NOT NULL AND sh IS NOT NULL AND sot IS NOT NULL
  AND NOT isnan(gf) AND NOT isnan(sh) AND NOT isnan(sot)
GROUP BY league_id, season, team
