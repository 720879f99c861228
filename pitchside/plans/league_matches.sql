WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY league_id, team, date, comp ORDER BY scraped_at DESC, row_index DESC,
                time DESC NULLS LAST, round DESC NULLS LAST, venue DESC NULLS LAST, result DESC NULLS LAST, gf DESC NULLS LAST, ga DESC NULLS LAST, opponent DESC NULLS LAST, season DESC NULLS LAST) AS rn
        FROM match_log) WHERE rn = 1
), lg AS (
    SELECT c.* FROM cur c JOIN leagues l ON c.league_id = l.league_id AND c.comp = l.league_name
)
SELECT row_index, date, time, comp, round, venue, result, opponent, gf, ga, season, team, league_id, scraped_at
FROM lg
