WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY league_id, team, date, comp ORDER BY scraped_at DESC, row_index DESC,
                season DESC NULLS LAST) AS rn
        FROM match_log) WHERE rn = 1
), lg AS (
    SELECT c.* FROM cur c JOIN leagues l ON c.league_id = l.league_id AND c.comp = l.league_name
)
SELECT lg.league_id, lg.season, lg.team, CAST(count(*) AS BIGINT) AS n_rows,
    CAST(2 * (any_value(l.n_teams) - 1) AS BIGINT) AS expected,
    CAST(2 * (any_value(l.n_teams) - 1) - count(*) AS BIGINT) AS short
FROM lg LEFT JOIN leagues l ON lg.league_id = l.league_id
GROUP BY lg.league_id, lg.season, lg.team
