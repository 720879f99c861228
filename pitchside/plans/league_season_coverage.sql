WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY league_id, team, date, comp ORDER BY scraped_at DESC, row_index DESC,
                season DESC NULLS LAST) AS rn
        FROM match_log) WHERE rn = 1
), lg AS (
    SELECT c.* FROM cur c JOIN leagues l ON c.league_id = l.league_id AND c.comp = l.league_name
), ps AS (
    SELECT league_id, season, count(DISTINCT team) AS teams_present, count(*) AS rows_present
    FROM lg GROUP BY ALL
), grid AS (
    SELECT league_id, unnest(range(min(season), max(season) + 1)) AS season FROM ps GROUP BY league_id
)
SELECT g.league_id, CAST(g.season AS INTEGER) AS season,
    CAST(coalesce(ps.teams_present, 0) AS BIGINT) AS teams_present,
    CAST(coalesce(ps.rows_present, 0) AS BIGINT) AS rows_present,
    CAST(l.n_teams AS BIGINT) AS teams_expected,
    CAST(l.n_teams * 2 * (l.n_teams - 1) AS BIGINT) AS rows_expected
FROM grid g LEFT JOIN ps ON g.league_id = ps.league_id AND g.season = ps.season
LEFT JOIN leagues l ON g.league_id = l.league_id
