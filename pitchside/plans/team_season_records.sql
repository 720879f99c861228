WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY league_id, team, date, comp ORDER BY scraped_at DESC, row_index DESC,
                result DESC NULLS LAST, gf DESC NULLS LAST, ga DESC NULLS LAST, season DESC NULLS LAST) AS rn
        FROM match_log) WHERE rn = 1
), lg AS (
    SELECT c.* FROM cur c JOIN leagues l ON c.league_id = l.league_id AND c.comp = l.league_name
)
SELECT league_id, season, team,
    CAST(count_if(result IN ('W', 'D', 'L')) AS BIGINT) AS played,
    CAST(count_if(result = 'W') AS BIGINT) AS wins,
    CAST(count_if(result = 'D') AS BIGINT) AS draws,
    CAST(count_if(result = 'L') AS BIGINT) AS losses,
    coalesce(sum(CASE WHEN NOT isnan(gf) THEN gf END), 0.0) AS goals_for,
    coalesce(sum(CASE WHEN NOT isnan(ga) THEN ga END), 0.0) AS goals_against
FROM lg GROUP BY league_id, season, team
