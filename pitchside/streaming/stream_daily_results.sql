WITH u AS (SELECT DISTINCT ON (update_id) * FROM match_updates),
t AS (
    SELECT * FROM u
    WHERE NOT coalesce(scraped_at > CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                             THEN TRY_CAST(date AS DATE) END AS TIMESTAMP) + INTERVAL 14 DAY, false)
)
SELECT league_id, date,
    CAST(count_if(result = 'W') AS BIGINT) AS wins,
    CAST(count_if(result = 'D') AS BIGINT) AS draws,
    CAST(count_if(result = 'L') AS BIGINT) AS losses,
    CAST(count_if(result IS NULL OR result NOT IN ('W', 'D', 'L')) AS BIGINT) AS unknown
FROM t GROUP BY league_id, date
