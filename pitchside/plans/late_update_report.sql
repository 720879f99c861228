WITH u AS (SELECT DISTINCT ON (update_id) * FROM match_updates),
l AS (
    SELECT league_id,
        CAST(floor(date_diff('microsecond',
            CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS TIMESTAMP),
            scraped_at) / 86400000000) AS INTEGER) AS lag
    FROM u
)
SELECT league_id, CAST(count(*) AS BIGINT) AS n, max(lag) AS max_lag_days,
    CAST(count_if(lag > 14) AS BIGINT) AS late
FROM l GROUP BY league_id
