WITH ev AS (SELECT DISTINCT * FROM events)
SELECT event_id, user_id, ts, value,
    CASE WHEN count(CASE WHEN isfinite(value) THEN value END) OVER w = 3
         THEN avg(CASE WHEN isfinite(value) THEN value END) OVER w END AS value_rolling
FROM ev
WINDOW w AS (PARTITION BY user_id ORDER BY ts NULLS LAST, event_id NULLS LAST, value NULLS FIRST ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
