SELECT date AS date_text, CAST(isodow(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END) - 1 AS INTEGER) AS day_code,
    CASE WHEN count(DISTINCT day) = 1 AND count(day) = count(*) THEN min(day) END AS day_name
FROM match_log GROUP BY date HAVING CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END IS NOT NULL
