SELECT date_text, CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_text AS DATE) END AS match_date, CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_text AS DATE) END IS NOT NULL AS valid
FROM (SELECT DISTINCT date AS date_text FROM match_log)
