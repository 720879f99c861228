SELECT result, CAST(result IS NOT DISTINCT FROM 'W' AS INTEGER) AS target, CAST(count(*) AS BIGINT) AS n
FROM match_log GROUP BY result
