SELECT time, CASE WHEN regexp_matches(regexp_replace(time, ':.+', ''), '^\s*[+-]?[0-9]+\s*$')
                  THEN TRY_CAST(trim(regexp_replace(time, ':.+', '')) AS INTEGER) END AS hour
FROM (SELECT DISTINCT time FROM match_log WHERE time IS NOT NULL)
