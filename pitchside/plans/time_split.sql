WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY league_id, team, date, comp ORDER BY scraped_at DESC, row_index DESC) AS rn
        FROM match_log) WHERE rn = 1
), lg AS (
    SELECT c.* FROM cur c JOIN leagues l ON c.league_id = l.league_id AND c.comp = l.league_name
)
SELECT league_id, team, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS date,
    CASE WHEN CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END < DATE '2022-01-01' THEN 'train'
         WHEN CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END > DATE '2022-01-01' THEN 'test' END AS split
FROM lg WHERE CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END IS NOT NULL
