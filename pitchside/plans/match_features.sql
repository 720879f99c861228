WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY league_id, team, date, comp ORDER BY scraped_at DESC, row_index DESC,
                time DESC NULLS LAST, venue DESC NULLS LAST, result DESC NULLS LAST, opponent DESC NULLS LAST, season DESC NULLS LAST) AS rn
        FROM match_log) WHERE rn = 1
), lg AS (
    SELECT c.* FROM cur c JOIN leagues l ON c.league_id = l.league_id AND c.comp = l.league_name
), vc AS (
    SELECT venue, CAST(row_number() OVER (ORDER BY encode(venue)) - 1 AS INTEGER) AS code
    FROM (SELECT DISTINCT venue FROM lg WHERE venue IS NOT NULL)
), oc AS (
    SELECT opponent, CAST(row_number() OVER (ORDER BY encode(opponent)) - 1 AS INTEGER) AS code
    FROM (SELECT DISTINCT opponent FROM lg WHERE opponent IS NOT NULL)
)
SELECT lg.league_id, lg.team, lg.season, CASE WHEN regexp_full_match(lg.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(lg.date AS DATE) END AS date, lg.opponent, lg.venue, lg.result,
    CAST(lg.result IS NOT DISTINCT FROM 'W' AS INTEGER) AS target,
    coalesce(vc.code, -1) AS venue_code, coalesce(oc.code, -1) AS opp_code,
    CASE WHEN regexp_matches(regexp_replace(lg.time, ':.+', ''), '^\s*[+-]?[0-9]+\s*$')
         THEN TRY_CAST(trim(regexp_replace(lg.time, ':.+', '')) AS INTEGER) END AS hour,
    CAST(isodow(CASE WHEN regexp_full_match(lg.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(lg.date AS DATE) END) - 1 AS INTEGER) AS day_code
FROM lg LEFT JOIN vc ON lg.venue = vc.venue LEFT JOIN oc ON lg.opponent = oc.opponent
