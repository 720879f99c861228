WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY league_id, team, date, comp ORDER BY scraped_at DESC, row_index DESC,
                venue DESC NULLS LAST) AS rn
        FROM match_log) WHERE rn = 1
), lg AS (
    SELECT c.* FROM cur c JOIN leagues l ON c.league_id = l.league_id AND c.comp = l.league_name
), counts AS (SELECT venue, CAST(count(*) AS BIGINT) AS n FROM lg GROUP BY venue),
codes AS (SELECT venue, CAST(row_number() OVER (ORDER BY encode(venue)) - 1 AS INTEGER) AS code
          FROM counts WHERE venue IS NOT NULL)
SELECT c.venue, coalesce(codes.code, -1) AS code, c.n FROM counts c LEFT JOIN codes ON c.venue = codes.venue
