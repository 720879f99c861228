WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY league_id, team, date, comp ORDER BY scraped_at DESC, row_index DESC,
                opponent DESC NULLS LAST) AS rn
        FROM match_log) WHERE rn = 1
), lg AS (
    SELECT c.* FROM cur c JOIN leagues l ON c.league_id = l.league_id AND c.comp = l.league_name
), counts AS (SELECT opponent, CAST(count(*) AS BIGINT) AS n FROM lg GROUP BY opponent),
codes AS (SELECT opponent, CAST(row_number() OVER (ORDER BY encode(opponent)) - 1 AS INTEGER) AS code
          FROM counts WHERE opponent IS NOT NULL)
SELECT c.opponent, coalesce(codes.code, -1) AS code, c.n FROM counts c LEFT JOIN codes ON c.opponent = codes.opponent
