WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY league_id, team, date, comp ORDER BY scraped_at DESC, row_index DESC,
                venue DESC NULLS LAST, result DESC NULLS LAST, season DESC NULLS LAST) AS rn
        FROM match_log) WHERE rn = 1
), lg AS (
    SELECT c.* FROM cur c JOIN leagues l ON c.league_id = l.league_id AND c.comp = l.league_name
)
SELECT league_id, season, CAST(count(*) AS BIGINT) AS n,
    count_if(result = 'W') / count(*) AS home_win_share,
    count_if(result = 'D') / count(*) AS home_draw_share,
    count_if(result = 'L') / count(*) AS home_loss_share
FROM lg WHERE venue = 'Home' AND result IN ('W', 'D', 'L')
GROUP BY league_id, season
