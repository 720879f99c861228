WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY league_id, team, date, comp ORDER BY scraped_at DESC, row_index DESC,
                venue DESC NULLS LAST, result DESC NULLS LAST, gf DESC NULLS LAST, opponent DESC NULLS LAST) AS rn
        FROM match_log) WHERE rn = 1
), lg AS (
    SELECT c.* FROM cur c JOIN leagues l ON c.league_id = l.league_id AND c.comp = l.league_name
), al AS (
    SELECT league_id, team, min(trim(alias)) AS alias FROM team_aliases GROUP BY ALL
), x AS (
    SELECT lg.*, lower(nfc_normalize(trim(coalesce(al.alias, lg.team)))) AS k
    FROM lg LEFT JOIN al ON lg.league_id = al.league_id AND lg.team = al.team
), p AS (
    SELECT x.league_id, x.date, x.team AS team_x, x.opponent AS opponent_x, x.result AS result_x,
        x.venue AS venue_x, x.gf AS gf_x, x.ga AS ga_x,
        y.team AS team_y, y.opponent AS opponent_y, y.result AS result_y,
        y.venue AS venue_y, y.gf AS gf_y, y.ga AS ga_y
    FROM x JOIN lg y ON x.league_id = y.league_id AND x.date = y.date AND x.k = lower(nfc_normalize(trim(y.opponent)))
)
SELECT league_id, date, team_x AS home_team, team_y AS away_team, gf_x AS home_goals, gf_y AS away_goals,
    result_x AS home_result
FROM p WHERE venue_x = 'Home'
