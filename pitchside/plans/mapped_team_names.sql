WITH al AS (
    SELECT league_id, team, min(trim(alias)) AS alias, count(DISTINCT trim(alias)) > 1 AS conflicted
    FROM team_aliases GROUP BY ALL
), teams AS (SELECT DISTINCT league_id, team FROM match_log)
SELECT t.league_id, t.team, coalesce(al.alias, t.team) AS new_team, coalesce(al.conflicted, false) AS conflicted
FROM teams t LEFT JOIN al ON t.league_id = al.league_id AND t.team = al.team
