SELECT CAST(count(*) AS BIGINT) AS n_rows,
    CAST((SELECT count(*) FROM (DESCRIBE match_log)) AS INTEGER) AS n_columns,
    CAST(count(DISTINCT (league_id, season, team)) AS BIGINT) AS n_team_seasons,
    CAST(count(DISTINCT league_id) AS BIGINT) AS n_leagues,
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM match_log)) AS BIGINT) AS n_repeated
FROM match_log
