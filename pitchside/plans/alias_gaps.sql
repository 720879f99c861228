WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY league_id, team, date, comp ORDER BY scraped_at DESC, row_index DESC,
                opponent DESC NULLS LAST) AS rn
        FROM match_log) WHERE rn = 1
), lg AS (
    SELECT c.* FROM cur c JOIN leagues l ON c.league_id = l.league_id AND c.comp = l.league_name
), al AS (
    SELECT league_id, team, min(trim(alias)) AS alias FROM team_aliases GROUP BY ALL
), teams AS (
    SELECT lg.league_id, lg.team, al.alias IS NOT NULL AS has_alias, CAST(count(*) AS BIGINT) AS n_rows,
        lower(nfc_normalize(trim(coalesce(al.alias, lg.team)))) AS k
    FROM lg LEFT JOIN al ON lg.league_id = al.league_id AND lg.team = al.team
    GROUP BY ALL
)
SELECT league_id, team, has_alias, n_rows FROM teams t
WHERE NOT EXISTS (
    SELECT 1 FROM lg WHERE lg.league_id = t.league_id AND lower(nfc_normalize(trim(lg.opponent))) = t.k)
