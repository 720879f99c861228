WITH u AS (SELECT DISTINCT ON (update_id) * FROM match_updates),
v AS (
    SELECT row_index, date, time, comp, round, day, venue, result, gf, ga, opponent, xg, xga, poss, attendance, captain, formation, referee, match_report, notes, sh, sot, dist, fk, pk, pkatt, season, team, league_id, scraped_at, 0 AS src, CAST(NULL AS BIGINT) AS update_id FROM match_log
    UNION ALL
    SELECT row_index, date, time, comp, round, day, venue, result, gf, ga, opponent, xg, xga, poss, attendance, captain, formation, referee, match_report, notes, sh, sot, dist, fk, pk, pkatt, season, team, league_id, scraped_at, 1 AS src, update_id FROM u
)
SELECT row_index, date, time, comp, round, day, venue, result, gf, ga, opponent, xg, xga, poss, attendance, captain, formation, referee, match_report, notes, sh, sot, dist, fk, pk, pkatt, season, team, league_id, scraped_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY league_id, team, date, comp
        ORDER BY scraped_at DESC, src DESC, update_id DESC NULLS LAST, row_index DESC,
            time DESC NULLS LAST, round DESC NULLS LAST, day DESC NULLS LAST, venue DESC NULLS LAST, result DESC NULLS LAST, gf DESC NULLS LAST, ga DESC NULLS LAST, opponent DESC NULLS LAST, xg DESC NULLS LAST, xga DESC NULLS LAST, poss DESC NULLS LAST, attendance DESC NULLS LAST, captain DESC NULLS LAST, formation DESC NULLS LAST, referee DESC NULLS LAST, match_report DESC NULLS LAST, notes DESC NULLS LAST, sh DESC NULLS LAST, sot DESC NULLS LAST, dist DESC NULLS LAST, fk DESC NULLS LAST, pk DESC NULLS LAST, pkatt DESC NULLS LAST, season DESC NULLS LAST) AS rn
    FROM v)
WHERE rn = 1
