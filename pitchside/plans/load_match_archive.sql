WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY league_id, team, date, comp ORDER BY scraped_at DESC, row_index DESC,
                time DESC NULLS LAST, round DESC NULLS LAST, day DESC NULLS LAST, venue DESC NULLS LAST, result DESC NULLS LAST, gf DESC NULLS LAST, ga DESC NULLS LAST, opponent DESC NULLS LAST, xg DESC NULLS LAST, xga DESC NULLS LAST, poss DESC NULLS LAST, attendance DESC NULLS LAST, captain DESC NULLS LAST, formation DESC NULLS LAST, referee DESC NULLS LAST, match_report DESC NULLS LAST, notes DESC NULLS LAST, sh DESC NULLS LAST, sot DESC NULLS LAST, dist DESC NULLS LAST, fk DESC NULLS LAST, pk DESC NULLS LAST, pkatt DESC NULLS LAST, season DESC NULLS LAST) AS rn
        FROM match_log) WHERE rn = 1
), c AS (
    SELECT * REPLACE (CASE WHEN isfinite(gf) THEN gf END AS gf, CASE WHEN isfinite(ga) THEN ga END AS ga, CASE WHEN isfinite(xg) THEN xg END AS xg, CASE WHEN isfinite(xga) THEN xga END AS xga, CASE WHEN isfinite(poss) THEN poss END AS poss, CASE WHEN isfinite(attendance) THEN attendance END AS attendance, CASE WHEN isfinite(sh) THEN sh END AS sh, CASE WHEN isfinite(sot) THEN sot END AS sot, CASE WHEN isfinite(dist) THEN dist END AS dist, CASE WHEN isfinite(fk) THEN fk END AS fk, CASE WHEN isfinite(pk) THEN pk END AS pk, CASE WHEN isfinite(pkatt) THEN pkatt END AS pkatt),
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS d
    FROM cur
)
SELECT row_index, d AS date, time, comp, round, day, venue, result, gf, ga, opponent, xg, xga, poss, attendance,
    captain, formation, referee, match_report, notes, sh, sot, dist, fk, pk, pkatt, season, team, league_id, scraped_at
FROM c
WHERE d IS NOT NULL
  AND coalesce(venue IN ('Home', 'Away', 'Neutral'), false)
  AND (result IS NULL OR result IN ('W', 'D', 'L'))
  AND NOT coalesce(gf < 0 OR ga < 0 OR sh < 0 OR sot < 0 OR fk < 0 OR pk < 0 OR pkatt < 0, false)
  AND NOT coalesce(sot > sh, false)
  AND NOT coalesce(pk > pkatt, false)
