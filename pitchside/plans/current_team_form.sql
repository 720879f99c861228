WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY league_id, team, date, comp ORDER BY scraped_at DESC, row_index DESC,
                gf DESC NULLS LAST, ga DESC NULLS LAST, sh DESC NULLS LAST, sot DESC NULLS LAST, dist DESC NULLS LAST, fk DESC NULLS LAST, pk DESC NULLS LAST, pkatt DESC NULLS LAST) AS rn
        FROM match_log) WHERE rn = 1
), lg AS (
    SELECT c.* FROM cur c JOIN leagues l ON c.league_id = l.league_id AND c.comp = l.league_name
), last3 AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY league_id, team ORDER BY date DESC) AS rn FROM lg)
    WHERE rn <= 3
)
SELECT league_id, team, max(date) AS last_date,
    CASE WHEN count(CASE WHEN isfinite(gf) THEN gf END) = 3 THEN avg(CASE WHEN isfinite(gf) THEN gf END) END AS gf_form,
    CASE WHEN count(CASE WHEN isfinite(ga) THEN ga END) = 3 THEN avg(CASE WHEN isfinite(ga) THEN ga END) END AS ga_form,
    CASE WHEN count(CASE WHEN isfinite(sh) THEN sh END) = 3 THEN avg(CASE WHEN isfinite(sh) THEN sh END) END AS sh_form,
    CASE WHEN count(CASE WHEN isfinite(sot) THEN sot END) = 3 THEN avg(CASE WHEN isfinite(sot) THEN sot END) END AS sot_form,
    CASE WHEN count(CASE WHEN isfinite(dist) THEN dist END) = 3 THEN avg(CASE WHEN isfinite(dist) THEN dist END) END AS dist_form,
    CASE WHEN count(CASE WHEN isfinite(fk) THEN fk END) = 3 THEN avg(CASE WHEN isfinite(fk) THEN fk END) END AS fk_form,
    CASE WHEN count(CASE WHEN isfinite(pk) THEN pk END) = 3 THEN avg(CASE WHEN isfinite(pk) THEN pk END) END AS pk_form,
    CASE WHEN count(CASE WHEN isfinite(pkatt) THEN pkatt END) = 3 THEN avg(CASE WHEN isfinite(pkatt) THEN pkatt END) END AS pkatt_form
FROM last3 GROUP BY league_id, team HAVING count(*) = 3
