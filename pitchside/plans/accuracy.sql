WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY league_id, team, date, comp ORDER BY scraped_at DESC, row_index DESC,
                result DESC NULLS LAST, gf DESC NULLS LAST, ga DESC NULLS LAST, sh DESC NULLS LAST, sot DESC NULLS LAST, dist DESC NULLS LAST, fk DESC NULLS LAST, pk DESC NULLS LAST, pkatt DESC NULLS LAST) AS rn
        FROM match_log) WHERE rn = 1
), lg AS (
    SELECT c.* FROM cur c JOIN leagues l ON c.league_id = l.league_id AND c.comp = l.league_name
), roll AS (
    SELECT *,
        CASE WHEN count(CASE WHEN isfinite(gf) THEN gf END) OVER w = 3 THEN avg(CASE WHEN isfinite(gf) THEN gf END) OVER w END AS gf_rolling,
        CASE WHEN count(CASE WHEN isfinite(ga) THEN ga END) OVER w = 3 THEN avg(CASE WHEN isfinite(ga) THEN ga END) OVER w END AS ga_rolling,
        CASE WHEN count(CASE WHEN isfinite(sh) THEN sh END) OVER w = 3 THEN avg(CASE WHEN isfinite(sh) THEN sh END) OVER w END AS sh_rolling,
        CASE WHEN count(CASE WHEN isfinite(sot) THEN sot END) OVER w = 3 THEN avg(CASE WHEN isfinite(sot) THEN sot END) OVER w END AS sot_rolling,
        CASE WHEN count(CASE WHEN isfinite(dist) THEN dist END) OVER w = 3 THEN avg(CASE WHEN isfinite(dist) THEN dist END) OVER w END AS dist_rolling,
        CASE WHEN count(CASE WHEN isfinite(fk) THEN fk END) OVER w = 3 THEN avg(CASE WHEN isfinite(fk) THEN fk END) OVER w END AS fk_rolling,
        CASE WHEN count(CASE WHEN isfinite(pk) THEN pk END) OVER w = 3 THEN avg(CASE WHEN isfinite(pk) THEN pk END) OVER w END AS pk_rolling,
        CASE WHEN count(CASE WHEN isfinite(pkatt) THEN pkatt END) OVER w = 3 THEN avg(CASE WHEN isfinite(pkatt) THEN pkatt END) OVER w END AS pkatt_rolling
    FROM lg
    WINDOW w AS (PARTITION BY league_id, team ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
), scored AS (
    SELECT *, CAST(result IS NOT DISTINCT FROM 'W' AS INTEGER) AS actual,
           CAST(gf_rolling > ga_rolling AS INTEGER) AS predicted
    FROM roll WHERE gf_rolling IS NOT NULL AND ga_rolling IS NOT NULL AND sh_rolling IS NOT NULL AND sot_rolling IS NOT NULL AND dist_rolling IS NOT NULL AND fk_rolling IS NOT NULL AND pk_rolling IS NOT NULL AND pkatt_rolling IS NOT NULL AND TRY_CAST(date AS DATE) > DATE '2022-01-01'
)
SELECT CAST(count(*) AS BIGINT) AS n, CAST(count_if(predicted = actual) AS BIGINT) AS correct,
    CASE WHEN count(*) > 0 THEN count_if(predicted = actual) / count(*) END AS accuracy
FROM scored
