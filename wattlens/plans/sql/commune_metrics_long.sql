WITH prepared AS (
    SELECT * EXCLUDE (geo_shape, geo_point)
    FROM commune_energy
    WHERE COLUMNS(* EXCLUDE (geo_shape, geo_point)) IS NOT NULL
      AND NOT isnan(COLUMNS('^(res_|pro_|agri_|ind_|ter_|other_|population$|collective_pct$|main_residence_pct$|surface_|age_|heating_pct$)'))
),
served AS (
    SELECT *,
        CASE
            WHEN abs(greatest(surface_1, surface_2 + surface_3 + surface_4 + surface_5, surface_6) - surface_1) < 0.01 THEN 0
            WHEN abs(greatest(surface_1, surface_2 + surface_3 + surface_4 + surface_5, surface_6) - (surface_2 + surface_3 + surface_4 + surface_5)) < 0.01 THEN 1
            ELSE 2 END AS surface_ord,
        CASE
            WHEN abs(greatest(age_1 + age_2 + age_3, age_4 + age_5 + age_6, age_7) - (age_1 + age_2 + age_3)) < 0.01 THEN 0
            WHEN abs(greatest(age_1 + age_2 + age_3, age_4 + age_5 + age_6, age_7) - (age_4 + age_5 + age_6)) < 0.01 THEN 1
            ELSE 2 END AS age_ord
    FROM prepared
    WHERE res_sites <> 0
),
means AS (
    SELECT commune_code, CAST(sum(CAST(res_avg_mwh AS DECIMAL(38,12))) AS DOUBLE) / count(*) AS mean_res_mwh
    FROM served
    GROUP BY commune_code
),
latest AS (
    SELECT commune_code, collective_pct, heating_pct, population, surface_ord, age_ord
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY commune_code
            ORDER BY year DESC, collective_pct DESC, heating_pct DESC, population DESC, surface_ord DESC, age_ord DESC
        ) AS rn
        FROM served
    )
    WHERE rn = 1
),
communes AS (
    SELECT m.commune_code, m.mean_res_mwh, l.collective_pct, l.surface_ord, l.age_ord, l.heating_pct, l.population
    FROM means m JOIN latest l USING (commune_code)
),
metrics AS (
    SELECT commune_code, 'conso' AS metric, mean_res_mwh AS value FROM communes
    UNION ALL SELECT commune_code, 'housing', collective_pct FROM communes
    UNION ALL SELECT commune_code, 'heating', heating_pct FROM communes
    UNION ALL SELECT commune_code, 'population', population FROM communes
)
SELECT commune_code, metric, value FROM metrics
