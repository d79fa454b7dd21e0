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
),
ranked AS (
    SELECT metric, value,
        row_number() OVER (PARTITION BY metric ORDER BY value) - 1 AS rk,
        count(*) OVER (PARTITION BY metric) AS n,
        CASE WHEN metric = 'population' THEN count(*) OVER (PARTITION BY metric) // 3
             ELSE count(*) OVER (PARTITION BY metric) // 4 END AS q
    FROM metrics
),
cuts AS (
    SELECT metric, min(value) AS min, max(value) AS max,
        max(CASE WHEN rk = q THEN value END) AS cut_1,
        max(CASE WHEN rk = 2 * q THEN value END) AS cut_2,
        CASE WHEN metric = 'population' THEN NULL ELSE max(CASE WHEN rk = 3 * q THEN value END) END AS cut_3
    FROM ranked
    GROUP BY metric
),
classified AS (
    SELECT c.commune_code,
        CAST(CASE WHEN c.mean_res_mwh < kc.cut_1 THEN 0 WHEN c.mean_res_mwh < kc.cut_2 THEN 1 WHEN c.mean_res_mwh < kc.cut_3 THEN 2 ELSE 3 END AS INTEGER) AS conso_class,
        CAST(CASE WHEN c.collective_pct < kh.cut_1 THEN 0 WHEN c.collective_pct < kh.cut_2 THEN 1 WHEN c.collective_pct < kh.cut_3 THEN 2 ELSE 3 END AS INTEGER) AS housing_class,
        CAST(CASE WHEN c.heating_pct < ke.cut_1 THEN 0 WHEN c.heating_pct < ke.cut_2 THEN 1 WHEN c.heating_pct < ke.cut_3 THEN 2 ELSE 3 END AS INTEGER) AS heating_class,
        CAST(CASE WHEN c.population < kp.cut_1 THEN 0 WHEN c.population < kp.cut_2 THEN 1 ELSE 2 END AS INTEGER) AS population_class,
        CAST(c.surface_ord AS INTEGER) AS surface_band,
        CAST(c.age_ord AS INTEGER) AS age_band
    FROM communes c,
        (SELECT * FROM cuts WHERE metric = 'conso') kc,
        (SELECT * FROM cuts WHERE metric = 'housing') kh,
        (SELECT * FROM cuts WHERE metric = 'heating') ke,
        (SELECT * FROM cuts WHERE metric = 'population') kp
),
factor_levels AS (
    SELECT conso_class, 'housing' AS factor, housing_class AS level FROM classified
    UNION ALL SELECT conso_class, 'surface', surface_band FROM classified
    UNION ALL SELECT conso_class, 'age', age_band FROM classified
    UNION ALL SELECT conso_class, 'heating', heating_class FROM classified
    UNION ALL SELECT conso_class, 'population', population_class FROM classified
),
domain AS (
    SELECT 'housing' AS factor, unnest(range(4)) AS level
    UNION ALL SELECT 'surface', unnest(range(3))
    UNION ALL SELECT 'age', unnest(range(3))
    UNION ALL SELECT 'heating', unnest(range(4))
    UNION ALL SELECT 'population', unnest(range(3))
),
factor_counts AS (
    SELECT k.conso_class, d.factor, CAST(d.level AS INTEGER) AS level,
        (SELECT count(*) FROM factor_levels f
         WHERE f.conso_class = k.conso_class AND f.factor = d.factor AND f.level = d.level)::BIGINT AS n
    FROM (SELECT DISTINCT conso_class FROM classified) k, domain d
)
SELECT conso_class, factor, level, n FROM factor_counts
