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
),
modes_long AS (
    SELECT conso_class, factor, level
    FROM (SELECT *, row_number() OVER (PARTITION BY conso_class, factor ORDER BY n DESC, level) AS rn FROM factor_counts)
    WHERE rn = 1
),
modes AS (
    SELECT conso_class,
        max(level) FILTER (WHERE factor = 'housing') AS housing,
        max(level) FILTER (WHERE factor = 'surface') AS surface,
        max(level) FILTER (WHERE factor = 'age') AS age,
        max(level) FILTER (WHERE factor = 'heating') AS heating,
        max(level) FILTER (WHERE factor = 'population') AS population
    FROM modes_long
    GROUP BY conso_class
),
labels AS (
    SELECT metric, 0 AS class, 'Conso très basse(<' || (CASE WHEN (CASE WHEN regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) = '-0' THEN '0' ELSE (CASE WHEN regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) END) || 'MWh)' AS label FROM cuts WHERE metric = 'conso'
    UNION ALL SELECT metric, 1, 'Conso basse(>=' || (CASE WHEN (CASE WHEN regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) = '-0' THEN '0' ELSE (CASE WHEN regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) END) || ',<' || (CASE WHEN (CASE WHEN regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) = '-0' THEN '0' ELSE (CASE WHEN regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) END) || 'MWh)' FROM cuts WHERE metric = 'conso'
    UNION ALL SELECT metric, 2, 'Conso modérée(>=' || (CASE WHEN (CASE WHEN regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) = '-0' THEN '0' ELSE (CASE WHEN regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) END) || ',<' || (CASE WHEN (CASE WHEN regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) = '-0' THEN '0' ELSE (CASE WHEN regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) END) || 'MWh)' FROM cuts WHERE metric = 'conso'
    UNION ALL SELECT metric, 3, 'Conso élevée(>=' || (CASE WHEN (CASE WHEN regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) = '-0' THEN '0' ELSE (CASE WHEN regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) END) || 'MWh)' FROM cuts WHERE metric = 'conso'
    UNION ALL SELECT metric, 0, 'Taux logements coll. très bas(<' || (CASE WHEN (CASE WHEN regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) = '-0' THEN '0' ELSE (CASE WHEN regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) END) || '%)' FROM cuts WHERE metric = 'housing'
    UNION ALL SELECT metric, 1, 'Taux logements coll. bas(>=' || (CASE WHEN (CASE WHEN regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) = '-0' THEN '0' ELSE (CASE WHEN regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) END) || ',<' || (CASE WHEN (CASE WHEN regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) = '-0' THEN '0' ELSE (CASE WHEN regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) END) || '%)' FROM cuts WHERE metric = 'housing'
    UNION ALL SELECT metric, 2, 'Taux logements coll. moyen(>=' || (CASE WHEN (CASE WHEN regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) = '-0' THEN '0' ELSE (CASE WHEN regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) END) || ',<' || (CASE WHEN (CASE WHEN regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) = '-0' THEN '0' ELSE (CASE WHEN regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) END) || '%)' FROM cuts WHERE metric = 'housing'
    UNION ALL SELECT metric, 3, 'Taux logements coll. élevé(>=' || (CASE WHEN (CASE WHEN regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) = '-0' THEN '0' ELSE (CASE WHEN regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) END) || '%)' FROM cuts WHERE metric = 'housing'
    UNION ALL SELECT metric, 0, 'Taux chauff. électr. très bas(<' || (CASE WHEN (CASE WHEN regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) = '-0' THEN '0' ELSE (CASE WHEN regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) END) || '%)' FROM cuts WHERE metric = 'heating'
    UNION ALL SELECT metric, 1, 'Taux chauff. électr. bas(>=' || (CASE WHEN (CASE WHEN regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) = '-0' THEN '0' ELSE (CASE WHEN regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) END) || ',<' || (CASE WHEN (CASE WHEN regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) = '-0' THEN '0' ELSE (CASE WHEN regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) END) || '%)' FROM cuts WHERE metric = 'heating'
    UNION ALL SELECT metric, 2, 'Taux chauff. électr. moyen(>=' || (CASE WHEN (CASE WHEN regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) = '-0' THEN '0' ELSE (CASE WHEN regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) END) || ',<' || (CASE WHEN (CASE WHEN regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) = '-0' THEN '0' ELSE (CASE WHEN regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) END) || '%)' FROM cuts WHERE metric = 'heating'
    UNION ALL SELECT metric, 3, 'Taux chauff. électr. élevé(>=' || (CASE WHEN (CASE WHEN regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) = '-0' THEN '0' ELSE (CASE WHEN regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_3, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) END) || '%)' FROM cuts WHERE metric = 'heating'
    UNION ALL SELECT metric, 0, 'Nb habitants bas(<' || (CASE WHEN (CASE WHEN regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) = '-0' THEN '0' ELSE (CASE WHEN regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) END) || ')' FROM cuts WHERE metric = 'population'
    UNION ALL SELECT metric, 1, 'Nb habitants moyen(>=' || (CASE WHEN (CASE WHEN regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) = '-0' THEN '0' ELSE (CASE WHEN regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_1, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) END) || ',<' || (CASE WHEN (CASE WHEN regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) = '-0' THEN '0' ELSE (CASE WHEN regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) END) || ')' FROM cuts WHERE metric = 'population'
    UNION ALL SELECT metric, 2, 'Nb habitants élevé(>=' || (CASE WHEN (CASE WHEN regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) = '-0' THEN '0' ELSE (CASE WHEN regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) LIKE '%.%' THEN rtrim(rtrim(regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0), '0'), '.') ELSE regexp_extract(CAST(CAST(round(cut_2, 10) AS DECIMAL(38,10)) AS VARCHAR), '^-?[0-9]+(\.[0-9]{0,2})?', 0) END) END) || ')' FROM cuts WHERE metric = 'population'
),
profiles AS (
    SELECT
        (SELECT label FROM labels WHERE metric = 'conso' AND class = m.conso_class) AS conso_class,
        (SELECT label FROM labels WHERE metric = 'housing' AND class = m.housing) AS housing,
        list_extract(['Surfaces petites(<30m2)', 'Surfaces moyennes(>=30,<100m2)', 'Surfaces larges(>=100m2)'], m.surface + 1) AS surface,
        list_extract(['Résidences anciennes(<=1970)', 'Résidences âge moyen(>1970, <=2010)', 'Résidences récentes(>2010)'], m.age + 1) AS age,
        (SELECT label FROM labels WHERE metric = 'heating' AND class = m.heating) AS heating,
        (SELECT label FROM labels WHERE metric = 'population' AND class = m.population) AS population
    FROM modes m
),
profile_lines AS (
    SELECT CAST((numbered.i - 1) * 6 + r.j AS INTEGER) AS line_number, list_extract(numbered.lines, r.j) AS text
    FROM (
        SELECT row_number() OVER (ORDER BY conso_class) AS i,
            [conso_class || chr(9), chr(9) || housing, chr(9) || surface, chr(9) || age, chr(9) || heating, chr(9) || population] AS lines
        FROM profiles
    ) AS numbered, range(1, 7) AS r(j)
),
averages AS (
    SELECT commune_code, year, department_code,
        res_avg_mwh AS res, pro_avg_mwh AS pro,
        CASE WHEN agri_sites <> 0 THEN agri_total_mwh / agri_sites WHEN agri_total_mwh > 0 THEN 'inf'::DOUBLE WHEN agri_total_mwh < 0 THEN '-inf'::DOUBLE END AS agri,
        CASE WHEN ind_sites <> 0 THEN ind_total_mwh / ind_sites WHEN ind_total_mwh > 0 THEN 'inf'::DOUBLE WHEN ind_total_mwh < 0 THEN '-inf'::DOUBLE END AS ind,
        CASE WHEN ter_sites <> 0 THEN ter_total_mwh / ter_sites WHEN ter_total_mwh > 0 THEN 'inf'::DOUBLE WHEN ter_total_mwh < 0 THEN '-inf'::DOUBLE END AS ter,
        CASE WHEN other_sites <> 0 THEN other_total_mwh / other_sites WHEN other_total_mwh > 0 THEN 'inf'::DOUBLE WHEN other_total_mwh < 0 THEN '-inf'::DOUBLE END AS other
    FROM prepared
),
dominant AS (
    SELECT commune_code, year, department_code,
        CASE greatest(res, pro, agri, ind, ter, other)
            WHEN res THEN 0 WHEN pro THEN 1 WHEN agri THEN 2 WHEN ind THEN 3 WHEN ter THEN 4 WHEN other THEN 5
        END AS sector_idx
    FROM averages
),
counts AS (
    SELECT department_code,
        (count(*) FILTER (WHERE sector_idx = 0))::BIGINT AS res_n,
        (count(*) FILTER (WHERE sector_idx = 1))::BIGINT AS pro_n,
        (count(*) FILTER (WHERE sector_idx = 2))::BIGINT AS agri_n,
        (count(*) FILTER (WHERE sector_idx = 3))::BIGINT AS ind_n,
        (count(*) FILTER (WHERE sector_idx = 4))::BIGINT AS ter_n,
        (count(*) FILTER (WHERE sector_idx = 5))::BIGINT AS other_n
    FROM dominant
    GROUP BY department_code
),
tops AS (
    SELECT department_code,
        list_extract(['Résidentiel', 'Professionnel', 'Agriculture', 'Industrie', 'Tertiaire', 'Autres'], idx + 1) AS sector,
        list_extract([res_n, pro_n, agri_n, ind_n, ter_n, other_n], idx + 1) AS n
    FROM (
        SELECT *, CASE greatest(res_n, pro_n, agri_n, ind_n, ter_n, other_n)
            WHEN res_n THEN 0 WHEN pro_n THEN 1 WHEN agri_n THEN 2 WHEN ind_n THEN 3 WHEN ter_n THEN 4 ELSE 5 END AS idx
        FROM counts
    )
),
leaders AS (
    SELECT sector, department_code, n
    FROM (
        SELECT *, row_number() OVER (PARTITION BY sector ORDER BY n DESC, department_code) AS rn
        FROM tops
    )
    WHERE rn = 1
),
sector_lines AS (
SELECT CAST(row_number() OVER (ORDER BY sector) AS INTEGER) AS line_number,
    sector || chr(9) || 'Département ' || department_code || ' (' || CAST(n AS VARCHAR) || ')' AS text
FROM leaders
)
SELECT 'sector' AS report, line_number, text FROM sector_lines
UNION ALL
SELECT 'profiles' AS report, line_number, text FROM profile_lines
