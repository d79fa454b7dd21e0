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
)
SELECT metric, CAST(class AS INTEGER) AS class, label FROM labels
