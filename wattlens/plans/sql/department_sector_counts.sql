WITH prepared AS (
    SELECT * EXCLUDE (geo_shape, geo_point)
    FROM commune_energy
    WHERE COLUMNS(* EXCLUDE (geo_shape, geo_point)) IS NOT NULL
      AND NOT isnan(COLUMNS('^(res_|pro_|agri_|ind_|ter_|other_|population$|collective_pct$|main_residence_pct$|surface_|age_|heating_pct$)'))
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
)
SELECT * FROM counts
