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
means AS (
    SELECT
        avg(res) AS res,
        avg(pro) AS pro,
        avg(agri) AS agri,
        avg(ind) AS ind,
        avg(ter) AS ter,
        avg(other) AS other
    FROM averages
),
shares AS (
    SELECT *, res + pro + agri + ind + ter + other AS total, (res IS NOT NULL AND NOT isnan(res) AND NOT isinf(res) AND pro IS NOT NULL AND NOT isnan(pro) AND NOT isinf(pro) AND agri IS NOT NULL AND NOT isnan(agri) AND NOT isinf(agri) AND ind IS NOT NULL AND NOT isnan(ind) AND NOT isinf(ind) AND ter IS NOT NULL AND NOT isnan(ter) AND NOT isinf(ter) AND other IS NOT NULL AND NOT isnan(other) AND NOT isinf(other)) AND (res + pro + agri + ind + ter + other) <> 0 AS ok FROM means
)
SELECT 'Résidentiel' AS sector, CASE WHEN ok THEN round_even(100.0 * res / total, 1) END AS pct FROM shares
UNION ALL SELECT 'Professionnel' AS sector, CASE WHEN ok THEN round_even(100.0 * pro / total, 1) END AS pct FROM shares
UNION ALL SELECT 'Agriculture' AS sector, CASE WHEN ok THEN round_even(100.0 * agri / total, 1) END AS pct FROM shares
UNION ALL SELECT 'Industrie' AS sector, CASE WHEN ok THEN round_even(100.0 * ind / total, 1) END AS pct FROM shares
UNION ALL SELECT 'Tertiaire' AS sector, CASE WHEN ok THEN round_even(100.0 * ter / total, 1) END AS pct FROM shares
UNION ALL SELECT 'Autres' AS sector, CASE WHEN ok THEN round_even(100.0 * other / total, 1) END AS pct FROM shares
