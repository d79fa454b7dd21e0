WITH prepared AS (
    SELECT * EXCLUDE (geo_shape, geo_point)
    FROM commune_energy
    WHERE COLUMNS(* EXCLUDE (geo_shape, geo_point)) IS NOT NULL
      AND NOT isnan(COLUMNS('^(res_|pro_|agri_|ind_|ter_|other_|population$|collective_pct$|main_residence_pct$|surface_|age_|heating_pct$)'))
),
yearly AS (
    SELECT year,
        CAST(sum(CAST(res_sites AS DECIMAL(38,9))) AS DOUBLE) AS res_sites,
        CAST(sum(CAST(res_total_mwh AS DECIMAL(38,9))) AS DOUBLE) AS res_total,
        CAST(sum(CAST(pro_sites AS DECIMAL(38,9))) AS DOUBLE) AS pro_sites,
        CAST(sum(CAST(pro_total_mwh AS DECIMAL(38,9))) AS DOUBLE) AS pro_total,
        CAST(sum(CAST(agri_sites AS DECIMAL(38,9))) AS DOUBLE) AS agri_sites,
        CAST(sum(CAST(agri_total_mwh AS DECIMAL(38,9))) AS DOUBLE) AS agri_total,
        CAST(sum(CAST(ind_sites AS DECIMAL(38,9))) AS DOUBLE) AS ind_sites,
        CAST(sum(CAST(ind_total_mwh AS DECIMAL(38,9))) AS DOUBLE) AS ind_total,
        CAST(sum(CAST(ter_sites AS DECIMAL(38,9))) AS DOUBLE) AS ter_sites,
        CAST(sum(CAST(ter_total_mwh AS DECIMAL(38,9))) AS DOUBLE) AS ter_total,
        CAST(sum(CAST(other_sites AS DECIMAL(38,9))) AS DOUBLE) AS other_sites,
        CAST(sum(CAST(other_total_mwh AS DECIMAL(38,9))) AS DOUBLE) AS other_total
    FROM prepared
    GROUP BY year
)
SELECT year, 'Résidentiel' AS sector, res_sites AS sites, res_total AS total_mwh, CASE WHEN res_sites <> 0 THEN res_total / res_sites END AS mwh_per_site FROM yearly
UNION ALL SELECT year, 'Professionnel', pro_sites, pro_total, CASE WHEN pro_sites <> 0 THEN pro_total / pro_sites END FROM yearly
UNION ALL SELECT year, 'Agriculture', agri_sites, agri_total, CASE WHEN agri_sites <> 0 THEN agri_total / agri_sites END FROM yearly
UNION ALL SELECT year, 'Industrie', ind_sites, ind_total, CASE WHEN ind_sites <> 0 THEN ind_total / ind_sites END FROM yearly
UNION ALL SELECT year, 'Tertiaire', ter_sites, ter_total, CASE WHEN ter_sites <> 0 THEN ter_total / ter_sites END FROM yearly
UNION ALL SELECT year, 'Autres', other_sites, other_total, CASE WHEN other_sites <> 0 THEN other_total / other_sites END FROM yearly
