WITH prepared AS (
    SELECT * EXCLUDE (geo_shape, geo_point)
    FROM commune_energy
    WHERE COLUMNS(* EXCLUDE (geo_shape, geo_point)) IS NOT NULL
      AND NOT isnan(COLUMNS('^(res_|pro_|agri_|ind_|ter_|other_|population$|collective_pct$|main_residence_pct$|surface_|age_|heating_pct$)'))
)
SELECT 'raw' AS stage, 'year' AS "column", 0 AS position, (count(*) FILTER (WHERE year IS NOT NULL))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'commune_name' AS "column", 1 AS position, (count(*) FILTER (WHERE commune_name IS NOT NULL))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'commune_code' AS "column", 2 AS position, (count(*) FILTER (WHERE commune_code IS NOT NULL))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'epci_name' AS "column", 3 AS position, (count(*) FILTER (WHERE epci_name IS NOT NULL))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'epci_code' AS "column", 4 AS position, (count(*) FILTER (WHERE epci_code IS NOT NULL))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'epci_type' AS "column", 5 AS position, (count(*) FILTER (WHERE epci_type IS NOT NULL))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'department_name' AS "column", 6 AS position, (count(*) FILTER (WHERE department_name IS NOT NULL))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'department_code' AS "column", 7 AS position, (count(*) FILTER (WHERE department_code IS NOT NULL))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'region_name' AS "column", 8 AS position, (count(*) FILTER (WHERE region_name IS NOT NULL))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'region_code' AS "column", 9 AS position, (count(*) FILTER (WHERE region_code IS NOT NULL))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'res_sites' AS "column", 10 AS position, (count(*) FILTER (WHERE res_sites IS NOT NULL AND NOT isnan(res_sites)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'res_total_mwh' AS "column", 11 AS position, (count(*) FILTER (WHERE res_total_mwh IS NOT NULL AND NOT isnan(res_total_mwh)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'res_avg_mwh' AS "column", 12 AS position, (count(*) FILTER (WHERE res_avg_mwh IS NOT NULL AND NOT isnan(res_avg_mwh)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'pro_sites' AS "column", 13 AS position, (count(*) FILTER (WHERE pro_sites IS NOT NULL AND NOT isnan(pro_sites)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'pro_total_mwh' AS "column", 14 AS position, (count(*) FILTER (WHERE pro_total_mwh IS NOT NULL AND NOT isnan(pro_total_mwh)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'pro_avg_mwh' AS "column", 15 AS position, (count(*) FILTER (WHERE pro_avg_mwh IS NOT NULL AND NOT isnan(pro_avg_mwh)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'agri_sites' AS "column", 16 AS position, (count(*) FILTER (WHERE agri_sites IS NOT NULL AND NOT isnan(agri_sites)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'agri_total_mwh' AS "column", 17 AS position, (count(*) FILTER (WHERE agri_total_mwh IS NOT NULL AND NOT isnan(agri_total_mwh)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'ind_sites' AS "column", 18 AS position, (count(*) FILTER (WHERE ind_sites IS NOT NULL AND NOT isnan(ind_sites)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'ind_total_mwh' AS "column", 19 AS position, (count(*) FILTER (WHERE ind_total_mwh IS NOT NULL AND NOT isnan(ind_total_mwh)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'ter_sites' AS "column", 20 AS position, (count(*) FILTER (WHERE ter_sites IS NOT NULL AND NOT isnan(ter_sites)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'ter_total_mwh' AS "column", 21 AS position, (count(*) FILTER (WHERE ter_total_mwh IS NOT NULL AND NOT isnan(ter_total_mwh)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'other_sites' AS "column", 22 AS position, (count(*) FILTER (WHERE other_sites IS NOT NULL AND NOT isnan(other_sites)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'other_total_mwh' AS "column", 23 AS position, (count(*) FILTER (WHERE other_total_mwh IS NOT NULL AND NOT isnan(other_total_mwh)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'population' AS "column", 24 AS position, (count(*) FILTER (WHERE population IS NOT NULL AND NOT isnan(population)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'collective_pct' AS "column", 25 AS position, (count(*) FILTER (WHERE collective_pct IS NOT NULL AND NOT isnan(collective_pct)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'main_residence_pct' AS "column", 26 AS position, (count(*) FILTER (WHERE main_residence_pct IS NOT NULL AND NOT isnan(main_residence_pct)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'surface_1' AS "column", 27 AS position, (count(*) FILTER (WHERE surface_1 IS NOT NULL AND NOT isnan(surface_1)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'surface_2' AS "column", 28 AS position, (count(*) FILTER (WHERE surface_2 IS NOT NULL AND NOT isnan(surface_2)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'surface_3' AS "column", 29 AS position, (count(*) FILTER (WHERE surface_3 IS NOT NULL AND NOT isnan(surface_3)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'surface_4' AS "column", 30 AS position, (count(*) FILTER (WHERE surface_4 IS NOT NULL AND NOT isnan(surface_4)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'surface_5' AS "column", 31 AS position, (count(*) FILTER (WHERE surface_5 IS NOT NULL AND NOT isnan(surface_5)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'surface_6' AS "column", 32 AS position, (count(*) FILTER (WHERE surface_6 IS NOT NULL AND NOT isnan(surface_6)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'age_1' AS "column", 33 AS position, (count(*) FILTER (WHERE age_1 IS NOT NULL AND NOT isnan(age_1)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'age_2' AS "column", 34 AS position, (count(*) FILTER (WHERE age_2 IS NOT NULL AND NOT isnan(age_2)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'age_3' AS "column", 35 AS position, (count(*) FILTER (WHERE age_3 IS NOT NULL AND NOT isnan(age_3)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'age_4' AS "column", 36 AS position, (count(*) FILTER (WHERE age_4 IS NOT NULL AND NOT isnan(age_4)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'age_5' AS "column", 37 AS position, (count(*) FILTER (WHERE age_5 IS NOT NULL AND NOT isnan(age_5)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'age_6' AS "column", 38 AS position, (count(*) FILTER (WHERE age_6 IS NOT NULL AND NOT isnan(age_6)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'age_7' AS "column", 39 AS position, (count(*) FILTER (WHERE age_7 IS NOT NULL AND NOT isnan(age_7)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'heating_pct' AS "column", 40 AS position, (count(*) FILTER (WHERE heating_pct IS NOT NULL AND NOT isnan(heating_pct)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'geo_shape' AS "column", 41 AS position, (count(*) FILTER (WHERE geo_shape IS NOT NULL))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'raw' AS stage, 'geo_point' AS "column", 42 AS position, (count(*) FILTER (WHERE geo_point IS NOT NULL))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM commune_energy
UNION ALL SELECT 'prepared' AS stage, 'year' AS "column", 0 AS position, (count(*) FILTER (WHERE year IS NOT NULL))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'commune_name' AS "column", 1 AS position, (count(*) FILTER (WHERE commune_name IS NOT NULL))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'commune_code' AS "column", 2 AS position, (count(*) FILTER (WHERE commune_code IS NOT NULL))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'epci_name' AS "column", 3 AS position, (count(*) FILTER (WHERE epci_name IS NOT NULL))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'epci_code' AS "column", 4 AS position, (count(*) FILTER (WHERE epci_code IS NOT NULL))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'epci_type' AS "column", 5 AS position, (count(*) FILTER (WHERE epci_type IS NOT NULL))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'department_name' AS "column", 6 AS position, (count(*) FILTER (WHERE department_name IS NOT NULL))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'department_code' AS "column", 7 AS position, (count(*) FILTER (WHERE department_code IS NOT NULL))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'region_name' AS "column", 8 AS position, (count(*) FILTER (WHERE region_name IS NOT NULL))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'region_code' AS "column", 9 AS position, (count(*) FILTER (WHERE region_code IS NOT NULL))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'res_sites' AS "column", 10 AS position, (count(*) FILTER (WHERE res_sites IS NOT NULL AND NOT isnan(res_sites)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'res_total_mwh' AS "column", 11 AS position, (count(*) FILTER (WHERE res_total_mwh IS NOT NULL AND NOT isnan(res_total_mwh)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'res_avg_mwh' AS "column", 12 AS position, (count(*) FILTER (WHERE res_avg_mwh IS NOT NULL AND NOT isnan(res_avg_mwh)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'pro_sites' AS "column", 13 AS position, (count(*) FILTER (WHERE pro_sites IS NOT NULL AND NOT isnan(pro_sites)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'pro_total_mwh' AS "column", 14 AS position, (count(*) FILTER (WHERE pro_total_mwh IS NOT NULL AND NOT isnan(pro_total_mwh)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'pro_avg_mwh' AS "column", 15 AS position, (count(*) FILTER (WHERE pro_avg_mwh IS NOT NULL AND NOT isnan(pro_avg_mwh)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'agri_sites' AS "column", 16 AS position, (count(*) FILTER (WHERE agri_sites IS NOT NULL AND NOT isnan(agri_sites)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'agri_total_mwh' AS "column", 17 AS position, (count(*) FILTER (WHERE agri_total_mwh IS NOT NULL AND NOT isnan(agri_total_mwh)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'ind_sites' AS "column", 18 AS position, (count(*) FILTER (WHERE ind_sites IS NOT NULL AND NOT isnan(ind_sites)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'ind_total_mwh' AS "column", 19 AS position, (count(*) FILTER (WHERE ind_total_mwh IS NOT NULL AND NOT isnan(ind_total_mwh)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'ter_sites' AS "column", 20 AS position, (count(*) FILTER (WHERE ter_sites IS NOT NULL AND NOT isnan(ter_sites)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'ter_total_mwh' AS "column", 21 AS position, (count(*) FILTER (WHERE ter_total_mwh IS NOT NULL AND NOT isnan(ter_total_mwh)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'other_sites' AS "column", 22 AS position, (count(*) FILTER (WHERE other_sites IS NOT NULL AND NOT isnan(other_sites)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'other_total_mwh' AS "column", 23 AS position, (count(*) FILTER (WHERE other_total_mwh IS NOT NULL AND NOT isnan(other_total_mwh)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'population' AS "column", 24 AS position, (count(*) FILTER (WHERE population IS NOT NULL AND NOT isnan(population)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'collective_pct' AS "column", 25 AS position, (count(*) FILTER (WHERE collective_pct IS NOT NULL AND NOT isnan(collective_pct)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'main_residence_pct' AS "column", 26 AS position, (count(*) FILTER (WHERE main_residence_pct IS NOT NULL AND NOT isnan(main_residence_pct)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'surface_1' AS "column", 27 AS position, (count(*) FILTER (WHERE surface_1 IS NOT NULL AND NOT isnan(surface_1)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'surface_2' AS "column", 28 AS position, (count(*) FILTER (WHERE surface_2 IS NOT NULL AND NOT isnan(surface_2)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'surface_3' AS "column", 29 AS position, (count(*) FILTER (WHERE surface_3 IS NOT NULL AND NOT isnan(surface_3)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'surface_4' AS "column", 30 AS position, (count(*) FILTER (WHERE surface_4 IS NOT NULL AND NOT isnan(surface_4)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'surface_5' AS "column", 31 AS position, (count(*) FILTER (WHERE surface_5 IS NOT NULL AND NOT isnan(surface_5)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'surface_6' AS "column", 32 AS position, (count(*) FILTER (WHERE surface_6 IS NOT NULL AND NOT isnan(surface_6)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'age_1' AS "column", 33 AS position, (count(*) FILTER (WHERE age_1 IS NOT NULL AND NOT isnan(age_1)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'age_2' AS "column", 34 AS position, (count(*) FILTER (WHERE age_2 IS NOT NULL AND NOT isnan(age_2)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'age_3' AS "column", 35 AS position, (count(*) FILTER (WHERE age_3 IS NOT NULL AND NOT isnan(age_3)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'age_4' AS "column", 36 AS position, (count(*) FILTER (WHERE age_4 IS NOT NULL AND NOT isnan(age_4)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'age_5' AS "column", 37 AS position, (count(*) FILTER (WHERE age_5 IS NOT NULL AND NOT isnan(age_5)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'age_6' AS "column", 38 AS position, (count(*) FILTER (WHERE age_6 IS NOT NULL AND NOT isnan(age_6)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'age_7' AS "column", 39 AS position, (count(*) FILTER (WHERE age_7 IS NOT NULL AND NOT isnan(age_7)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
UNION ALL SELECT 'prepared' AS stage, 'heating_pct' AS "column", 40 AS position, (count(*) FILTER (WHERE heating_pct IS NOT NULL AND NOT isnan(heating_pct)))::BIGINT AS non_missing, count(*)::BIGINT AS rows FROM prepared
