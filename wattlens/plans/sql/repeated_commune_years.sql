SELECT commune_code, year, count(*)::BIGINT AS rows, count(DISTINCT (year, commune_name, commune_code, epci_name, epci_code, epci_type, department_name, department_code, region_name, region_code, res_sites, res_total_mwh, res_avg_mwh, pro_sites, pro_total_mwh, pro_avg_mwh, agri_sites, agri_total_mwh, ind_sites, ind_total_mwh, ter_sites, ter_total_mwh, other_sites, other_total_mwh, population, collective_pct, main_residence_pct, surface_1, surface_2, surface_3, surface_4, surface_5, surface_6, age_1, age_2, age_3, age_4, age_5, age_6, age_7, heating_pct, geo_shape, geo_point))::BIGINT AS distinct_rows
FROM commune_energy
GROUP BY commune_code, year
HAVING count(*) >= 2
