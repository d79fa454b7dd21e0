SELECT year, commune_code, department_code, missing_columns
FROM (
    SELECT year, commune_code, department_code,
        list_filter([
        CASE WHEN year IS NULL THEN 'year' END,
        CASE WHEN commune_name IS NULL THEN 'commune_name' END,
        CASE WHEN commune_code IS NULL THEN 'commune_code' END,
        CASE WHEN epci_name IS NULL THEN 'epci_name' END,
        CASE WHEN epci_code IS NULL THEN 'epci_code' END,
        CASE WHEN epci_type IS NULL THEN 'epci_type' END,
        CASE WHEN department_name IS NULL THEN 'department_name' END,
        CASE WHEN department_code IS NULL THEN 'department_code' END,
        CASE WHEN region_name IS NULL THEN 'region_name' END,
        CASE WHEN region_code IS NULL THEN 'region_code' END,
        CASE WHEN res_sites IS NULL OR isnan(res_sites) THEN 'res_sites' END,
        CASE WHEN res_total_mwh IS NULL OR isnan(res_total_mwh) THEN 'res_total_mwh' END,
        CASE WHEN res_avg_mwh IS NULL OR isnan(res_avg_mwh) THEN 'res_avg_mwh' END,
        CASE WHEN pro_sites IS NULL OR isnan(pro_sites) THEN 'pro_sites' END,
        CASE WHEN pro_total_mwh IS NULL OR isnan(pro_total_mwh) THEN 'pro_total_mwh' END,
        CASE WHEN pro_avg_mwh IS NULL OR isnan(pro_avg_mwh) THEN 'pro_avg_mwh' END,
        CASE WHEN agri_sites IS NULL OR isnan(agri_sites) THEN 'agri_sites' END,
        CASE WHEN agri_total_mwh IS NULL OR isnan(agri_total_mwh) THEN 'agri_total_mwh' END,
        CASE WHEN ind_sites IS NULL OR isnan(ind_sites) THEN 'ind_sites' END,
        CASE WHEN ind_total_mwh IS NULL OR isnan(ind_total_mwh) THEN 'ind_total_mwh' END,
        CASE WHEN ter_sites IS NULL OR isnan(ter_sites) THEN 'ter_sites' END,
        CASE WHEN ter_total_mwh IS NULL OR isnan(ter_total_mwh) THEN 'ter_total_mwh' END,
        CASE WHEN other_sites IS NULL OR isnan(other_sites) THEN 'other_sites' END,
        CASE WHEN other_total_mwh IS NULL OR isnan(other_total_mwh) THEN 'other_total_mwh' END,
        CASE WHEN population IS NULL OR isnan(population) THEN 'population' END,
        CASE WHEN collective_pct IS NULL OR isnan(collective_pct) THEN 'collective_pct' END,
        CASE WHEN main_residence_pct IS NULL OR isnan(main_residence_pct) THEN 'main_residence_pct' END,
        CASE WHEN surface_1 IS NULL OR isnan(surface_1) THEN 'surface_1' END,
        CASE WHEN surface_2 IS NULL OR isnan(surface_2) THEN 'surface_2' END,
        CASE WHEN surface_3 IS NULL OR isnan(surface_3) THEN 'surface_3' END,
        CASE WHEN surface_4 IS NULL OR isnan(surface_4) THEN 'surface_4' END,
        CASE WHEN surface_5 IS NULL OR isnan(surface_5) THEN 'surface_5' END,
        CASE WHEN surface_6 IS NULL OR isnan(surface_6) THEN 'surface_6' END,
        CASE WHEN age_1 IS NULL OR isnan(age_1) THEN 'age_1' END,
        CASE WHEN age_2 IS NULL OR isnan(age_2) THEN 'age_2' END,
        CASE WHEN age_3 IS NULL OR isnan(age_3) THEN 'age_3' END,
        CASE WHEN age_4 IS NULL OR isnan(age_4) THEN 'age_4' END,
        CASE WHEN age_5 IS NULL OR isnan(age_5) THEN 'age_5' END,
        CASE WHEN age_6 IS NULL OR isnan(age_6) THEN 'age_6' END,
        CASE WHEN age_7 IS NULL OR isnan(age_7) THEN 'age_7' END,
        CASE WHEN heating_pct IS NULL OR isnan(heating_pct) THEN 'heating_pct' END
        ], lambda x: x IS NOT NULL) AS missing_columns
    FROM commune_energy
)
WHERE len(missing_columns) > 0
