WITH prepared AS (
    SELECT * EXCLUDE (geo_shape, geo_point)
    FROM commune_energy
    WHERE COLUMNS(* EXCLUDE (geo_shape, geo_point)) IS NOT NULL
      AND NOT isnan(COLUMNS('^(res_|pro_|agri_|ind_|ter_|other_|population$|collective_pct$|main_residence_pct$|surface_|age_|heating_pct$)'))
)
SELECT commune_code, year, list_extract(['Résidences anciennes(<=1970)', 'Résidences âge moyen(>1970, <=2010)', 'Résidences récentes(>2010)'], CASE
            WHEN abs(greatest(age_1 + age_2 + age_3, age_4 + age_5 + age_6, age_7) - (age_1 + age_2 + age_3)) < 0.01 THEN 0
            WHEN abs(greatest(age_1 + age_2 + age_3, age_4 + age_5 + age_6, age_7) - (age_4 + age_5 + age_6)) < 0.01 THEN 1
            ELSE 2 END + 1) AS age_band FROM prepared
