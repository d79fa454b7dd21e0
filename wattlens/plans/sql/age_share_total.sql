WITH prepared AS (
    SELECT * EXCLUDE (geo_shape, geo_point)
    FROM commune_energy
    WHERE COLUMNS(* EXCLUDE (geo_shape, geo_point)) IS NOT NULL
      AND NOT isnan(COLUMNS('^(res_|pro_|agri_|ind_|ter_|other_|population$|collective_pct$|main_residence_pct$|surface_|age_|heating_pct$)'))
)
SELECT commune_code, year, CAST(round_even(age_1 + age_2 + age_3 + age_4 + age_5 + age_6 + age_7, 0) AS BIGINT) AS age_total FROM prepared
