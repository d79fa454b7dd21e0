WITH prepared AS (
    SELECT * EXCLUDE (geo_shape, geo_point)
    FROM commune_energy
    WHERE COLUMNS(* EXCLUDE (geo_shape, geo_point)) IS NOT NULL
      AND NOT isnan(COLUMNS('^(res_|pro_|agri_|ind_|ter_|other_|population$|collective_pct$|main_residence_pct$|surface_|age_|heating_pct$)'))
)
SELECT commune_code, year, list_extract(['Surfaces petites(<30m2)', 'Surfaces moyennes(>=30,<100m2)', 'Surfaces larges(>=100m2)'], CASE
            WHEN abs(greatest(surface_1, surface_2 + surface_3 + surface_4 + surface_5, surface_6) - surface_1) < 0.01 THEN 0
            WHEN abs(greatest(surface_1, surface_2 + surface_3 + surface_4 + surface_5, surface_6) - (surface_2 + surface_3 + surface_4 + surface_5)) < 0.01 THEN 1
            ELSE 2 END + 1) AS surface_band FROM prepared
