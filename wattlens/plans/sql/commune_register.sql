WITH coded AS (
    SELECT *,
        CASE WHEN NOT starts_with(commune_code, department_code) AND starts_with('0' || commune_code, department_code)
            THEN '0' || commune_code ELSE commune_code END AS code,
        nullif(trim(nfc_normalize(commune_name), ' '), '') AS clean
    FROM commune_energy
),
names AS (
    SELECT code, clean, row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, clean) AS place
    FROM coded WHERE clean IS NOT NULL GROUP BY code, clean
)
SELECT coded.code AS commune_code,
    list_sort(list(DISTINCT commune_code)) AS written_codes,
    any_value(names.clean) AS name,
    count(DISTINCT commune_name) AS spellings,
    min(year) AS first_year,
    max(year) AS last_year,
    count(*) AS rows
FROM coded LEFT JOIN names ON coded.code = names.code AND place = 1
GROUP BY coded.code
