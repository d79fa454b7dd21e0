SELECT 'year' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(year AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'res_sites' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(res_sites AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'res_total_mwh' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(res_total_mwh AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'res_avg_mwh' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(res_avg_mwh AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'pro_sites' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(pro_sites AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'pro_total_mwh' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(pro_total_mwh AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'pro_avg_mwh' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(pro_avg_mwh AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'agri_sites' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(agri_sites AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'agri_total_mwh' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(agri_total_mwh AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'ind_sites' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(ind_sites AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'ind_total_mwh' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(ind_total_mwh AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'ter_sites' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(ter_sites AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'ter_total_mwh' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(ter_total_mwh AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'other_sites' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(other_sites AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'other_total_mwh' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(other_total_mwh AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'population' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(population AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'collective_pct' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(collective_pct AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'main_residence_pct' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(main_residence_pct AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'surface_1' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(surface_1 AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'surface_2' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(surface_2 AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'surface_3' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(surface_3 AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'surface_4' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(surface_4 AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'surface_5' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(surface_5 AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'surface_6' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(surface_6 AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'age_1' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(age_1 AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'age_2' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(age_2 AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'age_3' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(age_3 AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'age_4' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(age_4 AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'age_5' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(age_5 AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'age_6' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(age_6 AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'age_7' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(age_7 AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
UNION ALL SELECT 'heating_pct' AS "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(heating_pct AS DOUBLE) AS v FROM commune_energy) WHERE v IS NOT NULL AND NOT isnan(v)
