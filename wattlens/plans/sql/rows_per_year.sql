SELECT year, count(*)::BIGINT AS n FROM commune_energy GROUP BY year
