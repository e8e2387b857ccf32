-- with: permit_source, typed, staging, location_keys, zoning_keys, permit_type_keys, dwelling_unit_keys, location_dim, dwelling_unit_dim, fact_permits
SELECT neighborhood, zoning_classification, total_new_units,
       CAST(rank_by_zoning AS INTEGER) AS rank_by_zoning
FROM (
    SELECT min(l.neighborhood) AS neighborhood,
           min(z.zoning_classification) AS zoning_classification,
           CAST(sum(f.new_units_permitted) AS BIGINT) AS total_new_units,
           rank() OVER (PARTITION BY lower(strip_accents(z.zoning_classification))
                        ORDER BY sum(f.new_units_permitted) DESC NULLS LAST) AS rank_by_zoning
    FROM fact_permits AS f
    JOIN zoning_keys AS z USING (zoning_id)
    JOIN location_dim AS l USING (location_id)
    GROUP BY lower(strip_accents(l.neighborhood)), lower(strip_accents(z.zoning_classification)))
WHERE rank_by_zoning <= 3
