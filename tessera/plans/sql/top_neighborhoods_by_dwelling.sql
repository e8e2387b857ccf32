-- with: permit_source, typed, staging, location_keys, zoning_keys, permit_type_keys, dwelling_unit_keys, location_dim, dwelling_unit_dim, fact_permits
SELECT neighborhood, dwelling_unit_type, total_new_units, CAST(rank_by_type AS INTEGER) AS rank_by_type
FROM (
    SELECT min(l.neighborhood) AS neighborhood, min(d.dwelling_unit_type) AS dwelling_unit_type,
           CAST(sum(f.new_units_permitted) AS BIGINT) AS total_new_units,
           rank() OVER (PARTITION BY lower(strip_accents(d.dwelling_unit_type))
                        ORDER BY sum(f.new_units_permitted) DESC NULLS LAST) AS rank_by_type
    FROM fact_permits AS f
    JOIN dwelling_unit_dim AS d USING (dwelling_unit_id)
    JOIN location_dim AS l USING (location_id)
    GROUP BY lower(strip_accents(l.neighborhood)), lower(strip_accents(d.dwelling_unit_type)))
WHERE rank_by_type <= 3
