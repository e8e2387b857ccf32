-- with: permit_source, typed, staging, location_keys, zoning_keys, permit_type_keys, dwelling_unit_keys, location_dim, dwelling_unit_dim, fact_permits
SELECT min(z.zoning_classification) AS zoning_classification,
       min(d.dwelling_unit_type) AS dwelling_unit_type,
       CAST(sum(f.new_units_permitted) AS BIGINT) AS total_new_units
FROM fact_permits AS f
JOIN zoning_keys AS z USING (zoning_id)
JOIN dwelling_unit_dim AS d USING (dwelling_unit_id)
GROUP BY lower(strip_accents(z.zoning_classification)), lower(strip_accents(d.dwelling_unit_type))
