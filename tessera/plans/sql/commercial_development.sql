-- with: permit_source, typed, staging, location_keys, zoning_keys, permit_type_keys, dwelling_unit_keys, location_dim, dwelling_unit_dim, fact_permits, permit_dates
SELECT min(l.neighborhood) AS neighborhood,
       CAST(sum(f.new_units_permitted) AS BIGINT) AS total_units,
       count(*) AS total_permits
FROM fact_permits AS f
JOIN location_dim AS l USING (location_id)
JOIN zoning_keys AS z USING (zoning_id)
JOIN permit_dates AS pd USING (permit_number)
WHERE lower(strip_accents(z.zoning_classification)) = 'c'
  AND year(pd.issued_date) BETWEEN 2023 AND 2025
GROUP BY lower(strip_accents(l.neighborhood))
