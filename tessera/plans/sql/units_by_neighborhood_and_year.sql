-- with: permit_source, typed, staging, location_keys, zoning_keys, permit_type_keys, dwelling_unit_keys, location_dim, dwelling_unit_dim, fact_permits, permit_dates
SELECT min(l.neighborhood) AS neighborhood, CAST(year(pd.issued_date) AS INTEGER) AS issue_year,
       CAST(sum(f.new_units_permitted) AS BIGINT) AS total_new_units,
       CAST(sum(f.demolished_units_permitted) AS BIGINT) AS total_demolitions,
       count(*) AS permits
FROM fact_permits AS f
JOIN permit_dates AS pd USING (permit_number)
JOIN location_dim AS l USING (location_id)
GROUP BY lower(strip_accents(l.neighborhood)), year(pd.issued_date)
