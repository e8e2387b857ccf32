-- with: permit_source, typed, staging, location_keys, zoning_keys, permit_type_keys, dwelling_unit_keys, location_dim, dwelling_unit_dim, fact_permits, permit_dates
SELECT table_name, row_count FROM (
    SELECT 'permit_staging' AS table_name, (SELECT count(*) FROM staging) AS row_count
    UNION ALL SELECT 'location_dim', (SELECT count(*) FROM location_keys)
    UNION ALL SELECT 'zoning_dim', (SELECT count(*) FROM zoning_keys)
    UNION ALL SELECT 'permit_type_dim', (SELECT count(*) FROM permit_type_keys)
    UNION ALL SELECT 'dwelling_unit_dim', (SELECT count(*) FROM dwelling_unit_keys)
    UNION ALL SELECT 'permit_dates', (SELECT count(*) FROM permit_dates)
    UNION ALL SELECT 'fact_permits', (SELECT count(*) FROM fact_permits))
WHERE NOT EXISTS (
    SELECT 1 FROM zoning_keys
    WHERE zoning_primary_zone IS NOT NULL AND zoning_reported_zone IS NOT NULL
    GROUP BY lower(strip_accents(zoning_primary_zone)), lower(strip_accents(zoning_reported_zone))
    HAVING count(*) > 1)
