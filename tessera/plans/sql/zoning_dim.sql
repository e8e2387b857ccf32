-- with: permit_source, typed, staging, location_keys, zoning_keys, permit_type_keys, dwelling_unit_keys
SELECT * FROM zoning_keys
WHERE NOT EXISTS (
    SELECT 1 FROM zoning_keys
    WHERE zoning_primary_zone IS NOT NULL AND zoning_reported_zone IS NOT NULL
    GROUP BY lower(strip_accents(zoning_primary_zone)), lower(strip_accents(zoning_reported_zone))
    HAVING count(*) > 1)
