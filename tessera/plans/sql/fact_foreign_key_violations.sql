-- with: permit_source, typed, staging, location_keys, zoning_keys, permit_type_keys, dwelling_unit_keys, location_dim, dwelling_unit_dim, fact_permits, permit_dates
SELECT permit_number, 'location_id' AS violated_column FROM fact_permits AS f
WHERE location_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM location_dim AS d WHERE d.location_id = f.location_id)
UNION ALL
SELECT permit_number, 'zoning_id' FROM fact_permits AS f
WHERE zoning_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM zoning_keys AS d WHERE d.zoning_id = f.zoning_id)
UNION ALL
SELECT permit_number, 'dwelling_unit_id' FROM fact_permits AS f
WHERE dwelling_unit_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dwelling_unit_dim AS d WHERE d.dwelling_unit_id = f.dwelling_unit_id)
UNION ALL
SELECT permit_number, 'permit_type_id' FROM fact_permits AS f
WHERE permit_type_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM permit_type_keys AS d WHERE d.permit_type_id = f.permit_type_id)
UNION ALL
SELECT permit_number, 'permit_number' FROM fact_permits AS f
WHERE NOT EXISTS (SELECT 1 FROM permit_dates AS d WHERE d.permit_number = f.permit_number)
