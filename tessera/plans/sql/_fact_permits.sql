SELECT s.permit_number, l.location_id, z.zoning_id, d.dwelling_unit_id, t.permit_type_id,
       CAST(CASE WHEN s.new_units_permitted > 2147483647 THEN 2147483647 WHEN s.new_units_permitted < -2147483648 THEN -2147483648 ELSE s.new_units_permitted END AS INTEGER) AS new_units_permitted,
       CAST(CASE WHEN s.demolished_units_permitted > 2147483647 THEN 2147483647 WHEN s.demolished_units_permitted < -2147483648 THEN -2147483648 ELSE s.demolished_units_permitted END AS INTEGER) AS demolished_units_permitted,
       CAST(CASE WHEN s.net_units_permitted > 2147483647 THEN 2147483647 WHEN s.net_units_permitted < -2147483648 THEN -2147483648 ELSE s.net_units_permitted END AS INTEGER) AS net_units_permitted
FROM staging AS s
JOIN location_keys AS l
  ON lower(strip_accents(s.project_address)) IS NOT DISTINCT FROM lower(strip_accents(l.project_address))
 AND lower(strip_accents(s.neighborhood)) IS NOT DISTINCT FROM lower(strip_accents(l.neighborhood))
 AND lower(strip_accents(s.community_reporting_area)) IS NOT DISTINCT FROM lower(strip_accents(l.community_reporting_area))
 AND s.community_reporting_area_number IS NOT DISTINCT FROM l.community_reporting_area_number
 AND s.council_district IS NOT DISTINCT FROM l.council_district
 AND lower(strip_accents(s.urban_village_name)) IS NOT DISTINCT FROM lower(strip_accents(l.urban_village_name))
 AND lower(strip_accents(s.urban_village_type)) IS NOT DISTINCT FROM lower(strip_accents(l.urban_village_type))
 AND s.longitude IS NOT DISTINCT FROM l.longitude
 AND s.latitude IS NOT DISTINCT FROM l.latitude
JOIN zoning_keys AS z
  ON lower(strip_accents(s.zoning_primary_zone)) IS NOT DISTINCT FROM lower(strip_accents(z.zoning_primary_zone))
 AND lower(strip_accents(s.zoning_category)) IS NOT DISTINCT FROM lower(strip_accents(z.zoning_category))
 AND lower(strip_accents(s.zoning_classification)) IS NOT DISTINCT FROM lower(strip_accents(z.zoning_classification))
 AND lower(strip_accents(s.zoning_all_zones)) IS NOT DISTINCT FROM lower(strip_accents(z.zoning_all_zones))
 AND lower(strip_accents(s.zoning_reported_zone)) IS NOT DISTINCT FROM lower(strip_accents(z.zoning_reported_zone))
JOIN dwelling_unit_keys AS d
  ON lower(strip_accents(s.dwelling_unit_type)) IS NOT DISTINCT FROM lower(strip_accents(d.dwelling_unit_type))
 AND lower(strip_accents(s.dwelling_unit_type_code)) IS NOT DISTINCT FROM lower(strip_accents(d.dwelling_unit_type_code))
 AND lower(strip_accents(s.condo_parcel_or_plat)) IS NOT DISTINCT FROM lower(strip_accents(d.condo_parcel_or_plat))
JOIN permit_type_keys AS t
  ON lower(strip_accents(s.permit_stage)) IS NOT DISTINCT FROM lower(strip_accents(t.permit_stage))
 AND lower(strip_accents(s.type_of_permit)) IS NOT DISTINCT FROM lower(strip_accents(t.type_of_permit))
 AND lower(strip_accents(s.source)) IS NOT DISTINCT FROM lower(strip_accents(t.source))
WHERE s.permit_number IS NOT NULL AND s.project_address IS NOT NULL
  AND s.zoning_primary_zone IS NOT NULL AND s.zoning_reported_zone IS NOT NULL
  AND s.dwelling_unit_type IS NOT NULL AND s.dwelling_unit_type_code IS NOT NULL
  AND s.permit_stage IS NOT NULL AND s.type_of_permit IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM zoning_keys
    WHERE zoning_primary_zone IS NOT NULL AND zoning_reported_zone IS NOT NULL
    GROUP BY lower(strip_accents(zoning_primary_zone)), lower(strip_accents(zoning_reported_zone))
    HAVING count(*) > 1)
