-- with: permit_source=both_sources, typed
, per_export AS (
    SELECT * FROM typed
    WHERE permit_issued_date >= TIMESTAMP '2012-01-01'
    QUALIFY row_number() OVER (PARTITION BY export_position, permit_number
                               ORDER BY objectid DESC) = 1
), kept AS (
    SELECT * FROM per_export WHERE export_position = 0
    UNION ALL
    SELECT * FROM per_export AS u
    WHERE u.export_position = 1
      AND NOT EXISTS (SELECT 1 FROM per_export AS e
                      WHERE e.export_position = 0
                        AND e.permit_number IS NOT DISTINCT FROM u.permit_number)
)
SELECT
    permit_number, permit_stage, type_of_permit, project_address, neighborhood,
    community_reporting_area, community_reporting_area_number, council_district,
    urban_village_name, urban_village_type, comp_plan_name, comp_plan_type, longitude, latitude,
    zoning_primary_zone, zoning_category, zoning_classification, zoning_all_zones,
    zoning_reported_zone, new_units_permitted, demolished_units_permitted, net_units_permitted,
    sleeping_rooms_permitted, dwelling_unit_type, dwelling_unit_type_code, condo_parcel_or_plat,
    unit_mismatch, application_date, permit_issued_date, permit_final_date, quarter_issued,
    quarter_final, census_block_2010, census_block_group_2010, geoid10, census_block_2020,
    census_block_group_2020, geoid20, source, development_site_sqft
FROM kept
