-- with: permit_source, typed, staging
SELECT column_name, CAST(max_length AS INTEGER) AS max_length, too_long FROM (
    SELECT 'project_address' AS column_name, 255 AS max_length,
           count(*) FILTER (WHERE length(project_address) > 255) AS too_long FROM staging
    UNION ALL SELECT 'neighborhood', 100, count(*) FILTER (WHERE length(neighborhood) > 100) FROM staging
    UNION ALL SELECT 'community_reporting_area', 100, count(*) FILTER (WHERE length(community_reporting_area) > 100) FROM staging
    UNION ALL SELECT 'urban_village_name', 100, count(*) FILTER (WHERE length(urban_village_name) > 100) FROM staging
    UNION ALL SELECT 'urban_village_type', 100, count(*) FILTER (WHERE length(urban_village_type) > 100) FROM staging
    UNION ALL SELECT 'type_of_permit', 100, count(*) FILTER (WHERE length(type_of_permit) > 100) FROM staging
    UNION ALL SELECT 'dwelling_unit_type', 100, count(*) FILTER (WHERE length(dwelling_unit_type) > 100) FROM staging
    UNION ALL SELECT 'zoning_all_zones', 100, count(*) FILTER (WHERE length(zoning_all_zones) > 100) FROM staging
    UNION ALL SELECT 'permit_stage', 50, count(*) FILTER (WHERE length(permit_stage) > 50) FROM staging
    UNION ALL SELECT 'source', 50, count(*) FILTER (WHERE length(source) > 50) FROM staging
    UNION ALL SELECT 'zoning_primary_zone', 50, count(*) FILTER (WHERE length(zoning_primary_zone) > 50) FROM staging
    UNION ALL SELECT 'zoning_category', 50, count(*) FILTER (WHERE length(zoning_category) > 50) FROM staging
    UNION ALL SELECT 'zoning_classification', 50, count(*) FILTER (WHERE length(zoning_classification) > 50) FROM staging
    UNION ALL SELECT 'zoning_reported_zone', 50, count(*) FILTER (WHERE length(zoning_reported_zone) > 50) FROM staging
    UNION ALL SELECT 'dwelling_unit_type_code', 50, count(*) FILTER (WHERE length(dwelling_unit_type_code) > 50) FROM staging
    UNION ALL SELECT 'condo_parcel_or_plat', 1, count(*) FILTER (WHERE length(condo_parcel_or_plat) > 1) FROM staging)
