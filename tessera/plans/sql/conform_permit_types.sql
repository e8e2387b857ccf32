-- with: permit_source, typed, staging
SELECT permit_number,
       substr(project_address, 1, 255) AS project_address,
       substr(neighborhood, 1, 100) AS neighborhood,
       substr(community_reporting_area, 1, 100) AS community_reporting_area,
       CAST(CASE WHEN isnan(community_reporting_area_number) THEN NULL WHEN community_reporting_area_number > 999.99 THEN 999.99 WHEN community_reporting_area_number < -999.99 THEN -999.99
            ELSE round(community_reporting_area_number, 2) END AS DECIMAL(5, 2))
           AS community_reporting_area_number,
       CAST(CASE WHEN council_district > 2147483647 THEN 2147483647 WHEN council_district < -2147483648 THEN -2147483648 ELSE council_district END AS INTEGER) AS council_district,
       substr(urban_village_name, 1, 100) AS urban_village_name,
       substr(urban_village_type, 1, 100) AS urban_village_type,
       CAST(CASE WHEN isnan(longitude) THEN NULL WHEN longitude > 999.9999999 THEN 999.9999999 WHEN longitude < -999.9999999 THEN -999.9999999
            ELSE round(longitude, 7) END AS DECIMAL(10, 7)) AS longitude,
       CAST(CASE WHEN isnan(latitude) THEN NULL WHEN latitude > 999.9999999 THEN 999.9999999 WHEN latitude < -999.9999999 THEN -999.9999999
            ELSE round(latitude, 7) END AS DECIMAL(10, 7)) AS latitude,
       substr(zoning_primary_zone, 1, 50) AS zoning_primary_zone,
       substr(zoning_category, 1, 50) AS zoning_category,
       substr(zoning_classification, 1, 50) AS zoning_classification,
       substr(zoning_all_zones, 1, 100) AS zoning_all_zones,
       substr(zoning_reported_zone, 1, 50) AS zoning_reported_zone,
       substr(permit_stage, 1, 50) AS permit_stage,
       substr(type_of_permit, 1, 100) AS type_of_permit,
       substr(source, 1, 50) AS source,
       substr(dwelling_unit_type, 1, 100) AS dwelling_unit_type,
       substr(dwelling_unit_type_code, 1, 50) AS dwelling_unit_type_code,
       substr(condo_parcel_or_plat, 1, 1) AS condo_parcel_or_plat,
       CAST(application_date AS DATE) AS application_date,
       CAST(permit_issued_date AS DATE) AS issued_date,
       CAST(permit_final_date AS DATE) AS final_date,
       CAST(CASE WHEN quarter_issued > 2147483647 THEN 2147483647 WHEN quarter_issued < -2147483648 THEN -2147483648 ELSE quarter_issued END AS INTEGER) AS issued_quarter,
       CAST(CASE WHEN quarter_final > 2147483647 THEN 2147483647 WHEN quarter_final < -2147483648 THEN -2147483648 ELSE quarter_final END AS INTEGER) AS final_quarter,
       CAST(CASE WHEN new_units_permitted > 2147483647 THEN 2147483647 WHEN new_units_permitted < -2147483648 THEN -2147483648 ELSE new_units_permitted END AS INTEGER) AS new_units_permitted,
       CAST(CASE WHEN demolished_units_permitted > 2147483647 THEN 2147483647 WHEN demolished_units_permitted < -2147483648 THEN -2147483648 ELSE demolished_units_permitted END AS INTEGER) AS demolished_units_permitted,
       CAST(CASE WHEN net_units_permitted > 2147483647 THEN 2147483647 WHEN net_units_permitted < -2147483648 THEN -2147483648 ELSE net_units_permitted END AS INTEGER) AS net_units_permitted
FROM staging
