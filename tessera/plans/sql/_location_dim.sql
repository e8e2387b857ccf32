SELECT location_id, project_address, neighborhood, community_reporting_area,
       CAST(community_reporting_area_number AS DECIMAL(5, 2)) AS community_reporting_area_number,
       CAST(council_district AS INTEGER) AS council_district, urban_village_name,
       urban_village_type, CAST(longitude AS DECIMAL(10, 7)) AS longitude,
       CAST(latitude AS DECIMAL(10, 7)) AS latitude
FROM location_keys
