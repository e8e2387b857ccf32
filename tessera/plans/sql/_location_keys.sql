SELECT CAST(row_number() OVER (
           ORDER BY substr(md5(concat_ws(chr(31), coalesce(project_address, chr(1)),
                                         coalesce(neighborhood, chr(1)),
                                         coalesce(community_reporting_area, chr(1)),
                                         coalesce(CAST(CAST(floor(community_reporting_area_number * 1000000.0) AS BIGINT) AS VARCHAR), chr(1)),
                                         coalesce(CAST(CAST(floor(council_district * 1000000.0) AS BIGINT) AS VARCHAR), chr(1)),
                                         coalesce(urban_village_name, chr(1)),
                                         coalesce(urban_village_type, chr(1)),
                                         coalesce(CAST(CAST(floor(longitude * 1000000.0) AS BIGINT) AS VARCHAR), chr(1)),
                                         coalesce(CAST(CAST(floor(latitude * 1000000.0) AS BIGINT) AS VARCHAR), chr(1)))), 1, 3),
                    project_address NULLS FIRST, neighborhood NULLS FIRST,
                    community_reporting_area NULLS FIRST,
                    community_reporting_area_number NULLS FIRST, council_district NULLS FIRST,
                    urban_village_name NULLS FIRST, urban_village_type NULLS FIRST,
                    longitude NULLS FIRST, latitude NULLS FIRST) AS INTEGER) AS location_id,
       *
FROM (
    SELECT min(project_address) AS project_address, min(neighborhood) AS neighborhood,
           min(community_reporting_area) AS community_reporting_area,
           community_reporting_area_number, council_district,
           min(urban_village_name) AS urban_village_name,
           min(urban_village_type) AS urban_village_type, longitude, latitude
    FROM staging
    GROUP BY lower(strip_accents(project_address)), lower(strip_accents(neighborhood)),
             lower(strip_accents(community_reporting_area)), community_reporting_area_number,
             council_district, lower(strip_accents(urban_village_name)),
             lower(strip_accents(urban_village_type)), longitude, latitude)
