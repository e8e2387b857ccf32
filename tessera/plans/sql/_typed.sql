SELECT
    OBJECTID AS objectid, export_position,
    Permit_Number AS permit_number, Permit_Stage AS permit_stage,
    Type_Of_Permit AS type_of_permit, Project_Address AS project_address,
    Neighborhood AS neighborhood, Community_Reporting_Area AS community_reporting_area,
    Community_Reporting_Area_Number AS community_reporting_area_number,
    CAST(Council_District AS BIGINT) AS council_district,
    Urban_Village_Name AS urban_village_name, Urban_Village_Type AS urban_village_type,
    Comp_Plan_Name AS comp_plan_name, Comp_Plan_Type AS comp_plan_type,
    Longitude AS longitude, Latitude AS latitude,
    Zoning_Primary_Zone AS zoning_primary_zone, Zoning_Category AS zoning_category,
    Zoning_Class AS zoning_classification, Zoning_All_Zones AS zoning_all_zones,
    Zoning_Report_Zone AS zoning_reported_zone,
    New_Units_Permitted AS new_units_permitted,
    Demolished_Units_Permitted AS demolished_units_permitted,
    Net_Units_Permitted AS net_units_permitted,
    Sleeping_Rooms_Permitted AS sleeping_rooms_permitted,
    Type_Of_Dwelling_Unit AS dwelling_unit_type,
    Type_Of_Dwelling_Unit_Per_Code AS dwelling_unit_type_code,
    Condo_Parcel_or_Plat_Y_N AS condo_parcel_or_plat,
    coalesce(Net_Units_Permitted <> New_Units_Permitted - Demolished_Units_Permitted, true)
        AS unit_mismatch,
    coalesce(try_strptime(Application_Date, '%Y-%m-%d'),
             try_strptime(Application_Date, '%Y-%m-%d %H:%M:%S'),
             try_strptime(Application_Date, '%m/%d/%Y')) AS application_date,
    coalesce(try_strptime(Issued_Date, '%Y-%m-%d'),
             try_strptime(Issued_Date, '%Y-%m-%d %H:%M:%S'),
             try_strptime(Issued_Date, '%m/%d/%Y')) AS permit_issued_date,
    coalesce(try_strptime(Final_Date, '%Y-%m-%d'),
             try_strptime(Final_Date, '%Y-%m-%d %H:%M:%S'),
             try_strptime(Final_Date, '%m/%d/%Y')) AS permit_final_date,
    Expiration_Date AS permit_expiration_date,
    Quarter_Issued AS quarter_issued, CAST(Quarter_Final AS BIGINT) AS quarter_final,
    CAST(CAST(Census_Block_2010 AS DECIMAL(38, 0)) AS VARCHAR) AS census_block_2010,
    CAST(CAST(Census_Block_Group_2010 AS DECIMAL(38, 0)) AS VARCHAR) AS census_block_group_2010,
    CAST(CAST(GEOID10 AS DECIMAL(38, 0)) AS VARCHAR) AS geoid10,
    CAST(CAST(Census_Block_2020 AS DECIMAL(38, 0)) AS VARCHAR) AS census_block_2020,
    CAST(CAST(Census_Block_Group_2020 AS DECIMAL(38, 0)) AS VARCHAR) AS census_block_group_2020,
    CAST(CAST(GEOID20 AS DECIMAL(38, 0)) AS VARCHAR) AS geoid20,
    Source AS source, Development_Site_Square_Feet AS development_site_sqft,
    Master_User_Permit_Number AS master_user_permit_number,
    Most_Recent_Inspection_Date AS most_recent_inspection_date,
    Most_Recent_Inspection_Type AS most_recent_inspection_type
FROM permit_source
