SELECT CAST(position AS INTEGER) AS position, column_name, data_type, non_null, row_count FROM (
    SELECT 1 AS position, 'OBJECTID' AS column_name, 'bigint' AS data_type, count(OBJECTID) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 2 AS position, 'Permit_Number' AS column_name, 'bigint' AS data_type, count(Permit_Number) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 3 AS position, 'Permit_Stage' AS column_name, 'string' AS data_type, count(Permit_Stage) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 4 AS position, 'Type_Of_Permit' AS column_name, 'string' AS data_type, count(Type_Of_Permit) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 5 AS position, 'Description_Of_Work' AS column_name, 'string' AS data_type, count(Description_Of_Work) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 6 AS position, 'Project_Address' AS column_name, 'string' AS data_type, count(Project_Address) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 7 AS position, 'Neighborhood' AS column_name, 'string' AS data_type, count(Neighborhood) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 8 AS position, 'Community_Reporting_Area' AS column_name, 'string' AS data_type, count(Community_Reporting_Area) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 9 AS position, 'Community_Reporting_Area_Number' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE Community_Reporting_Area_Number IS NOT NULL AND NOT isnan(Community_Reporting_Area_Number)) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 10 AS position, 'Council_District' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE Council_District IS NOT NULL AND NOT isnan(Council_District)) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 11 AS position, 'Urban_Village_Name' AS column_name, 'string' AS data_type, count(Urban_Village_Name) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 12 AS position, 'Urban_Village_Type' AS column_name, 'string' AS data_type, count(Urban_Village_Type) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 13 AS position, 'Comp_Plan_Name' AS column_name, 'string' AS data_type, count(Comp_Plan_Name) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 14 AS position, 'Comp_Plan_Type' AS column_name, 'string' AS data_type, count(Comp_Plan_Type) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 15 AS position, 'Longitude' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE Longitude IS NOT NULL AND NOT isnan(Longitude)) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 16 AS position, 'Latitude' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE Latitude IS NOT NULL AND NOT isnan(Latitude)) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 17 AS position, 'X' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE X IS NOT NULL AND NOT isnan(X)) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 18 AS position, 'Y' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE Y IS NOT NULL AND NOT isnan(Y)) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 19 AS position, 'XCoord_StatePlane' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE XCoord_StatePlane IS NOT NULL AND NOT isnan(XCoord_StatePlane)) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 20 AS position, 'YCoord_StatePlane' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE YCoord_StatePlane IS NOT NULL AND NOT isnan(YCoord_StatePlane)) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 21 AS position, 'Zoning_Primary_Zone' AS column_name, 'string' AS data_type, count(Zoning_Primary_Zone) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 22 AS position, 'Zoning_Category' AS column_name, 'string' AS data_type, count(Zoning_Category) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 23 AS position, 'Zoning_Class' AS column_name, 'string' AS data_type, count(Zoning_Class) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 24 AS position, 'Zoning_All_Zones' AS column_name, 'string' AS data_type, count(Zoning_All_Zones) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 25 AS position, 'Zoning_Report_Zone' AS column_name, 'string' AS data_type, count(Zoning_Report_Zone) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 26 AS position, 'New_Units_Permitted' AS column_name, 'bigint' AS data_type, count(New_Units_Permitted) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 27 AS position, 'Demolished_Units_Permitted' AS column_name, 'bigint' AS data_type, count(Demolished_Units_Permitted) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 28 AS position, 'Net_Units_Permitted' AS column_name, 'bigint' AS data_type, count(Net_Units_Permitted) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 29 AS position, 'Sleeping_Rooms_Permitted' AS column_name, 'bigint' AS data_type, count(Sleeping_Rooms_Permitted) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 30 AS position, 'Type_Of_Dwelling_Unit' AS column_name, 'string' AS data_type, count(Type_Of_Dwelling_Unit) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 31 AS position, 'Type_Of_Dwelling_Unit_Per_Code' AS column_name, 'string' AS data_type, count(Type_Of_Dwelling_Unit_Per_Code) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 32 AS position, 'Condo_Parcel_or_Plat_Y_N' AS column_name, 'string' AS data_type, count(Condo_Parcel_or_Plat_Y_N) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 33 AS position, 'Application_Date' AS column_name, 'string' AS data_type, count(Application_Date) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 34 AS position, 'Issued_Date' AS column_name, 'string' AS data_type, count(Issued_Date) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 35 AS position, 'Final_Date' AS column_name, 'string' AS data_type, count(Final_Date) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 36 AS position, 'Expiration_Date' AS column_name, 'string' AS data_type, count(Expiration_Date) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 37 AS position, 'Year_Issued' AS column_name, 'bigint' AS data_type, count(Year_Issued) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 38 AS position, 'Year_Finaled' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE Year_Finaled IS NOT NULL AND NOT isnan(Year_Finaled)) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 39 AS position, 'Quarter_Issued' AS column_name, 'bigint' AS data_type, count(Quarter_Issued) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 40 AS position, 'Quarter_Final' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE Quarter_Final IS NOT NULL AND NOT isnan(Quarter_Final)) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 41 AS position, 'Quarter_And_Year_Issued' AS column_name, 'string' AS data_type, count(Quarter_And_Year_Issued) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 42 AS position, 'Quarter_And_Year_Final' AS column_name, 'string' AS data_type, count(Quarter_And_Year_Final) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 43 AS position, 'Census_Block_2010' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE Census_Block_2010 IS NOT NULL AND NOT isnan(Census_Block_2010)) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 44 AS position, 'Census_Block_Group_2010' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE Census_Block_Group_2010 IS NOT NULL AND NOT isnan(Census_Block_Group_2010)) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 45 AS position, 'GEOID10' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE GEOID10 IS NOT NULL AND NOT isnan(GEOID10)) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 46 AS position, 'Census_Block_2020' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE Census_Block_2020 IS NOT NULL AND NOT isnan(Census_Block_2020)) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 47 AS position, 'Census_Block_Group_2020' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE Census_Block_Group_2020 IS NOT NULL AND NOT isnan(Census_Block_Group_2020)) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 48 AS position, 'GEOID20' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE GEOID20 IS NOT NULL AND NOT isnan(GEOID20)) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 49 AS position, 'Source' AS column_name, 'string' AS data_type, count(Source) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 50 AS position, 'Development_Site_Square_Feet' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE Development_Site_Square_Feet IS NOT NULL AND NOT isnan(Development_Site_Square_Feet)) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 51 AS position, 'Master_User_Permit_Number' AS column_name, 'bigint' AS data_type, count(Master_User_Permit_Number) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 52 AS position, 'Most_Recent_Inspection_Date' AS column_name, 'string' AS data_type, count(Most_Recent_Inspection_Date) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 53 AS position, 'Most_Recent_Inspection_Type' AS column_name, 'string' AS data_type, count(Most_Recent_Inspection_Type) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 54 AS position, 'Parent_Construction_Permit' AS column_name, 'bigint' AS data_type, count(Parent_Construction_Permit) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 55 AS position, 'Sort' AS column_name, 'bigint' AS data_type, count(Sort) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 56 AS position, 'Status_Color' AS column_name, 'string' AS data_type, count(Status_Color) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 57 AS position, 'VillNumb' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE VillNumb IS NOT NULL AND NOT isnan(VillNumb)) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 58 AS position, 'MAF_ID' AS column_name, 'bigint' AS data_type, count(MAF_ID) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 59 AS position, 'DevSite_ID' AS column_name, 'bigint' AS data_type, count(DevSite_ID) AS non_null, count(*) AS row_count FROM building_permits
    UNION ALL
    SELECT 60 AS position, 'RecordNumber' AS column_name, 'string' AS data_type, count(RecordNumber) AS non_null, count(*) AS row_count FROM building_permits)
