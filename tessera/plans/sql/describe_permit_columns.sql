SELECT column_name, count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) > 1 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (UNPIVOT (SELECT CASE WHEN isnan(CAST(OBJECTID AS DOUBLE)) THEN NULL ELSE CAST(OBJECTID AS DOUBLE) END AS OBJECTID,
               CASE WHEN isnan(CAST(Permit_Number AS DOUBLE)) THEN NULL ELSE CAST(Permit_Number AS DOUBLE) END AS Permit_Number,
               CASE WHEN isnan(CAST(Community_Reporting_Area_Number AS DOUBLE)) THEN NULL ELSE CAST(Community_Reporting_Area_Number AS DOUBLE) END AS Community_Reporting_Area_Number,
               CASE WHEN isnan(CAST(Council_District AS DOUBLE)) THEN NULL ELSE CAST(Council_District AS DOUBLE) END AS Council_District,
               CASE WHEN isnan(CAST(Longitude AS DOUBLE)) THEN NULL ELSE CAST(Longitude AS DOUBLE) END AS Longitude,
               CASE WHEN isnan(CAST(Latitude AS DOUBLE)) THEN NULL ELSE CAST(Latitude AS DOUBLE) END AS Latitude,
               CASE WHEN isnan(CAST(X AS DOUBLE)) THEN NULL ELSE CAST(X AS DOUBLE) END AS X,
               CASE WHEN isnan(CAST(Y AS DOUBLE)) THEN NULL ELSE CAST(Y AS DOUBLE) END AS Y,
               CASE WHEN isnan(CAST(XCoord_StatePlane AS DOUBLE)) THEN NULL ELSE CAST(XCoord_StatePlane AS DOUBLE) END AS XCoord_StatePlane,
               CASE WHEN isnan(CAST(YCoord_StatePlane AS DOUBLE)) THEN NULL ELSE CAST(YCoord_StatePlane AS DOUBLE) END AS YCoord_StatePlane,
               CASE WHEN isnan(CAST(New_Units_Permitted AS DOUBLE)) THEN NULL ELSE CAST(New_Units_Permitted AS DOUBLE) END AS New_Units_Permitted,
               CASE WHEN isnan(CAST(Demolished_Units_Permitted AS DOUBLE)) THEN NULL ELSE CAST(Demolished_Units_Permitted AS DOUBLE) END AS Demolished_Units_Permitted,
               CASE WHEN isnan(CAST(Net_Units_Permitted AS DOUBLE)) THEN NULL ELSE CAST(Net_Units_Permitted AS DOUBLE) END AS Net_Units_Permitted,
               CASE WHEN isnan(CAST(Sleeping_Rooms_Permitted AS DOUBLE)) THEN NULL ELSE CAST(Sleeping_Rooms_Permitted AS DOUBLE) END AS Sleeping_Rooms_Permitted,
               CASE WHEN isnan(CAST(Year_Issued AS DOUBLE)) THEN NULL ELSE CAST(Year_Issued AS DOUBLE) END AS Year_Issued,
               CASE WHEN isnan(CAST(Year_Finaled AS DOUBLE)) THEN NULL ELSE CAST(Year_Finaled AS DOUBLE) END AS Year_Finaled,
               CASE WHEN isnan(CAST(Quarter_Issued AS DOUBLE)) THEN NULL ELSE CAST(Quarter_Issued AS DOUBLE) END AS Quarter_Issued,
               CASE WHEN isnan(CAST(Quarter_Final AS DOUBLE)) THEN NULL ELSE CAST(Quarter_Final AS DOUBLE) END AS Quarter_Final,
               CASE WHEN isnan(CAST(Census_Block_2010 AS DOUBLE)) THEN NULL ELSE CAST(Census_Block_2010 AS DOUBLE) END AS Census_Block_2010,
               CASE WHEN isnan(CAST(Census_Block_Group_2010 AS DOUBLE)) THEN NULL ELSE CAST(Census_Block_Group_2010 AS DOUBLE) END AS Census_Block_Group_2010,
               CASE WHEN isnan(CAST(GEOID10 AS DOUBLE)) THEN NULL ELSE CAST(GEOID10 AS DOUBLE) END AS GEOID10,
               CASE WHEN isnan(CAST(Census_Block_2020 AS DOUBLE)) THEN NULL ELSE CAST(Census_Block_2020 AS DOUBLE) END AS Census_Block_2020,
               CASE WHEN isnan(CAST(Census_Block_Group_2020 AS DOUBLE)) THEN NULL ELSE CAST(Census_Block_Group_2020 AS DOUBLE) END AS Census_Block_Group_2020,
               CASE WHEN isnan(CAST(GEOID20 AS DOUBLE)) THEN NULL ELSE CAST(GEOID20 AS DOUBLE) END AS GEOID20,
               CASE WHEN isnan(CAST(Development_Site_Square_Feet AS DOUBLE)) THEN NULL ELSE CAST(Development_Site_Square_Feet AS DOUBLE) END AS Development_Site_Square_Feet,
               CASE WHEN isnan(CAST(Master_User_Permit_Number AS DOUBLE)) THEN NULL ELSE CAST(Master_User_Permit_Number AS DOUBLE) END AS Master_User_Permit_Number,
               CASE WHEN isnan(CAST(Parent_Construction_Permit AS DOUBLE)) THEN NULL ELSE CAST(Parent_Construction_Permit AS DOUBLE) END AS Parent_Construction_Permit,
               CASE WHEN isnan(CAST(Sort AS DOUBLE)) THEN NULL ELSE CAST(Sort AS DOUBLE) END AS Sort,
               CASE WHEN isnan(CAST(VillNumb AS DOUBLE)) THEN NULL ELSE CAST(VillNumb AS DOUBLE) END AS VillNumb,
               CASE WHEN isnan(CAST(MAF_ID AS DOUBLE)) THEN NULL ELSE CAST(MAF_ID AS DOUBLE) END AS MAF_ID,
               CASE WHEN isnan(CAST(DevSite_ID AS DOUBLE)) THEN NULL ELSE CAST(DevSite_ID AS DOUBLE) END AS DevSite_ID
               FROM building_permits)
      ON COLUMNS(*) INTO NAME column_name VALUE v)
GROUP BY column_name
