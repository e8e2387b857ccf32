-- with: permit_source, typed, staging, location_keys, zoning_keys, permit_type_keys, dwelling_unit_keys
SELECT 'permit_dates' AS table_name, coalesce(CAST(permit_number AS VARCHAR), 'NULL') AS key_value,
       count(*) AS rows
FROM staging GROUP BY permit_number HAVING count(*) > 1 OR permit_number IS NULL
UNION ALL
SELECT 'zoning_dim', v.pair, count(*)
FROM staging AS s
JOIN (SELECT lower(strip_accents(zoning_primary_zone)) AS p,
             lower(strip_accents(zoning_reported_zone)) AS r,
             min(zoning_primary_zone) || '|' || min(zoning_reported_zone) AS pair
      FROM zoning_keys
      WHERE zoning_primary_zone IS NOT NULL AND zoning_reported_zone IS NOT NULL
      GROUP BY 1, 2 HAVING count(*) > 1) AS v
  ON lower(strip_accents(s.zoning_primary_zone)) = v.p
 AND lower(strip_accents(s.zoning_reported_zone)) = v.r
GROUP BY v.pair
