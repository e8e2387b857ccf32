WITH stacked AS (
    SELECT 'Application_Date' AS column_name, Application_Date AS raw_value FROM building_permits
    UNION ALL SELECT 'Issued_Date', Issued_Date FROM building_permits
    UNION ALL SELECT 'Final_Date', Final_Date FROM building_permits
)
SELECT column_name, raw_value, count(*) AS rows
FROM stacked
WHERE raw_value IS NOT NULL
  AND coalesce(try_strptime(raw_value, '%Y-%m-%d'), try_strptime(raw_value, '%Y-%m-%d %H:%M:%S'),
               try_strptime(raw_value, '%m/%d/%Y')) IS NULL
GROUP BY column_name, raw_value
