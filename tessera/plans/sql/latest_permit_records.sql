SELECT * FROM building_permits
QUALIFY row_number() OVER (PARTITION BY Permit_Number ORDER BY OBJECTID DESC) = 1
