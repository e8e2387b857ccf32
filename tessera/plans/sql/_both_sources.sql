SELECT *, 0 AS export_position FROM building_permits
UNION ALL
SELECT *, 1 AS export_position FROM permit_updates
