SELECT *, 0 AS export_position FROM building_permits
