SELECT *, 0 AS export_position FROM permit_updates
