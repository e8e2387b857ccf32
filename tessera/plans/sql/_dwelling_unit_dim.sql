SELECT dwelling_unit_id, dwelling_unit_type, dwelling_unit_type_code,
       substr(condo_parcel_or_plat, 1, 1) AS condo_parcel_or_plat
FROM dwelling_unit_keys
