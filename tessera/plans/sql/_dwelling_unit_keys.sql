SELECT CAST(row_number() OVER (
           ORDER BY substr(md5(concat_ws(chr(31), coalesce(dwelling_unit_type, chr(1)),
                                         coalesce(dwelling_unit_type_code, chr(1)),
                                         coalesce(condo_parcel_or_plat, chr(1)))), 1, 3),
                    dwelling_unit_type NULLS FIRST, dwelling_unit_type_code NULLS FIRST,
                    condo_parcel_or_plat NULLS FIRST) AS INTEGER) AS dwelling_unit_id,
       *
FROM (
    SELECT min(dwelling_unit_type) AS dwelling_unit_type,
           min(dwelling_unit_type_code) AS dwelling_unit_type_code,
           min(condo_parcel_or_plat) AS condo_parcel_or_plat
    FROM staging
    GROUP BY lower(strip_accents(dwelling_unit_type)),
             lower(strip_accents(dwelling_unit_type_code)),
             lower(strip_accents(condo_parcel_or_plat)))
