SELECT CAST(row_number() OVER (
           ORDER BY substr(md5(concat_ws(chr(31), coalesce(permit_stage, chr(1)),
                                         coalesce(type_of_permit, chr(1)),
                                         coalesce(source, chr(1)))), 1, 3),
                    permit_stage NULLS FIRST, type_of_permit NULLS FIRST,
                    source NULLS FIRST) AS INTEGER) AS permit_type_id,
       *
FROM (
    SELECT min(permit_stage) AS permit_stage, min(type_of_permit) AS type_of_permit,
           min(source) AS source
    FROM staging
    GROUP BY lower(strip_accents(permit_stage)), lower(strip_accents(type_of_permit)),
             lower(strip_accents(source)))
