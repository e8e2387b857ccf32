SELECT CAST(row_number() OVER (
           ORDER BY substr(md5(concat_ws(chr(31), coalesce(zoning_primary_zone, chr(1)),
                                         coalesce(zoning_category, chr(1)),
                                         coalesce(zoning_classification, chr(1)),
                                         coalesce(zoning_all_zones, chr(1)),
                                         coalesce(zoning_reported_zone, chr(1)))), 1, 3),
                    zoning_primary_zone NULLS FIRST, zoning_category NULLS FIRST,
                    zoning_classification NULLS FIRST, zoning_all_zones NULLS FIRST,
                    zoning_reported_zone NULLS FIRST) AS INTEGER) AS zoning_id,
       *
FROM (
    SELECT min(zoning_primary_zone) AS zoning_primary_zone,
           min(zoning_category) AS zoning_category,
           min(zoning_classification) AS zoning_classification,
           min(zoning_all_zones) AS zoning_all_zones,
           min(zoning_reported_zone) AS zoning_reported_zone
    FROM staging
    GROUP BY lower(strip_accents(zoning_primary_zone)), lower(strip_accents(zoning_category)),
             lower(strip_accents(zoning_classification)), lower(strip_accents(zoning_all_zones)),
             lower(strip_accents(zoning_reported_zone)))
