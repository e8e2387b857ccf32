-- with: permit_source, typed, staging, location_keys, zoning_keys, permit_type_keys, dwelling_unit_keys
SELECT s.permit_number, l.n * z.n * d.n * t.n AS candidates
FROM staging AS s
JOIN (SELECT lower(strip_accents(project_address)) AS k, count(*) AS n FROM location_keys
      WHERE project_address IS NOT NULL GROUP BY 1) AS l
  ON lower(strip_accents(s.project_address)) = l.k
JOIN (SELECT lower(strip_accents(zoning_primary_zone)) AS k1,
             lower(strip_accents(zoning_reported_zone)) AS k2, count(*) AS n
      FROM zoning_keys WHERE zoning_primary_zone IS NOT NULL AND zoning_reported_zone IS NOT NULL
      GROUP BY 1, 2) AS z
  ON lower(strip_accents(s.zoning_primary_zone)) = z.k1
 AND lower(strip_accents(s.zoning_reported_zone)) = z.k2
JOIN (SELECT lower(strip_accents(dwelling_unit_type)) AS k1,
             lower(strip_accents(dwelling_unit_type_code)) AS k2, count(*) AS n
      FROM dwelling_unit_keys
      WHERE dwelling_unit_type IS NOT NULL AND dwelling_unit_type_code IS NOT NULL
      GROUP BY 1, 2) AS d
  ON lower(strip_accents(s.dwelling_unit_type)) = d.k1
 AND lower(strip_accents(s.dwelling_unit_type_code)) = d.k2
JOIN (SELECT lower(strip_accents(permit_stage)) AS k1, lower(strip_accents(type_of_permit)) AS k2,
             count(*) AS n
      FROM permit_type_keys WHERE permit_stage IS NOT NULL AND type_of_permit IS NOT NULL
      GROUP BY 1, 2) AS t
  ON lower(strip_accents(s.permit_stage)) = t.k1
 AND lower(strip_accents(s.type_of_permit)) = t.k2
WHERE s.permit_number IS NOT NULL
