-- with: permit_source, typed, staging, location_keys, zoning_keys, permit_type_keys, dwelling_unit_keys, location_dim, fact_permits
SELECT min(label) AS zoning_classification,
       count(*) FILTER (gone IS NOT NULL AND new IS NOT NULL) AS neighborhoods,
       CASE WHEN count(DISTINCT gone) FILTER (new IS NOT NULL) > 1 AND count(DISTINCT new) FILTER (gone IS NOT NULL) > 1
            THEN corr(gone, new) END AS correlation
FROM (SELECT lower(strip_accents(z.zoning_classification)) AS zoning, min(z.zoning_classification) AS label,
             sum(f.demolished_units_permitted) AS gone, sum(f.new_units_permitted) AS new
      FROM fact_permits AS f
      JOIN zoning_keys AS z USING (zoning_id)
      JOIN location_dim AS l USING (location_id)
      GROUP BY lower(strip_accents(z.zoning_classification)), lower(strip_accents(l.neighborhood)))
GROUP BY zoning
