-- with: permit_source, typed, staging
SELECT * FROM (
    WITH permits AS (
        SELECT neighborhood, lower(strip_accents(neighborhood)) AS place, coalesce(new_units_permitted, 0) AS units,
               CAST(date_trunc('month', permit_issued_date) AS DATE) AS issued,
               CAST(date_trunc('month', permit_final_date) AS DATE) AS final
        FROM staging
        WHERE permit_stage IS NULL OR lower(permit_stage) NOT IN ('canceled', 'expired', 'withdrawn')),
    months AS (SELECT place, issued AS month FROM permits UNION SELECT place, final FROM permits WHERE final IS NOT NULL)
    SELECT min(p.neighborhood) AS neighborhood, m.month,
           CAST(coalesce(sum(units) FILTER (issued = m.month), 0) AS BIGINT) AS started_units,
           CAST(coalesce(sum(units) FILTER (final = m.month), 0) AS BIGINT) AS completed_units,
           count(*) FILTER (issued <= m.month AND (final IS NULL OR final > m.month)) AS open_permits,
           CAST(coalesce(sum(units) FILTER (issued <= m.month AND (final IS NULL OR final > m.month)), 0) AS BIGINT) AS open_units
    FROM months AS m JOIN permits AS p ON p.place IS NOT DISTINCT FROM m.place
    GROUP BY m.place, m.month)
