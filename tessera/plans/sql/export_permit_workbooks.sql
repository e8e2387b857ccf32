-- with: permit_source, typed, staging
, per_year AS (
    SELECT CAST(year(permit_issued_date) AS INTEGER) AS issue_year, count(*) AS n
    FROM staging GROUP BY 1
)
SELECT issue_year, CAST(w AS INTEGER) AS workbook,
       least(1048575, n - (w - 1) * 1048575) AS rows
FROM (SELECT issue_year, n, unnest(range(1, CAST(ceil(n / 1048575.0) AS BIGINT) + 1)) AS w
      FROM per_year)
