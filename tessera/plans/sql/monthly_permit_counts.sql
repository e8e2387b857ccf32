-- with: permit_source, typed, staging
SELECT strftime(permit_issued_date, '%Y-%m') AS "Year-Month", count(*) AS permit_count
FROM staging
WHERE permit_issued_date >= TIMESTAMP '2022-01-01' AND permit_issued_date < TIMESTAMP '2023-01-01'
GROUP BY 1
