-- with: permit_source, typed, staging
SELECT type_of_permit, CAST(year(permit_issued_date) AS INTEGER) AS issue_year, count(*) AS permits,
       median(CAST(permit_issued_date AS DATE) - CAST(application_date AS DATE)) AS median_days_to_issue,
       median(CAST(permit_final_date AS DATE) - CAST(permit_issued_date AS DATE)) AS median_days_to_final
FROM staging
GROUP BY type_of_permit, year(permit_issued_date)
