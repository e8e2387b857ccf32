SELECT permit_number, CAST(application_date AS DATE) AS application_date,
       CAST(permit_issued_date AS DATE) AS issued_date,
       CAST(permit_final_date AS DATE) AS final_date,
       CAST(quarter_issued AS INTEGER) AS issued_quarter,
       CAST(quarter_final AS INTEGER) AS final_quarter
FROM staging WHERE permit_number IS NOT NULL
