-- with: permit_source, typed, staging
SELECT * FROM staging
