-- with: permit_source=merged_source, typed, staging
SELECT * FROM staging
