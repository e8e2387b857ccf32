-- with: permit_source, typed, staging, permit_dates
SELECT * FROM permit_dates
