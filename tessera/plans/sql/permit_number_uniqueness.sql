-- with: permit_source, typed
SELECT count(*) AS n_rows,
       count(DISTINCT permit_number) + max(CASE WHEN permit_number IS NULL THEN 1 ELSE 0 END)
           AS n_keys,
       count(*) = count(DISTINCT permit_number)
                  + max(CASE WHEN permit_number IS NULL THEN 1 ELSE 0 END) AS is_unique
FROM typed WHERE permit_issued_date >= TIMESTAMP '2012-01-01'
