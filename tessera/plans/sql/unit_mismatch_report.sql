-- with: permit_source, typed, staging
SELECT permit_number, new_units_permitted, demolished_units_permitted, net_units_permitted
FROM staging WHERE unit_mismatch
