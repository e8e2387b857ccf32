SELECT * FROM permit_type_keys
