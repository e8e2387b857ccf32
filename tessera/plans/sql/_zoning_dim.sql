SELECT * FROM zoning_keys
