-- with: permit_source, typed, staging
SELECT permit_number, null_columns FROM (
    SELECT permit_number, list_filter([
        CASE WHEN project_address IS NULL THEN 'project_address' END,
        CASE WHEN zoning_primary_zone IS NULL THEN 'zoning_primary_zone' END,
        CASE WHEN zoning_reported_zone IS NULL THEN 'zoning_reported_zone' END,
        CASE WHEN dwelling_unit_type IS NULL THEN 'dwelling_unit_type' END,
        CASE WHEN dwelling_unit_type_code IS NULL THEN 'dwelling_unit_type_code' END,
        CASE WHEN permit_stage IS NULL THEN 'permit_stage' END,
        CASE WHEN type_of_permit IS NULL THEN 'type_of_permit' END], lambda x: x IS NOT NULL)
        AS null_columns
    FROM staging WHERE permit_number IS NOT NULL)
WHERE len(null_columns) > 0
