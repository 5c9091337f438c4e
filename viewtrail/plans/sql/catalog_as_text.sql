-- The catalogue after a trip through CSV, which cannot tell an empty value from a null.
SELECT nullif(COLUMNS(*)::VARCHAR, '')
FROM $catalog_extract
