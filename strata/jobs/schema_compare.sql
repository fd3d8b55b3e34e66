SELECT * FROM (VALUES ('landing_date', 'removed', 'date', NULL), ('source_file', 'removed', 'string', NULL))
    t(column_name, change, old_type, new_type)
