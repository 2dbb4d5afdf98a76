-- The kind of a JSON value by DuckDB's name for its type.
SELECT unnest(['NULL', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR', 'ARRAY', 'OBJECT']) AS json_type,
    unnest(['json_null', 'boolean', 'number', 'number', 'number', 'string', 'array', 'object']) AS kind
