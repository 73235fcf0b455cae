-- DuckDB's names for the kinds of JSON value, and ours.
SELECT *
FROM (VALUES
    ('NULL', 'null'), ('BOOLEAN', 'boolean'), ('BIGINT', 'number'), ('UBIGINT', 'number'), ('DOUBLE', 'number'),
    ('VARCHAR', 'string'), ('ARRAY', 'array'), ('OBJECT', 'object')
) AS kinds(kind, json_type)
