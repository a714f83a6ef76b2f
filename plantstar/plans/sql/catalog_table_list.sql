-- Base tables of schema dbo with their entity names (DuckDB).
SELECT table_name,
       array_to_string(list_transform(string_split(regexp_replace(table_name, '^dw_', ''), '_'),
                                      lambda p: upper(p[1]) || lower(p[2:])), '') AS entity_name
FROM (SELECT DISTINCT table_name FROM column_catalog WHERE table_schema = 'dbo' AND table_type = 'BASE TABLE')
