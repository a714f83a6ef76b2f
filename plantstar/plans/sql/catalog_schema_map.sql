-- Row schema (as DDL text) and topic of each base table, from the column catalog (DuckDB).
WITH t AS (SELECT DISTINCT table_name FROM column_catalog WHERE table_schema = 'dbo' AND table_type = 'BASE TABLE'),
c AS (
    SELECT table_name, ordinal_position, column_name || ' ' || CASE
        WHEN data_type IN ('varchar', 'char', 'text', 'nvarchar', 'nchar', 'ntext') THEN 'STRING'
        WHEN data_type IN ('int', 'smallint', 'tinyint') THEN 'INT'
        WHEN data_type = 'bigint' THEN 'BIGINT'
        WHEN data_type IN ('float', 'real') THEN 'FLOAT'
        WHEN data_type IN ('decimal', 'numeric') THEN 'DECIMAL(10,0)'
        WHEN data_type = 'bit' THEN 'BOOLEAN'
        WHEN data_type IN ('datetime', 'smalldatetime') THEN 'TIMESTAMP'
        ELSE 'STRING' END AS col
    FROM column_catalog
)
SELECT t.table_name, 'mes.plantdb.dbo.' || t.table_name AS topic,
       string_agg(col, ', ' ORDER BY ordinal_position) AS ddl, CAST(count(*) AS INTEGER) AS n_columns
FROM t JOIN c USING (table_name) GROUP BY t.table_name
