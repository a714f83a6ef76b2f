-- Daily reading statistics per machine and attribute; resent payloads count once (DuckDB).
WITH msgs AS (
    SELECT try(json(decode(msg_value))) AS v FROM (SELECT DISTINCT msg_value FROM reading_feed WHERE msg_value IS NOT NULL)
), r AS (
    SELECT json_extract_string(v, '$.codigo_unidade_producao') AS codigo_unidade_producao,
           json_extract_string(v, '$.atributo_codigo') AS atributo_codigo,
           CASE WHEN regexp_full_match(json_extract_string(v, '$.data_atributo'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)') THEN try_strptime(replace(json_extract_string(v, '$.data_atributo'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS t,
           replace(trim(json_extract_string(v, '$.valor'), ' '), ',', '.') AS s
    FROM msgs WHERE json_type(v) = 'OBJECT'
), n AS (
    SELECT *, CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(s AS DOUBLE) END AS x FROM r
)
SELECT codigo_unidade_producao, atributo_codigo, CAST(t AS DATE) AS dia, count(x) AS n_numeric,
       count(*) - count(x) AS n_invalid, min(x) AS min_valor, max(x) AS max_valor, avg(x) AS avg_valor
FROM n WHERE t IS NOT NULL GROUP BY ALL
