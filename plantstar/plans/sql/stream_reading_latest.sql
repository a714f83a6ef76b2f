-- Latest reading per machine and attribute (DuckDB).
WITH m AS (
    SELECT kafka_partition, kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_value FROM reading_feed WHERE msg_value IS NOT NULL)
), r AS (
    SELECT kafka_partition, kafka_offset, json_extract_string(v, '$.codigo_unidade_producao') AS codigo_unidade_producao,
           json_extract_string(v, '$.atributo_codigo') AS atributo_codigo, json_extract_string(v, '$.valor') AS valor,
           CASE WHEN regexp_full_match(json_extract_string(v, '$.data_atributo'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)')
                THEN try_strptime(replace(json_extract_string(v, '$.data_atributo'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS data_atributo
    FROM m WHERE json_type(v) = 'OBJECT'
)
SELECT codigo_unidade_producao, atributo_codigo, data_atributo, valor,
       CASE WHEN regexp_full_match(replace(trim(valor, ' '), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN CAST(replace(trim(valor, ' '), ',', '.') AS DOUBLE) END AS valor_num
FROM r WHERE data_atributo IS NOT NULL AND codigo_unidade_producao IS NOT NULL AND atributo_codigo IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY codigo_unidade_producao, atributo_codigo
                           ORDER BY data_atributo DESC, kafka_partition DESC, kafka_offset DESC) = 1
