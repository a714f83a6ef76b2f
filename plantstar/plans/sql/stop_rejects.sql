-- Stop messages the stop fact cannot load, with the first failing check (DuckDB).
WITH msgs AS (
    SELECT kafka_partition, kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_value FROM stop_feed)
), stops AS (
    SELECT kafka_partition, kafka_offset, coalesce(json_type(v) = 'OBJECT', false) AS ok,
           json_extract_string(v, '$.ordem_producao') AS ordem, json_extract_string(v, '$.unidade_producao') AS unidade,
           json_extract_string(v, '$.parada_codigo') AS codigo,
           CASE WHEN regexp_full_match(json_extract_string(v, '$.data_inicio'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)')
                THEN try_strptime(replace(json_extract_string(v, '$.data_inicio'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS t0,
           CASE WHEN regexp_full_match(json_extract_string(v, '$.data_fim'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)')
                THEN try_strptime(replace(json_extract_string(v, '$.data_fim'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS t1
    FROM msgs
), env AS (
    SELECT topic, kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM plant_changes WHERE msg_value IS NOT NULL)
), live AS (
    SELECT split_part(topic, '.', -1) AS tbl, json_extract(v, '$.after') AS a
    FROM env WHERE topic LIKE '%.dbo.%' AND json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.after')) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY tbl, TRY_CAST(json_extract(v, '$.after.id') AS BIGINT)
        ORDER BY json_extract_string(v, '$.source.commit_lsn') DESC, TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) DESC, kafka_offset DESC) = 1
), units AS (SELECT DISTINCT json_extract_string(a, '$.code') AS codigo FROM live WHERE tbl = 'dw_production_unit'),
cats AS (SELECT TRY_CAST(json_extract(a, '$.id') AS BIGINT) AS id FROM live WHERE tbl = 'dw_category'),
reasons AS (
    SELECT DISTINCT json_extract_string(r.a, '$.code') AS codigo FROM live r
    JOIN cats c ON TRY_CAST(json_extract(r.a, '$.category_id') AS BIGINT) = c.id WHERE r.tbl = 'dw_stop_record'
), checked AS (
    SELECT s.*, CASE
        WHEN NOT ok THEN 'bad_message' WHEN ordem IS NULL THEN 'null_order' WHEN t0 IS NULL THEN 'bad_start'
        WHEN t1 IS NULL THEN 'bad_end' WHEN unidade NOT IN (SELECT codigo FROM units WHERE codigo IS NOT NULL) OR unidade IS NULL THEN 'unknown_unit'
        WHEN codigo NOT IN (SELECT codigo FROM reasons WHERE codigo IS NOT NULL) OR codigo IS NULL THEN 'unknown_reason' END AS reason
    FROM stops s
)
SELECT kafka_partition, kafka_offset, reason, ordem AS ordem_producao, unidade AS unidade_producao, codigo AS parada_codigo
FROM checked WHERE reason IS NOT NULL
