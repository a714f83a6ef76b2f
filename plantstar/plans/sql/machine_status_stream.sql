-- Latest stop and reading of every machine (DuckDB).
WITH env AS (
    SELECT try(json(decode(msg_value))) AS v, kafka_offset FROM plant_changes
    WHERE msg_value IS NOT NULL AND topic LIKE '%.dbo.dw_production_unit'
), units AS (
    SELECT DISTINCT code FROM (
        SELECT json_extract_string(v, '$.after.code') AS code FROM env WHERE json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.after')) = 'OBJECT'
        QUALIFY row_number() OVER (PARTITION BY TRY_CAST(json_extract(v, '$.after.id') AS BIGINT) ORDER BY json_extract_string(v, '$.source.commit_lsn') DESC,
            TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) DESC, kafka_offset DESC) = 1)
), stop_messages AS (
    SELECT kafka_partition, kafka_offset, try(json(decode(msg_value))) AS v FROM stop_feed WHERE msg_value IS NOT NULL
), stops AS (
    SELECT json_extract_string(v, '$.unidade_producao') AS code,
           CASE WHEN regexp_full_match(json_extract_string(v, '$.data_inicio'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)')
                THEN try_strptime(replace(json_extract_string(v, '$.data_inicio'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS stop_start,
           CASE WHEN regexp_full_match(json_extract_string(v, '$.data_fim'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)')
                THEN try_strptime(replace(json_extract_string(v, '$.data_fim'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS stop_end,
           json_extract_string(v, '$.parada_codigo') AS stop_code
    FROM stop_messages WHERE json_type(v) = 'OBJECT' AND stop_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY stop_start DESC, kafka_partition DESC, kafka_offset DESC) = 1
), reading_messages AS (
    SELECT kafka_partition, kafka_offset, try(json(decode(msg_value))) AS v FROM reading_feed WHERE msg_value IS NOT NULL
), readings AS (
    SELECT json_extract_string(v, '$.codigo_unidade_producao') AS code,
           CASE WHEN regexp_full_match(json_extract_string(v, '$.data_atributo'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)')
                THEN try_strptime(replace(json_extract_string(v, '$.data_atributo'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS last_reading,
           json_extract_string(v, '$.nr_ordem_producao') AS nr_producao
    FROM reading_messages WHERE json_type(v) = 'OBJECT' AND last_reading IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY last_reading DESC, kafka_partition DESC, kafka_offset DESC) = 1
)
SELECT code AS unidade_producao,
       CASE WHEN stop_start IS NULL OR last_reading > coalesce(stop_end, stop_start) THEN 'running' ELSE 'stopped' END AS status,
       last_reading, nr_producao, stop_start, stop_end, stop_code
FROM units LEFT JOIN stops USING (code) LEFT JOIN readings USING (code)
WHERE stop_start IS NOT NULL OR last_reading IS NOT NULL
