-- Readings whose cycle step never arrived (DuckDB).
WITH r AS (
    SELECT kafka_partition, kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_value FROM reading_feed WHERE msg_value IS NOT NULL)
), s AS (
    SELECT DISTINCT TRY_CAST(json_extract(v, '$.id') AS BIGINT) AS id FROM (
        SELECT try(json(decode(msg_value))) AS v FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_value FROM step_feed WHERE msg_value IS NOT NULL))
    WHERE json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.id')) IN ('UBIGINT', 'BIGINT')
), rr AS (
    SELECT kafka_partition, kafka_offset,
           CASE WHEN json_type(json_extract(v, '$.id_microtempo')) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.id_microtempo') AS BIGINT) END AS id_microtempo,
           json_extract_string(v, '$.nr_ordem_producao') AS nr_ordem_producao, json_extract_string(v, '$.atributo_codigo') AS atributo_codigo
    FROM r WHERE json_type(v) = 'OBJECT'
)
SELECT * FROM rr WHERE id_microtempo IS NULL OR id_microtempo NOT IN (SELECT id FROM s WHERE id IS NOT NULL)
