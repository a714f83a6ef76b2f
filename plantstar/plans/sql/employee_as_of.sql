-- The employee master as of 2024-02-15T00:00:00Z, replayed from the change log (DuckDB).
WITH env AS (
    SELECT kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM plant_changes WHERE msg_value IS NOT NULL)
    WHERE topic LIKE '%.dbo.dw_employee'
), versions AS (
    SELECT json_extract_string(v, '$.source.commit_lsn') AS lsn, TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) AS serial,
           kafka_offset, json_extract_string(v, '$.op') AS op, TRY_CAST(json_extract(v, '$.source.ts_ms') AS BIGINT) AS ts,
           coalesce(TRY_CAST(json_extract(v, '$.after.id') AS BIGINT), TRY_CAST(json_extract(v, '$.before.id') AS BIGINT)) AS id,
           json_extract(v, '$.after') AS a
    FROM env WHERE json_type(v) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY lsn, serial ORDER BY kafka_offset) = 1
), latest AS (
    SELECT * FROM versions WHERE ts <= 1707955200000
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1
)
SELECT id AS natural_key, json_extract_string(a, '$.re') AS codigo, json_extract_string(a, '$.name') AS nome,
       CASE json_extract_string(a, '$.active') WHEN 'SIM' THEN 'ATIVO' WHEN 'NAO' THEN 'INATIVO' ELSE '' END AS status
FROM latest WHERE op IS DISTINCT FROM 'd'
