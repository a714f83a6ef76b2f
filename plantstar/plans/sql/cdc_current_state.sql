-- Latest version of every key of every master table; deleted keys give no row (DuckDB).
WITH env AS (
    SELECT kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM plant_changes WHERE msg_value IS NOT NULL)
), versions AS (
    SELECT json_extract_string(v, '$.source.table') AS source_table,
           coalesce(TRY_CAST(json_extract(v, '$.after.id') AS BIGINT), TRY_CAST(json_extract(v, '$.before.id') AS BIGINT)) AS id,
           json_extract_string(v, '$.op') AS op, json_extract_string(v, '$.source.commit_lsn') AS commit_lsn,
           TRY_CAST(json_extract(v, '$.ts_ms') AS BIGINT) AS ts_ms,
           TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) AS serial, kafka_offset
    FROM env WHERE json_type(v) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY commit_lsn DESC, serial DESC, kafka_offset DESC) = 1
)
SELECT source_table, id, op, commit_lsn, ts_ms FROM versions WHERE op IS DISTINCT FROM 'd'
