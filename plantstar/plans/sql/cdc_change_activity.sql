-- Master-data changes per source table, operation and UTC day; a redelivered envelope is one change (DuckDB).
WITH env AS (
    SELECT topic, kafka_partition, kafka_offset, try(json(decode(msg_value))) AS v FROM (
        SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM plant_changes WHERE msg_value IS NOT NULL UNION ALL
        SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM queue_changes WHERE msg_value IS NOT NULL)
), e AS (
    SELECT json_extract_string(v, '$.source.table') AS source_table, json_extract_string(v, '$.op') AS op,
           TRY_CAST(json_extract(v, '$.ts_ms') AS BIGINT) AS ts_ms,
           coalesce(TRY_CAST(json_extract(v, '$.after.id') AS BIGINT), TRY_CAST(json_extract(v, '$.before.id') AS BIGINT)) AS id,
           json_extract_string(v, '$.source.commit_lsn') AS lsn, TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) AS serial,
           topic, kafka_partition, kafka_offset
    FROM env WHERE json_type(v) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY source_table, lsn, serial ORDER BY topic, kafka_partition, kafka_offset) = 1
)
SELECT source_table, op, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS dia, count(*) AS n_changes, count(DISTINCT id) AS n_keys
FROM e GROUP BY ALL
