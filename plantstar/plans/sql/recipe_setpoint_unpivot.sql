-- One row per recipe and setting with setpoint, limits and an in-range flag (DuckDB).
WITH env AS (
    SELECT kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM plant_changes WHERE msg_value IS NOT NULL)
    WHERE topic LIKE '%.dbo.ftp_rg'
), live AS (
    SELECT json_extract(v, '$.after') AS a FROM env
    WHERE json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.after')) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY json_extract(v, '$.after.id')
        ORDER BY json_extract_string(v, '$.source.commit_lsn') DESC,
                 TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) DESC, kafka_offset DESC) = 1
), keys AS (
    SELECT a, unnest(json_keys(a)) AS k FROM live
), settings AS (
    SELECT a, substr(k, 1, length(k) - 4) AS b FROM keys WHERE k LIKE '%\_set' ESCAPE '\'
), complete AS (
    SELECT a, b FROM settings
    WHERE list_contains(json_keys(a), b || '_min') AND list_contains(json_keys(a), b || '_max')
), vals AS (
    SELECT TRY_CAST(json_extract(a, '$.id') AS BIGINT) AS id, json_extract_string(a, '$.rg') AS rg, b AS setting,
           TRY_CAST(json_extract_string(a, '$."' || b || '_set"') AS DOUBLE) AS setpoint,
           TRY_CAST(json_extract_string(a, '$."' || b || '_min"') AS DOUBLE) AS min_value,
           TRY_CAST(json_extract_string(a, '$."' || b || '_max"') AS DOUBLE) AS max_value
    FROM complete
)
SELECT *, CASE WHEN setpoint IS NOT NULL AND min_value IS NOT NULL AND max_value IS NOT NULL
               THEN min_value <= setpoint AND setpoint <= max_value END AS in_range
FROM vals
