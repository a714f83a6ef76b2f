-- Cycle-step dimension: attributes of attribute group 1 (DuckDB).
WITH env AS (
    SELECT topic, kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM plant_changes WHERE msg_value IS NOT NULL)
    WHERE topic LIKE '%.dbo.dw_attribute' OR topic LIKE '%.dbo.dw_attribute_group'
), live AS (
    SELECT split_part(topic, '.', -1) AS tbl, json_extract(v, '$.after') AS a
    FROM env WHERE json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.after')) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY tbl, TRY_CAST(json_extract(a, '$.id') AS BIGINT)
        ORDER BY json_extract_string(v, '$.source.commit_lsn') DESC,
                 TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) DESC, kafka_offset DESC) = 1
)
SELECT row_number() OVER (ORDER BY codigo) AS sk_microtempo, codigo, nome FROM (
    SELECT TRY_CAST(json_extract(a, '$.id') AS BIGINT) AS codigo, json_extract_string(a, '$.title') AS nome
    FROM live WHERE tbl = 'dw_attribute' AND TRY_CAST(json_extract(a, '$.attribute_group_id') AS BIGINT) = 1
      AND EXISTS (SELECT 1 FROM live g WHERE g.tbl = 'dw_attribute_group' AND TRY_CAST(json_extract(g.a, '$.id') AS BIGINT) = 1))
WHERE codigo IS NOT NULL
