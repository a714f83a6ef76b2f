-- Stop-reason dimension with its category and OEE flag (DuckDB).
WITH env AS (
    SELECT topic, kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM plant_changes WHERE msg_value IS NOT NULL)
    WHERE topic LIKE '%.dbo.dw_stop_record' OR topic LIKE '%.dbo.dw_category'
), live AS (
    SELECT split_part(topic, '.', -1) AS tbl, json_extract(v, '$.after') AS a,
           json_extract_string(v, '$.source.commit_lsn') AS lsn,
           TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) AS serial, kafka_offset
    FROM env WHERE json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.after')) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY tbl, TRY_CAST(json_extract(a, '$.id') AS BIGINT)
                               ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1
), cats AS (
    SELECT TRY_CAST(json_extract(a, '$.id') AS BIGINT) AS id, json_extract_string(a, '$.description') AS categoria
    FROM live WHERE tbl = 'dw_category'
), members AS (
    SELECT json_extract_string(r.a, '$.code') AS codigo, TRY_CAST(json_extract(r.a, '$.id') AS BIGINT) AS natural_key,
           json_extract_string(r.a, '$.description') AS nome, json_extract_string(r.a, '$.pnp_pp') AS tipo, c.categoria,
           CASE WHEN json_extract_string(r.a, '$.descontar_producao') = 'SIM' THEN 'S' ELSE 'N' END AS oee_sn
    FROM live r JOIN cats c ON TRY_CAST(json_extract(r.a, '$.category_id') AS BIGINT) = c.id
    WHERE r.tbl = 'dw_stop_record' AND json_extract_string(r.a, '$.code') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(r.a, '$.code') ORDER BY r.lsn DESC, r.serial DESC, r.kafka_offset DESC) = 1
)
SELECT row_number() OVER (ORDER BY codigo) AS sk_parada, codigo, natural_key, nome, tipo, categoria, oee_sn FROM members
