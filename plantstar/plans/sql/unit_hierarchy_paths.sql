-- Each production unit's chain of parents up to its plant, by a recursive walk (DuckDB).
WITH RECURSIVE units AS (
WITH env AS (
    SELECT kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM plant_changes WHERE msg_value IS NOT NULL)
    WHERE topic LIKE '%.dbo.dw_production_unit'
), live AS (
    SELECT json_extract(v, '$.after') AS a, json_extract_string(v, '$.source.commit_lsn') AS lsn,
           TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) AS serial, kafka_offset
    FROM env WHERE json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.after')) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(json_extract(a, '$.id') AS BIGINT)
                               ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1
), members AS (
    SELECT json_extract_string(a, '$.code') AS codigo, TRY_CAST(json_extract(a, '$.id') AS BIGINT) AS natural_key,
           json_extract_string(a, '$.name') AS nome,
           CASE WHEN json_type(json_extract(a, '$.production_unit_id_parent')) IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(a, '$.production_unit_id_parent') AS INTEGER) END AS unidade_pai
    FROM live WHERE json_extract_string(a, '$.code') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(a, '$.code') ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1
)
SELECT row_number() OVER (ORDER BY codigo) AS sk_unidade_producao, codigo, natural_key, nome, unidade_pai FROM members
), nodes AS (
    SELECT natural_key, min(codigo) AS pcode, arg_min(unidade_pai, codigo) AS pparent FROM units
    WHERE natural_key IS NOT NULL GROUP BY natural_key
), walk AS (
    SELECT codigo, CAST(unidade_pai AS BIGINT) AS nxt, [codigo] AS path, [natural_key] AS seen, 0 AS depth FROM units
    UNION ALL
    SELECT w.codigo, CAST(n.pparent AS BIGINT), list_prepend(n.pcode, w.path), list_append(w.seen, n.natural_key), w.depth + 1
    FROM walk w JOIN nodes n ON n.natural_key = w.nxt
    WHERE NOT list_contains(w.seen, n.natural_key)
), final AS (
    SELECT w.*, CASE WHEN w.nxt IS NULL THEN 'root'
                     WHEN NOT EXISTS (SELECT 1 FROM nodes n WHERE n.natural_key = w.nxt) THEN 'broken'
                     ELSE 'cycle' END AS status
    FROM walk w QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY depth DESC) = 1
)
SELECT codigo, CASE WHEN status <> 'cycle' THEN path[1] END AS root_codigo, CAST(depth AS INTEGER) AS depth,
       array_to_string(path, '/') AS path, status = 'broken' AS broken, status = 'cycle' AS cycle
FROM final
