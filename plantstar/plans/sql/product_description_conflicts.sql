-- Product codes whose candidate descriptions from orders and attribute values disagree (DuckDB).
WITH qenv AS (
    SELECT kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM queue_changes WHERE msg_value IS NOT NULL)
    WHERE topic LIKE '%.dbo.dw_integration_queue'
), qlive AS (
    SELECT json_extract_string(v, '$.after.data') AS data, json_extract_string(v, '$.source.commit_lsn') AS lsn,
           TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) AS serial, kafka_offset
    FROM qenv WHERE json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.after')) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(json_extract(v, '$.after.id') AS BIGINT)
                               ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1
), docs AS (
    SELECT lsn, serial, kafka_offset,
           try(json(try(decode(try(from_base64(regexp_replace(data, '\s', '', 'g'))))))) AS doc FROM qlive
), orders AS (SELECT lsn, serial, kafka_offset, unnest(json_extract(doc, '$[*]')) AS o FROM docs WHERE json_type(doc) = 'ARRAY'),
from_orders AS (
    SELECT CASE WHEN d = '' THEN '' WHEN ltrim(d, '0') = '' THEN '0' ELSE ltrim(d, '0') END AS codigo,
           descricao, 0 AS src, lsn, serial, kafka_offset
    FROM (SELECT regexp_extract(json_extract_string(o, '$.rgMaterial'), '([0-9]+)$', 1) AS d,
                 json_extract_string(o, '$.descricaoProduto') AS descricao, lsn, serial, kafka_offset FROM orders)
    WHERE d IS NOT NULL
), penv AS (
    SELECT topic, kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM plant_changes WHERE msg_value IS NOT NULL)
    WHERE topic LIKE '%.dbo.dw_attribute' OR topic LIKE '%.dbo.dw_attribute_values'
), plive AS (
    SELECT split_part(topic, '.', -1) AS tbl, json_extract(v, '$.after') AS a,
           json_extract_string(v, '$.source.commit_lsn') AS lsn,
           TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) AS serial, kafka_offset
    FROM penv WHERE json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.after')) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY tbl, TRY_CAST(json_extract(v, '$.after.id') AS BIGINT)
                               ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1
), attrs AS (
    SELECT TRY_CAST(json_extract(a, '$.id') AS BIGINT) AS id, json_extract_string(a, '$.attribute') AS name
    FROM plive WHERE tbl = 'dw_attribute'
      AND json_extract_string(a, '$.attribute') IN ('productKey', 'productKey_str', 'productDescription', 'productDescription_str')
), vals AS (
    SELECT json_extract_string(p.a, '$.record_access_key') AS rak, json_extract_string(p.a, '$.value_string') AS vs,
           t.name IN ('productKey', 'productKey_str') AS is_key, p.lsn, p.serial, p.kafka_offset
    FROM plive p JOIN attrs t ON TRY_CAST(json_extract(p.a, '$.attribute_id') AS BIGINT) = t.id
    WHERE p.tbl = 'dw_attribute_values'
), keys AS (
    SELECT * FROM vals WHERE is_key
    QUALIFY row_number() OVER (PARTITION BY rak ORDER BY lsn DESC, serial DESC, kafka_offset DESC, vs DESC) = 1
), descs AS (
    SELECT * FROM vals WHERE NOT is_key
    QUALIFY row_number() OVER (PARTITION BY rak ORDER BY lsn DESC, serial DESC, kafka_offset DESC, vs DESC) = 1
), from_values AS (
    SELECT k.vs AS codigo, d.vs AS descricao, 1 AS src, k.lsn, k.serial, k.kafka_offset
    FROM keys k LEFT JOIN descs d ON k.rak IS NOT DISTINCT FROM d.rak
), cand AS (SELECT * FROM from_orders UNION ALL SELECT * FROM from_values)
SELECT codigo, count(DISTINCT descricao) + max(CASE WHEN descricao IS NULL THEN 1 ELSE 0 END) AS n_descriptions,
       count(*) FILTER (WHERE src = 0) AS n_from_orders, count(*) FILTER (WHERE src = 1) AS n_from_values
FROM cand WHERE codigo IS NOT NULL GROUP BY codigo
HAVING count(DISTINCT descricao) + max(CASE WHEN descricao IS NULL THEN 1 ELSE 0 END) >= 2
