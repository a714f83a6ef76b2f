-- Raw-material dimension from the components of every queued order (DuckDB).
WITH env AS (
    SELECT kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM queue_changes WHERE msg_value IS NOT NULL)
    WHERE topic LIKE '%.dbo.dw_integration_queue'
), live AS (
    SELECT json_extract_string(v, '$.after.data') AS data, json_extract_string(v, '$.source.commit_lsn') AS lsn,
           TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) AS serial, kafka_offset
    FROM env WHERE json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.after')) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(json_extract(v, '$.after.id') AS BIGINT)
                               ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1
), docs AS (
    SELECT lsn, serial, kafka_offset,
           try(json(try(decode(try(from_base64(regexp_replace(data, '\s', '', 'g'))))))) AS doc FROM live
), orders AS (SELECT lsn, serial, kafka_offset, unnest(json_extract(doc, '$[*]')) AS o FROM docs WHERE json_type(doc) = 'ARRAY'),
seqs AS (SELECT lsn, serial, kafka_offset, unnest(json_extract(o, '$.seq[*]')) AS s FROM orders),
ops AS (SELECT lsn, serial, kafka_offset, unnest(json_extract(s, '$.operacoes[*]')) AS op FROM seqs),
comps AS (SELECT lsn, serial, kafka_offset, unnest(json_extract(op, '$.componentes[*]')) AS c FROM ops),
coded AS (
    SELECT lsn, serial, kafka_offset, json_extract_string(c, '$.denominacao') AS nome,
           regexp_extract(json_extract_string(c, '$.componente'), '([0-9]+)$', 1) AS digits
    FROM comps
), members AS (
    SELECT CASE WHEN digits = '' THEN '' WHEN ltrim(digits, '0') = '' THEN '0' ELSE ltrim(digits, '0') END AS codigo,
           nome, lsn, serial, kafka_offset
    FROM coded
)
SELECT row_number() OVER (ORDER BY codigo) AS sk_materia_prima, codigo, nome FROM (
    SELECT * FROM members WHERE codigo IS NOT NULL AND codigo <> ''
    QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY lsn DESC, serial DESC, kafka_offset DESC, nome ASC NULLS LAST) = 1)
