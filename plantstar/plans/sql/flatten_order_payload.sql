-- One row per production order of every readable queued document (DuckDB).
WITH env AS (
    SELECT kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM queue_changes WHERE msg_value IS NOT NULL)
    WHERE topic LIKE '%.dbo.dw_integration_queue'
), live AS (
    SELECT TRY_CAST(json_extract(v, '$.after.id') AS BIGINT) AS id, json_extract_string(v, '$.after.data') AS data
    FROM env WHERE json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.after')) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(json_extract(v, '$.after.id') AS BIGINT)
        ORDER BY json_extract_string(v, '$.source.commit_lsn') DESC,
                 TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) DESC, kafka_offset DESC) = 1
), docs AS (
    SELECT id, try(json(try(decode(try(from_base64(regexp_replace(data, '\s', '', 'g'))))))) AS doc FROM live
), orders AS (
    SELECT id, unnest(range(json_array_length(doc)::BIGINT)) AS i, doc FROM docs WHERE json_type(doc) = 'ARRAY'
), o AS (SELECT id, i, json_extract(doc, '$[' || i || ']') AS o FROM orders)
SELECT id AS queue_id, CAST(i + 1 AS INTEGER) AS order_pos,
       json_extract_string(o, '$.numeroOrdem') AS numeroOrdem, json_extract_string(o, '$.rgMaterial') AS rgMaterial,
       json_extract_string(o, '$.descricaoProduto') AS descricaoProduto, json_extract_string(o, '$.statusOrdem') AS statusOrdem,
       json_extract_string(o, '$.turno') AS turno, json_extract_string(o, '$.centroDeTrabalho') AS centroDeTrabalho,
       json_extract_string(o, '$.inicio') AS inicio, json_extract_string(o, '$.fim') AS fim,
       TRY_CAST(json_extract(o, '$.qtdeProduzir') AS BIGINT) AS qtdeProduzir,
       TRY_CAST(json_extract(o, '$.qtdeRefugo') AS BIGINT) AS qtdeRefugo,
       CAST(coalesce((SELECT sum(coalesce(json_array_length(json_extract(op, '$.componentes')), 0))
                      FROM (SELECT unnest(json_extract(s, '$.operacoes[*]')) AS op
                            FROM (SELECT unnest(json_extract(o, '$.seq[*]')) AS s))), 0) AS INTEGER) AS n_components
FROM o
