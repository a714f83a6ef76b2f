-- The scrap posting with which each order first passed its planned scrap (DuckDB).
WITH msgs AS (
    SELECT p.kafka_partition, p.kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT msg_value, min((kafka_partition, kafka_offset)) AS first FROM scrap_feed WHERE msg_value IS NOT NULL GROUP BY topic, msg_value),
         LATERAL (SELECT first[1] AS kafka_partition, first[2] AS kafka_offset) AS p
), scrap AS (
    SELECT kafka_partition, kafka_offset, json_extract_string(v, '$.nr_ordem_producao') AS nr, json_extract_string(v, '$.codigo_refugo') AS refugo,
           json_extract_string(v, '$.codigo_unidade_producao') AS unidade, json_extract_string(v, '$.refugo_quantidade') AS qtd,
           CASE WHEN regexp_full_match(json_extract_string(v, '$.data_apontamento'),
                                       '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)')
                THEN try_strptime(replace(json_extract_string(v, '$.data_apontamento'), 'T', ' '),
                                  ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS t
    FROM msgs WHERE json_type(v) = 'OBJECT'
), qenv AS (
    SELECT kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM queue_changes WHERE msg_value IS NOT NULL)
    WHERE topic LIKE '%.dbo.dw_integration_queue'
), qlive AS (
    SELECT TRY_CAST(json_extract(v, '$.after.id') AS BIGINT) AS id, json_extract_string(v, '$.after.data') AS data, json_extract_string(v, '$.source.commit_lsn') AS lsn, TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) AS serial, kafka_offset
    FROM qenv WHERE json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.after')) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(json_extract(v, '$.after.id') AS BIGINT)
        ORDER BY json_extract_string(v, '$.source.commit_lsn') DESC,
                 TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) DESC, kafka_offset DESC) = 1
), qdocs AS (
    SELECT lsn, serial, kafka_offset, try(json(try(decode(try(from_base64(regexp_replace(data, '\s', '', 'g'))))))) AS doc FROM qlive
), qorders AS (
    SELECT lsn, serial, kafka_offset, i + 1 AS pos, json_extract(doc, '$[' || i || ']') AS o
    FROM (SELECT *, unnest(range(json_array_length(doc)::BIGINT)) AS i FROM qdocs WHERE json_type(doc) = 'ARRAY')
), planned AS (
    SELECT json_extract_string(o, '$.numeroOrdem') AS nr,
           TRY_CAST(json_extract(o, '$.qtdeProduzir') AS DECIMAL(18,0)) * TRY_CAST(json_extract_string(o, '$.percentualRefugoPrevisto') AS DECIMAL(12,6))
               * 0.01 AS tolerance
    FROM qorders WHERE json_extract_string(o, '$.numeroOrdem') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nr ORDER BY lsn DESC, serial DESC, kafka_offset DESC, pos DESC) = 1
), valid AS (
    SELECT *, CAST(replace(replace(trim(qtd, ' '), '.', ''), ',', '.') AS DECIMAL(38,9)) AS q FROM scrap
    WHERE t IS NOT NULL AND regexp_full_match(replace(replace(trim(qtd, ' '), '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
), running AS (
    SELECT *, sum(q) OVER (PARTITION BY nr ORDER BY t, kafka_partition, kafka_offset ROWS UNBOUNDED PRECEDING) AS loss FROM valid
)
SELECT nr AS nr_producao, t AS data_apontamento, unidade AS codigo_unidade_producao, refugo AS codigo_refugo,
       CAST(tolerance AS DOUBLE) AS tolerance_quantity, CAST(loss AS DOUBLE) AS loss_quantity
FROM running JOIN planned USING (nr) WHERE loss > tolerance
QUALIFY row_number() OVER (PARTITION BY nr ORDER BY t, kafka_partition, kafka_offset) = 1
