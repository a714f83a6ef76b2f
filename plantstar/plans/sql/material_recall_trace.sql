-- Raw materials with the orders, labels and operators they reached (DuckDB).
WITH env AS (
    SELECT kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM queue_changes WHERE msg_value IS NOT NULL)
    WHERE topic LIKE '%.dbo.dw_integration_queue'
), live AS (
    SELECT TRY_CAST(json_extract(v, '$.after.id') AS BIGINT) AS id, json_extract_string(v, '$.after.data') AS data,
           json_extract_string(v, '$.source.commit_lsn') AS lsn, TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) AS serial, kafka_offset
    FROM env WHERE json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.after')) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY json_extract_string(v, '$.source.commit_lsn') DESC,
        TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) DESC, kafka_offset DESC) = 1
), docs AS (
    SELECT id, try(json(try(decode(try(from_base64(regexp_replace(data, '\s', '', 'g'))))))) AS doc FROM live
), o AS (
    SELECT id, i + 1 AS order_pos, json_extract(doc, '$[' || i || ']') AS o
    FROM (SELECT id, doc, unnest(range(json_array_length(doc)::BIGINT)) AS i FROM docs WHERE json_type(doc) = 'ARRAY')
), s AS (
    SELECT id, order_pos, o, j + 1 AS seq_pos, json_extract(o, '$.seq[' || j || ']') AS s
    FROM (SELECT *, unnest(range(coalesce(json_array_length(json_extract(o, '$.seq')), 0)::BIGINT)) AS j FROM o)
), p AS (
    SELECT id, order_pos, o, seq_pos, k + 1 AS op_pos, json_extract(s, '$.operacoes[' || k || ']') AS p
    FROM (SELECT *, unnest(range(coalesce(json_array_length(json_extract(s, '$.operacoes')), 0)::BIGINT)) AS k FROM s)
), c AS (
    SELECT id, order_pos, o, seq_pos, op_pos, p, m + 1 AS comp_pos, json_extract(p, '$.componentes[' || m || ']') AS c
    FROM (SELECT *, unnest(range(coalesce(json_array_length(json_extract(p, '$.componentes')), 0)::BIGINT)) AS m FROM p)
), newest AS (
    SELECT o.id, o.order_pos, json_extract_string(o.o, '$.numeroOrdem') AS nr, regexp_extract(json_extract_string(o.o, '$.rgMaterial'), '([0-9]+)$', 1) AS rg
    FROM o JOIN live USING (id) WHERE json_extract_string(o.o, '$.numeroOrdem') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nr ORDER BY lsn DESC, serial DESC, kafka_offset DESC, order_pos DESC) = 1
), materials AS (
    SELECT DISTINCT nr, rg, regexp_extract(json_extract_string(c, '$.componente'), '([0-9]+)$', 1) AS d FROM c JOIN newest USING (id, order_pos)
), step_messages AS (
    SELECT try(json(decode(msg_value))) AS v FROM step_feed WHERE msg_value IS NOT NULL
), steps AS (
    SELECT json_extract_string(v, '$.nr_ordem_producao') AS nr, count(DISTINCT json_extract_string(v, '$.etiqueta_valor')) AS n_labels,
           count(DISTINCT json_extract_string(v, '$.colaborador_codigo')) AS n_operators,
           min(CASE WHEN regexp_full_match(json_extract_string(v, '$.datahorainicio'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)')
                THEN try_strptime(replace(json_extract_string(v, '$.datahorainicio'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END) AS first_step,
           max(CASE WHEN regexp_full_match(json_extract_string(v, '$.datahorafinal'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)')
                THEN try_strptime(replace(json_extract_string(v, '$.datahorafinal'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END) AS last_step
    FROM step_messages WHERE json_type(v) = 'OBJECT' GROUP BY 1
)
SELECT DISTINCT CASE WHEN d = '' THEN '' WHEN ltrim(d, '0') = '' AND d IS NOT NULL THEN '0' ELSE ltrim(d, '0') END AS materia_prima, nr AS nr_producao, CASE WHEN rg = '' THEN '' WHEN ltrim(rg, '0') = '' AND rg IS NOT NULL THEN '0' ELSE ltrim(rg, '0') END AS produto,
       coalesce(n_labels, 0) AS n_labels, coalesce(n_operators, 0) AS n_operators, first_step, last_step
FROM materials LEFT JOIN steps USING (nr) WHERE d <> ''
