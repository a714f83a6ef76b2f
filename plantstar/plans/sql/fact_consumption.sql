-- Consumption fact: postings resolved to unit, product, shift and date keys (DuckDB).
WITH units AS (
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
), products AS (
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
    SELECT row_number() OVER (ORDER BY codigo) AS sk_produto, codigo, 'RG ' || codigo AS nome, descricao FROM (
        SELECT * FROM cand WHERE codigo IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY src DESC, lsn DESC, serial DESC, kafka_offset DESC,
                                                            descricao ASC NULLS LAST) = 1)
), shifts AS (
    WITH env AS (
        SELECT topic, kafka_offset, try(json(decode(msg_value))) AS v
        FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM plant_changes WHERE msg_value IS NOT NULL)
        WHERE topic LIKE '%.dbo.dw_shift'
    ), live AS (
        SELECT json_extract(v, '$.after') AS a, json_extract_string(v, '$.source.commit_lsn') AS lsn,
               TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) AS serial, kafka_offset
        FROM env WHERE json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.after')) = 'OBJECT'
        QUALIFY row_number() OVER (PARTITION BY TRY_CAST(json_extract(a, '$.id') AS BIGINT)
                                   ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1
    ), members AS (
        SELECT json_extract_string(a, '$.code') AS codigo, TRY_CAST(json_extract(a, '$.id') AS BIGINT) AS natural_key,
               json_extract_string(a, '$.description') AS descricao, json_extract_string(a, '$.hour_begin') AS hora_inicio,
               json_extract_string(a, '$.hour_end') AS hora_fim, json_extract_string(a, '$.journey') AS jornada
        FROM live WHERE json_extract_string(a, '$.code') IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY json_extract_string(a, '$.code') ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1
    )
    SELECT row_number() OVER (ORDER BY codigo) AS sk_turno, codigo, natural_key, descricao, hora_inicio, hora_fim, jornada
    FROM members
), postings AS (
    WITH m AS (
        SELECT kafka_partition, kafka_offset, try(json(decode(msg_value))) AS v
        FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_value FROM consumption_feed WHERE msg_value IS NOT NULL)
    )
    SELECT kafka_partition, kafka_offset, json_extract_string(v, '$.etiqueta_codigo') AS etiqueta_codigo, json_extract_string(v, '$.operacao_nome') AS operacao_nome, json_extract_string(v, '$.ordem_producao') AS ordem_producao, json_extract_string(v, '$.unidade_producao_id') AS unidade_producao_id,
           CASE WHEN regexp_full_match(json_extract_string(v, '$.data'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)') THEN try_strptime(replace(json_extract_string(v, '$.data'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS data,
           CASE WHEN json_type(json_extract(v, '$.quantidade')) IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.quantidade') AS FLOAT) END AS quantidade,
           json_extract_string(v, '$.origem') AS origem, json_extract_string(v, '$.destino') AS destino,
           CASE WHEN json_type(json_extract(v, '$.quantidade_peca')) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.quantidade_peca') AS INTEGER) END AS quantidade_peca,
           json_extract_string(v, '$.turno_codigo_arg') AS turno_codigo_arg, json_extract_string(v, '$.codigo_produto') AS codigo_produto
    FROM m WHERE json_type(v) = 'OBJECT'
)
SELECT DISTINCT u.sk_unidade_producao AS fk_unidade_producao, p.sk_produto AS fk_produto_producao, s.sk_turno AS fk_turno_producao,
       CAST(strftime(c.data, '%Y%m%d') AS BIGINT) AS fk_data_consumo, strftime(c.data, '%H:%M:%S') AS hora_consumo,
       c.ordem_producao AS nr_producao, c.etiqueta_codigo, c.origem, c.destino, c.quantidade, c.quantidade_peca
FROM postings c JOIN units u ON c.unidade_producao_id = CAST(u.natural_key AS VARCHAR) JOIN products p ON c.codigo_produto = p.codigo
     JOIN shifts s ON c.turno_codigo_arg = s.codigo
WHERE c.ordem_producao IS NOT NULL AND c.data IS NOT NULL
