-- Production fact: readings joined to their cycle step with eight keys resolved (DuckDB).
WITH d_unit AS (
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
),
d_product AS (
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
),
d_attr AS (
WITH env AS (
    SELECT kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM plant_changes WHERE msg_value IS NOT NULL)
    WHERE topic LIKE '%.dbo.dw_attribute'
), live AS (
    SELECT json_extract(v, '$.after') AS a, json_extract_string(v, '$.source.commit_lsn') AS lsn,
           TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) AS serial, kafka_offset,
           TRY_CAST(json_extract(v, '$.after.id') AS BIGINT) AS id
    FROM env WHERE json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.after')) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1
), rows AS (
    SELECT regexp_replace(regexp_replace(json_extract_string(a, '$.description'), ' MAX| MIN', '', 'g'),
                          '_set|_min|_max', '_val', 'g') AS codigo,
           regexp_replace(regexp_replace(json_extract_string(a, '$.attribute'), ' MAX| MIN', '', 'g'),
                          '_set|_min|_max', '_val', 'g') AS nome,
           CASE WHEN json_extract_string(a, '$.attribute') LIKE '%_bin%' THEN 'categórico'
                WHEN json_extract_string(a, '$.attribute') LIKE '%_ana%' THEN 'continua'
                WHEN json_extract_string(a, '$.attribute') LIKE '%_int%' THEN 'discreto'
                ELSE 'Sem registro' END AS classe,
           lsn, serial, kafka_offset, id
    FROM live
), per_nome AS (
    SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY nome ORDER BY lsn DESC, serial DESC, kafka_offset DESC, id ASC) = 1
), per_codigo AS (
    SELECT * FROM per_nome QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY lsn DESC, serial DESC, kafka_offset DESC, id ASC) = 1
)
SELECT row_number() OVER (ORDER BY codigo) AS sk_atributos, codigo, nome, classe, 'processo' AS tipo_atributo
FROM per_codigo WHERE codigo IS NOT NULL
),
d_step AS (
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
),
d_shift AS (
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
),
d_emp AS (
WITH env AS (
    SELECT topic, kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM plant_changes WHERE msg_value IS NOT NULL)
    WHERE topic LIKE '%.dbo.dw_employee'
), live AS (
    SELECT json_extract(v, '$.after') AS a, json_extract_string(v, '$.source.commit_lsn') AS lsn,
           TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) AS serial, kafka_offset
    FROM env WHERE json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.after')) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(json_extract(a, '$.id') AS BIGINT)
                               ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1
), src AS (
    SELECT json_extract_string(a, '$.re') AS codigo, json_extract_string(a, '$.name') AS nome,
           TRY_CAST(json_extract(a, '$.id') AS BIGINT) AS natural_key,
           CASE json_extract_string(a, '$.active') WHEN 'SIM' THEN 'ATIVO' WHEN 'NAO' THEN 'INATIVO' ELSE '' END AS status
    FROM live WHERE json_extract_string(a, '$.re') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(a, '$.re') ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1
), updated AS (
    SELECT t.sk_colaborador, t.codigo,
           CASE WHEN s.codigo IS NOT NULL THEN s.nome ELSE t.nome END AS nome,
           CASE WHEN s.codigo IS NOT NULL THEN s.natural_key ELSE t.natural_key END AS natural_key,
           CASE WHEN s.codigo IS NOT NULL THEN s.status ELSE t.status END AS status
    FROM employee_dim t LEFT JOIN src s ON t.codigo = s.codigo
), new AS (
    SELECT (SELECT coalesce(max(sk_colaborador), 0) FROM employee_dim)
           + row_number() OVER (ORDER BY s.codigo) AS sk_colaborador, s.codigo, s.nome, s.natural_key, s.status
    FROM src s WHERE s.codigo NOT IN (SELECT codigo FROM employee_dim WHERE codigo IS NOT NULL)
)
SELECT * FROM updated UNION ALL SELECT * FROM new
),
rmsg AS (
    SELECT try(json(decode(msg_value))) AS v FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_value FROM reading_feed WHERE msg_value IS NOT NULL)
), r AS (
    SELECT CASE WHEN json_type(json_extract(v, '$.id_microtempo')) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.id_microtempo') AS BIGINT) END AS id_microtempo,
           json_extract_string(v, '$.etiqueta_valor') AS etiqueta_valor, json_extract_string(v, '$.nr_ordem_producao') AS nr,
           json_extract_string(v, '$.microtempo_nome') AS microtempo_nome, json_extract_string(v, '$.atributo_codigo') AS atributo_codigo,
           json_extract_string(v, '$.valor') AS valor, json_extract_string(v, '$.produto_codigo') AS produto_codigo,
           json_extract_string(v, '$.codigo_unidade_producao') AS unidade
    FROM rmsg WHERE json_type(v) = 'OBJECT'
), smsg AS (
    SELECT try(json(decode(msg_value))) AS v FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_value FROM step_feed WHERE msg_value IS NOT NULL)
), s AS (
    SELECT TRY_CAST(json_extract(v, '$.id') AS BIGINT) AS id, json_extract_string(v, '$.turno_codigo') AS turno,
           json_extract_string(v, '$.colaborador_codigo') AS colab, json_extract_string(v, '$.ciclo_nro') AS ciclo_nro,
           CASE WHEN regexp_full_match(json_extract_string(v, '$.datahorainicio'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)') THEN try_strptime(replace(json_extract_string(v, '$.datahorainicio'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS t0, CASE WHEN regexp_full_match(json_extract_string(v, '$.datahorafinal'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)') THEN try_strptime(replace(json_extract_string(v, '$.datahorafinal'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS t1
    FROM smsg WHERE json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.id')) IN ('UBIGINT', 'BIGINT')
), step_by_name AS (SELECT nome, min(sk_microtempo) AS sk FROM d_step GROUP BY nome),
emp_by_code AS (SELECT codigo, min(sk_colaborador) AS sk FROM d_emp WHERE codigo IS NOT NULL GROUP BY codigo),
fact AS (
    SELECT DISTINCT u.sk_unidade_producao AS fk_unidade_producao, sh.sk_turno AS fk_turno_producao,
           CAST(strftime(s.t0, '%Y%m%d') AS BIGINT) AS fk_data_inicio, CAST(strftime(s.t1, '%Y%m%d') AS BIGINT) AS fk_data_fim,
           p.sk_produto AS fk_produto_producao, a.sk_atributos AS fk_atributos_producao, st.sk AS fk_microtempo_producao,
           e.sk AS fk_colaborador_producao, r.etiqueta_valor, r.nr AS nr_producao,
           strftime(s.t0, '%H:%M:%S') AS hora_inicio, strftime(s.t1, '%H:%M:%S') AS hora_fim, s.ciclo_nro, r.valor
    FROM r JOIN s ON r.id_microtempo = s.id
         JOIN d_unit u ON r.unidade = u.codigo JOIN d_product p ON r.produto_codigo = p.codigo
         JOIN d_attr a ON r.atributo_codigo = a.codigo JOIN step_by_name st ON r.microtempo_nome = st.nome
         JOIN d_shift sh ON s.turno = sh.codigo JOIN emp_by_code e ON s.colab = e.codigo
    WHERE s.t0 IS NOT NULL AND s.t1 IS NOT NULL
)
SELECT * FROM fact
