-- Scrap fact: postings resolved to employee, unit, reason and date keys (DuckDB).
WITH msgs AS (
    SELECT try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_value FROM scrap_feed WHERE msg_value IS NOT NULL)
), scrap AS (
    SELECT json_extract_string(v, '$.nr_ordem_producao') AS nr, json_extract_string(v, '$.codigo_refugo') AS refugo,
           json_extract_string(v, '$.codigo_unidade_producao') AS unidade, json_extract_string(v, '$.codigo_operador') AS operador,
           json_extract_string(v, '$.refugo_quantidade') AS qtd,
           CASE WHEN regexp_full_match(json_extract_string(v, '$.data_apontamento'),
                                       '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)')
                THEN try_strptime(replace(json_extract_string(v, '$.data_apontamento'), 'T', ' '),
                                  ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS t
    FROM msgs WHERE json_type(v) = 'OBJECT'
), env AS (
    SELECT topic, kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM plant_changes WHERE msg_value IS NOT NULL)
), live AS (
    SELECT split_part(topic, '.', -1) AS tbl, json_extract(v, '$.after') AS a,
           json_extract_string(v, '$.source.commit_lsn') AS lsn,
           TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) AS serial, kafka_offset
    FROM env WHERE topic LIKE '%.dbo.%' AND json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.after')) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY tbl, TRY_CAST(json_extract(v, '$.after.id') AS BIGINT)
                               ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1
), units AS (
    SELECT codigo, row_number() OVER (ORDER BY codigo) AS sk FROM (
        SELECT json_extract_string(a, '$.code') AS codigo FROM live WHERE tbl = 'dw_production_unit' AND json_extract_string(a, '$.code') IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1)
), reasons AS (
    SELECT codigo, row_number() OVER (ORDER BY codigo) AS sk FROM (
        SELECT DISTINCT json_extract_string(a, '$.code') AS codigo FROM live WHERE tbl = 'dw_loss_record' AND json_extract_string(a, '$.code') IS NOT NULL)
), src AS (
    SELECT json_extract_string(a, '$.re') AS codigo FROM live WHERE tbl = 'dw_employee' AND json_extract_string(a, '$.re') IS NOT NULL
    GROUP BY 1
), employees AS (
    SELECT codigo, min(sk_colaborador) AS sk FROM employee_dim WHERE codigo IS NOT NULL GROUP BY codigo
    UNION ALL
    SELECT codigo, (SELECT coalesce(max(sk_colaborador), 0) FROM employee_dim) + row_number() OVER (ORDER BY codigo)
    FROM src WHERE codigo NOT IN (SELECT codigo FROM employee_dim WHERE codigo IS NOT NULL)
)
SELECT DISTINCT e.sk AS fk_colaborador_producao, u.sk AS fk_unidade_producao, r.sk AS fk_refugo,
       CAST(strftime(s.t, '%Y%m%d') AS BIGINT) AS fk_data_refugo, strftime(s.t, '%H:%M:%S') AS hora_refugo,
       s.nr AS nr_producao, s.qtd AS quantidade_refugada
FROM scrap s JOIN employees e ON s.operador = e.codigo JOIN units u ON s.unidade = u.codigo
     JOIN reasons r ON s.refugo = r.codigo
WHERE s.nr IS NOT NULL AND s.t IS NOT NULL
