-- Downtime, scrap and consumption per plant and day, units rolled up to their root (DuckDB).
WITH RECURSIVE t_units AS (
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
    SELECT natural_key, min(codigo) AS pcode, arg_min(unidade_pai, codigo) AS pparent FROM t_units
    WHERE natural_key IS NOT NULL GROUP BY natural_key
), walk AS (
    SELECT codigo, CAST(unidade_pai AS BIGINT) AS nxt, [codigo] AS path, [natural_key] AS seen, 0 AS depth FROM t_units
    UNION ALL
    SELECT w.codigo, CAST(n.pparent AS BIGINT), list_prepend(n.pcode, w.path), list_append(w.seen, n.natural_key), w.depth + 1
    FROM walk w JOIN nodes n ON n.natural_key = w.nxt
    WHERE NOT list_contains(w.seen, n.natural_key)
), final AS (
    SELECT w.*, CASE WHEN w.nxt IS NULL THEN 'root'
                     WHEN NOT EXISTS (SELECT 1 FROM nodes n WHERE n.natural_key = w.nxt) THEN 'broken'
                     ELSE 'cycle' END AS status
    FROM walk w QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY depth DESC) = 1
),
plant_of AS (
    SELECT u.sk_unidade_producao AS sk, u.natural_key, f.path[1] AS plant
    FROM t_units u JOIN final f ON f.codigo = u.codigo WHERE f.status <> 'cycle'
),
st_stop_msgs AS (
    SELECT kafka_partition, kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_value FROM stop_feed WHERE msg_value IS NOT NULL)
), st_stops AS (
    SELECT json_extract_string(v, '$.ordem_producao') AS ordem,
           json_extract_string(v, '$.unidade_producao') AS unidade,
           json_extract_string(v, '$.parada_codigo') AS codigo,
           json_extract_string(v, '$.data_inicio') AS s_ini,
           json_extract_string(v, '$.data_fim') AS s_fim
    FROM st_stop_msgs
    WHERE json_type(v) = 'OBJECT'
), st_parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(s_ini, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)')
             THEN try_strptime(replace(s_ini, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS t_ini,
        CASE WHEN regexp_full_match(s_fim, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)')
             THEN try_strptime(replace(s_fim, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS t_fim
    FROM st_stops
), st_env AS (
    SELECT topic, kafka_partition, kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM plant_changes WHERE msg_value IS NOT NULL)
), st_live AS (
    SELECT split_part(topic, '.', -1) AS tbl, json_extract(v, '$.after') AS a,
           json_extract_string(v, '$.source.commit_lsn') AS lsn,
           TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) AS serial, kafka_offset
    FROM st_env
    WHERE topic LIKE '%.dbo.%' AND json_type(v) = 'OBJECT'
      AND json_type(json_extract(v, '$.after')) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY tbl, TRY_CAST(json_extract(a, '$.id') AS BIGINT)
                               ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1
), st_units AS (
    SELECT json_extract_string(a, '$.code') AS codigo, row_number() OVER (ORDER BY json_extract_string(a, '$.code')) AS sk
    FROM st_live WHERE tbl = 'dw_production_unit' AND json_extract_string(a, '$.code') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(a, '$.code') ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1
), st_cats AS (
    SELECT TRY_CAST(json_extract(a, '$.id') AS BIGINT) AS id FROM st_live WHERE tbl = 'dw_category'
), st_reasons AS (
    SELECT json_extract_string(r.a, '$.code') AS codigo,
           CASE WHEN json_extract_string(r.a, '$.descontar_producao') = 'SIM' THEN 'S' ELSE 'N' END AS oee_sn,
           row_number() OVER (ORDER BY json_extract_string(r.a, '$.code')) AS sk
    FROM st_live r JOIN st_cats c ON TRY_CAST(json_extract(r.a, '$.category_id') AS BIGINT) = c.id
    WHERE r.tbl = 'dw_stop_record' AND json_extract_string(r.a, '$.code') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(r.a, '$.code') ORDER BY r.lsn DESC, r.serial DESC, r.kafka_offset DESC) = 1
), st_resolved AS (
    SELECT u.sk AS fk_unidade_producao,
           CAST(strftime(t_ini, '%Y%m%d') AS BIGINT) AS fk_data_parada_inicio,
           CAST(strftime(t_fim, '%Y%m%d') AS BIGINT) AS fk_data_parada_fim,
           r.sk AS fk_parada_producao, p.ordem AS nr_producao,
           strftime(t_ini, '%H:%M:%S') AS hora_inicio_parada, strftime(t_fim, '%H:%M:%S') AS hora_fim_parada,
           CASE WHEN CAST(t_ini AS DATE) = CAST(t_fim AS DATE)
                THEN ((hour(t_fim) * 3600 + minute(t_fim) * 60 + second(t_fim))
                      - (hour(t_ini) * 3600 + minute(t_ini) * 60 + second(t_ini))) / 60.0
                ELSE date_diff('day', CAST(t_ini AS DATE), CAST(t_fim AS DATE)) * 1440.0 END AS d,
           p.codigo, r.oee_sn, CAST(t_ini AS DATE) = CAST(t_fim AS DATE) AS same_day
    FROM st_parsed p JOIN st_units u ON p.unidade = u.codigo JOIN st_reasons r ON p.codigo = r.codigo
    WHERE p.ordem IS NOT NULL AND t_ini IS NOT NULL AND t_fim IS NOT NULL
), st_fact AS (
SELECT DISTINCT fk_unidade_producao, fk_data_parada_inicio, fk_data_parada_fim, fk_parada_producao, nr_producao,
       hora_inicio_parada, hora_fim_parada,
       CAST(CASE WHEN codigo = '1102' THEN d END AS DOUBLE) AS tempo_sem_programacao,
       CAST(CASE WHEN NOT same_day OR oee_sn = 'N' THEN d END AS DOUBLE) AS tempo_perdido
FROM st_resolved
),
sc_msgs AS (
    SELECT try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_value FROM scrap_feed WHERE msg_value IS NOT NULL)
), sc_scrap AS (
    SELECT json_extract_string(v, '$.nr_ordem_producao') AS nr, json_extract_string(v, '$.codigo_refugo') AS refugo,
           json_extract_string(v, '$.codigo_unidade_producao') AS unidade, json_extract_string(v, '$.codigo_operador') AS operador,
           json_extract_string(v, '$.refugo_quantidade') AS qtd,
           CASE WHEN regexp_full_match(json_extract_string(v, '$.data_apontamento'),
                                       '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)')
                THEN try_strptime(replace(json_extract_string(v, '$.data_apontamento'), 'T', ' '),
                                  ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS t
    FROM sc_msgs WHERE json_type(v) = 'OBJECT'
), sc_env AS (
    SELECT topic, kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM plant_changes WHERE msg_value IS NOT NULL)
), sc_live AS (
    SELECT split_part(topic, '.', -1) AS tbl, json_extract(v, '$.after') AS a,
           json_extract_string(v, '$.source.commit_lsn') AS lsn,
           TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) AS serial, kafka_offset
    FROM sc_env WHERE topic LIKE '%.dbo.%' AND json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.after')) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY tbl, TRY_CAST(json_extract(v, '$.after.id') AS BIGINT)
                               ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1
), sc_units AS (
    SELECT codigo, row_number() OVER (ORDER BY codigo) AS sk FROM (
        SELECT json_extract_string(a, '$.code') AS codigo FROM sc_live WHERE tbl = 'dw_production_unit' AND json_extract_string(a, '$.code') IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1)
), sc_reasons AS (
    SELECT codigo, row_number() OVER (ORDER BY codigo) AS sk FROM (
        SELECT DISTINCT json_extract_string(a, '$.code') AS codigo FROM sc_live WHERE tbl = 'dw_loss_record' AND json_extract_string(a, '$.code') IS NOT NULL)
), sc_src AS (
    SELECT json_extract_string(a, '$.re') AS codigo FROM sc_live WHERE tbl = 'dw_employee' AND json_extract_string(a, '$.re') IS NOT NULL
    GROUP BY 1
), sc_employees AS (
    SELECT codigo, min(sk_colaborador) AS sk FROM employee_dim WHERE codigo IS NOT NULL GROUP BY codigo
    UNION ALL
    SELECT codigo, (SELECT coalesce(max(sk_colaborador), 0) FROM employee_dim) + row_number() OVER (ORDER BY codigo)
    FROM sc_src WHERE codigo NOT IN (SELECT codigo FROM employee_dim WHERE codigo IS NOT NULL)
), sc_fact AS (
SELECT DISTINCT e.sk AS fk_colaborador_producao, u.sk AS fk_unidade_producao, r.sk AS fk_refugo,
       CAST(strftime(s.t, '%Y%m%d') AS BIGINT) AS fk_data_refugo, strftime(s.t, '%H:%M:%S') AS hora_refugo,
       s.nr AS nr_producao, s.qtd AS quantidade_refugada
FROM sc_scrap s JOIN sc_employees e ON s.operador = e.codigo JOIN sc_units u ON s.unidade = u.codigo
     JOIN sc_reasons r ON s.refugo = r.codigo
WHERE s.nr IS NOT NULL AND s.t IS NOT NULL
),
cmsg AS (
    SELECT try(json(decode(msg_value))) AS v FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_value FROM consumption_feed WHERE msg_value IS NOT NULL)
), cons AS (
    SELECT json_extract_string(v, '$.unidade_producao_id') AS uid,
           CASE WHEN regexp_full_match(json_extract_string(v, '$.data'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)') THEN try_strptime(replace(json_extract_string(v, '$.data'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS t,
           CASE WHEN json_type(json_extract(v, '$.quantidade')) IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(CAST(json_extract(v, '$.quantidade') AS FLOAT) AS DOUBLE) END AS q
    FROM cmsg WHERE json_type(v) = 'OBJECT'
), lost AS (
    SELECT p.plant, CAST(strptime(CAST(f.fk_data_parada_inicio AS VARCHAR), '%Y%m%d') AS DATE) AS dia, coalesce(sum(f.tempo_perdido), 0.0) AS lost_minutes
    FROM st_fact f JOIN plant_of p ON f.fk_unidade_producao = p.sk GROUP BY ALL
), scr AS (
    SELECT p.plant, CAST(strptime(CAST(f.fk_data_refugo AS VARCHAR), '%Y%m%d') AS DATE) AS dia, coalesce(sum(CASE WHEN regexp_full_match(replace(replace(trim(quantidade_refugada, ' '), '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(replace(replace(trim(quantidade_refugada, ' '), '.', ''), ',', '.') AS DECIMAL(38,9)) END), 0.0) AS scrap_quantity
    FROM sc_fact f JOIN plant_of p ON f.fk_unidade_producao = p.sk GROUP BY ALL
), con AS (
    SELECT p.plant, CAST(c.t AS DATE) AS dia, coalesce(sum(c.q), 0.0) AS consumption
    FROM cons c JOIN plant_of p ON c.uid = CAST(p.natural_key AS VARCHAR) WHERE c.t IS NOT NULL GROUP BY ALL
), keys AS (SELECT plant, dia FROM lost UNION SELECT plant, dia FROM scr UNION SELECT plant, dia FROM con)
SELECT k.plant, k.dia, coalesce(l.lost_minutes, 0.0) AS lost_minutes, coalesce(s.scrap_quantity, 0.0) AS scrap_quantity,
       coalesce(c.consumption, 0.0) AS consumption
FROM keys k LEFT JOIN lost l USING (plant, dia) LEFT JOIN scr s USING (plant, dia) LEFT JOIN con c USING (plant, dia)
