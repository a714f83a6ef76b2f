-- Stop time attributed to every shift whose window holds the stop's start clock (DuckDB).
WITH stop_msgs AS (
    SELECT kafka_partition, kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_value FROM stop_feed WHERE msg_value IS NOT NULL)
), stops AS (
    SELECT json_extract_string(v, '$.ordem_producao') AS ordem,
           json_extract_string(v, '$.unidade_producao') AS unidade,
           json_extract_string(v, '$.parada_codigo') AS codigo,
           json_extract_string(v, '$.data_inicio') AS s_ini,
           json_extract_string(v, '$.data_fim') AS s_fim
    FROM stop_msgs
    WHERE json_type(v) = 'OBJECT'
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(s_ini, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)')
             THEN try_strptime(replace(s_ini, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS t_ini,
        CASE WHEN regexp_full_match(s_fim, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)')
             THEN try_strptime(replace(s_fim, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS t_fim
    FROM stops
), env AS (
    SELECT topic, kafka_partition, kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM plant_changes WHERE msg_value IS NOT NULL)
), live AS (
    SELECT split_part(topic, '.', -1) AS tbl, json_extract(v, '$.after') AS a,
           json_extract_string(v, '$.source.commit_lsn') AS lsn,
           TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) AS serial, kafka_offset
    FROM env
    WHERE topic LIKE '%.dbo.%' AND json_type(v) = 'OBJECT'
      AND json_type(json_extract(v, '$.after')) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY tbl, TRY_CAST(json_extract(a, '$.id') AS BIGINT)
                               ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1
), units AS (
    SELECT json_extract_string(a, '$.code') AS codigo, row_number() OVER (ORDER BY json_extract_string(a, '$.code')) AS sk
    FROM live WHERE tbl = 'dw_production_unit' AND json_extract_string(a, '$.code') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(a, '$.code') ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1
), cats AS (
    SELECT TRY_CAST(json_extract(a, '$.id') AS BIGINT) AS id FROM live WHERE tbl = 'dw_category'
), reasons AS (
    SELECT json_extract_string(r.a, '$.code') AS codigo,
           CASE WHEN json_extract_string(r.a, '$.descontar_producao') = 'SIM' THEN 'S' ELSE 'N' END AS oee_sn,
           row_number() OVER (ORDER BY json_extract_string(r.a, '$.code')) AS sk
    FROM live r JOIN cats c ON TRY_CAST(json_extract(r.a, '$.category_id') AS BIGINT) = c.id
    WHERE r.tbl = 'dw_stop_record' AND json_extract_string(r.a, '$.code') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(r.a, '$.code') ORDER BY r.lsn DESC, r.serial DESC, r.kafka_offset DESC) = 1
), events AS (
    SELECT DISTINCT p.ordem, p.unidade, p.codigo, p.t_ini, p.t_fim
    FROM parsed p JOIN units u ON p.unidade = u.codigo JOIN reasons r ON p.codigo = r.codigo
    WHERE p.ordem IS NOT NULL AND p.t_ini IS NOT NULL AND p.t_fim IS NOT NULL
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
), win AS (
    SELECT codigo, CAST(split_part(hora_inicio, ':', 1) AS INTEGER) * 3600 + CAST(split_part(hora_inicio, ':', 2) AS INTEGER) * 60
               + coalesce(TRY_CAST(split_part(hora_inicio, ':', 3) AS INTEGER), 0) AS b,
           CAST(split_part(hora_fim, ':', 1) AS INTEGER) * 3600 + CAST(split_part(hora_fim, ':', 2) AS INTEGER) * 60
               + coalesce(TRY_CAST(split_part(hora_fim, ':', 3) AS INTEGER), 0) AS e
    FROM shifts
), hit AS (
    SELECT w.codigo, ev.t_ini, ev.t_fim
    FROM events ev JOIN win w ON CASE WHEN w.e <= w.b
        THEN (hour(ev.t_ini) * 3600 + minute(ev.t_ini) * 60 + second(ev.t_ini)) >= w.b OR (hour(ev.t_ini) * 3600 + minute(ev.t_ini) * 60 + second(ev.t_ini)) < w.e
        ELSE (hour(ev.t_ini) * 3600 + minute(ev.t_ini) * 60 + second(ev.t_ini)) >= w.b AND (hour(ev.t_ini) * 3600 + minute(ev.t_ini) * 60 + second(ev.t_ini)) < w.e END
)
SELECT codigo AS turno_codigo, CAST(t_ini AS DATE) AS dia, count(*) AS n_stops,
       coalesce(sum(epoch_us(t_fim) - epoch_us(t_ini)) / 60e6, 0.0) AS elapsed_minutes
FROM hit GROUP BY ALL
