-- Machine-stop fact, stated directly over the message tables (DuckDB).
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
), resolved AS (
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
    FROM parsed p JOIN units u ON p.unidade = u.codigo JOIN reasons r ON p.codigo = r.codigo
    WHERE p.ordem IS NOT NULL AND t_ini IS NOT NULL AND t_fim IS NOT NULL
)
SELECT DISTINCT fk_unidade_producao, fk_data_parada_inicio, fk_data_parada_fim, fk_parada_producao, nr_producao,
       hora_inicio_parada, hora_fim_parada,
       CAST(CASE WHEN codigo = '1102' THEN d END AS DOUBLE) AS tempo_sem_programacao,
       CAST(CASE WHEN NOT same_day OR oee_sn = 'N' THEN d END AS DOUBLE) AS tempo_perdido
FROM resolved
