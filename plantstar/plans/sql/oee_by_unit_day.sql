-- Availability per machine and day, from the elementary segments between all starts, ends and midnights (DuckDB).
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
), stop AS (
    SELECT DISTINCT p.unidade, date_trunc('second', t_ini) AS a, date_trunc('second', t_fim) AS b, p.codigo = '1102' AS unscheduled, r.oee_sn = 'N' AS lost
    FROM parsed p JOIN units u ON p.unidade = u.codigo JOIN reasons r ON p.codigo = r.codigo
    WHERE p.ordem IS NOT NULL AND t_fim >= t_ini
), plan AS (
    SELECT unidade_producao AS unidade, date_trunc('second', inicio) AS a, date_trunc('second', fim) AS b FROM shift_plan
    WHERE unidade_producao IS NOT NULL AND fim > inicio
), midnights AS (
    SELECT unidade, unnest(generate_series(date_trunc('day', min(a)), max(b), INTERVAL 1 DAY)) AS t FROM plan GROUP BY unidade
), points AS (
    SELECT unidade, a AS t FROM plan UNION SELECT unidade, b FROM plan UNION SELECT unidade, a FROM stop UNION SELECT unidade, b FROM stop
    UNION SELECT unidade, t FROM midnights
), segments AS (
    SELECT unidade, t AS a, lead(t) OVER (PARTITION BY unidade ORDER BY t) AS b FROM points
), judged AS (
    SELECT s.unidade, CAST(s.a AS DATE) AS dia, date_diff('second', s.a, s.b) AS n,
           EXISTS (SELECT 1 FROM stop x WHERE x.unidade = s.unidade AND x.a <= s.a AND x.b >= s.b AND x.lost) AS lost
    FROM segments s
    WHERE s.b IS NOT NULL AND EXISTS (SELECT 1 FROM plan x WHERE x.unidade = s.unidade AND x.a <= s.a AND x.b >= s.b)
      AND NOT EXISTS (SELECT 1 FROM stop x WHERE x.unidade = s.unidade AND x.a <= s.a AND x.b >= s.b AND x.unscheduled)
), sums AS (
    SELECT unidade, dia, sum(n) AS scheduled, coalesce(sum(n) FILTER (WHERE lost), 0) AS lost FROM judged GROUP BY ALL
)
SELECT unidade AS unidade_producao, dia, scheduled / 60.0 AS scheduled_minutes, lost / 60.0 AS lost_minutes,
       (scheduled - lost) / scheduled AS availability
FROM sums WHERE scheduled > 0
