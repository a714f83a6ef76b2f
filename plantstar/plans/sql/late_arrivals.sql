-- Delay between each message's event time (plant clock, UTC-3) and its broker time, per topic and day (DuckDB).
WITH m AS (
    SELECT topic, kafka_time, try(json(decode(msg_value))) AS v FROM (
        SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_time, msg_value FROM stop_feed WHERE msg_value IS NOT NULL UNION ALL
        SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_time, msg_value FROM scrap_feed WHERE msg_value IS NOT NULL UNION ALL
        SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_time, msg_value FROM step_feed WHERE msg_value IS NOT NULL UNION ALL
        SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_time, msg_value FROM reading_feed WHERE msg_value IS NOT NULL UNION ALL
        SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_time, msg_value FROM consumption_feed WHERE msg_value IS NOT NULL)
), e AS (
    SELECT topic, kafka_time, CASE
        WHEN topic = 'mes.shopfloor.paradas' THEN coalesce(CASE WHEN regexp_full_match(json_extract_string(v, '$.data_fim'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)') THEN try_strptime(replace(json_extract_string(v, '$.data_fim'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END, CASE WHEN regexp_full_match(json_extract_string(v, '$.data_inicio'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)') THEN try_strptime(replace(json_extract_string(v, '$.data_inicio'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END)
        WHEN topic = 'mes.shopfloor.refugos' THEN CASE WHEN regexp_full_match(json_extract_string(v, '$.data_apontamento'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)') THEN try_strptime(replace(json_extract_string(v, '$.data_apontamento'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END
        WHEN topic = 'mes.shopfloor.microtempo' THEN coalesce(CASE WHEN regexp_full_match(json_extract_string(v, '$.datahorafinal'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)') THEN try_strptime(replace(json_extract_string(v, '$.datahorafinal'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END, CASE WHEN regexp_full_match(json_extract_string(v, '$.datahorainicio'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)') THEN try_strptime(replace(json_extract_string(v, '$.datahorainicio'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END)
        WHEN topic = 'mes.shopfloor.atributo_processo' THEN CASE WHEN regexp_full_match(json_extract_string(v, '$.data_atributo'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)') THEN try_strptime(replace(json_extract_string(v, '$.data_atributo'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END
        ELSE CASE WHEN regexp_full_match(json_extract_string(v, '$.data'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)') THEN try_strptime(replace(json_extract_string(v, '$.data'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END END AS ev
    FROM m WHERE json_type(v) = 'OBJECT'
)
SELECT topic, CAST(ev AS DATE) AS dia, count(*) AS n_messages,
       count(*) FILTER (WHERE (epoch_us(kafka_time) - epoch_us(ev) - 10800000000::BIGINT) / 1e6 > 3600) AS n_late,
       max((epoch_us(kafka_time) - epoch_us(ev) - 10800000000::BIGINT) / 1e6) AS max_delay_seconds
FROM e WHERE ev IS NOT NULL GROUP BY ALL
