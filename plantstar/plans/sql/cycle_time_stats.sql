-- Duration statistics per cycle step, over distinct step ids (DuckDB).
WITH msgs AS (
    SELECT topic, kafka_partition, kafka_offset, try(json(decode(msg_value))) AS v FROM (
        SELECT msg_value, min(kafka_partition * 1e15 + kafka_offset) AS pos,
               arg_min(kafka_partition, kafka_partition * 1e15 + kafka_offset) AS kafka_partition,
               arg_min(kafka_offset, kafka_partition * 1e15 + kafka_offset) AS kafka_offset, any_value(topic) AS topic
        FROM step_feed WHERE msg_value IS NOT NULL GROUP BY msg_value)
), steps AS (
    SELECT kafka_partition, kafka_offset,
           TRY_CAST(json_extract(v, '$.id') AS BIGINT) AS id,
           json_extract_string(v, '$.microtempo_nome') AS nome,
           json_extract_string(v, '$.datahorainicio') AS s0, json_extract_string(v, '$.datahorafinal') AS s1
    FROM msgs WHERE json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.id')) IN ('UBIGINT', 'BIGINT')
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(s0, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)')
             THEN try_strptime(replace(s0, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS t0,
        CASE WHEN regexp_full_match(s1, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)')
             THEN try_strptime(replace(s1, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS t1
    FROM steps
), firsts AS (
    SELECT nome, epoch_us(t1 - t0) / 1e6 AS seconds FROM parsed
    WHERE id IS NOT NULL AND t0 IS NOT NULL AND t1 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY kafka_partition, kafka_offset) = 1
)
SELECT nome AS microtempo_nome, count(*) AS n_steps, min(seconds) AS min_seconds, max(seconds) AS max_seconds,
       avg(seconds) AS avg_seconds, stddev_pop(seconds) AS stddev_seconds
FROM firsts GROUP BY nome
