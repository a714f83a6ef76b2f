-- Readings more than 4 population standard deviations from their attribute's mean (DuckDB).
WITH m AS (
    SELECT kafka_partition, kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_value FROM reading_feed WHERE msg_value IS NOT NULL)
), r AS (
    SELECT kafka_partition, kafka_offset, json_extract_string(v, '$.atributo_codigo') AS atributo_codigo,
           replace(trim(json_extract_string(v, '$.valor'), ' '), ',', '.') AS s
    FROM m WHERE json_type(v) = 'OBJECT'
), x AS (
    SELECT kafka_partition, kafka_offset, atributo_codigo, CAST(s AS DOUBLE) AS value FROM r
    WHERE regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
), st AS (
    SELECT *, avg(value) OVER (PARTITION BY atributo_codigo) AS mu, stddev_pop(value) OVER (PARTITION BY atributo_codigo) AS sd FROM x
)
SELECT kafka_partition, kafka_offset, atributo_codigo, value, (value - mu) / sd AS z
FROM st WHERE sd > 0 AND abs(value - mu) > 4 * sd
