-- Payloads a producer sent more than once, per topic (DuckDB).
WITH m AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_time, msg_value FROM (
        SELECT topic, kafka_partition, kafka_offset, kafka_time, msg_value FROM stop_feed UNION ALL
        SELECT topic, kafka_partition, kafka_offset, kafka_time, msg_value FROM scrap_feed UNION ALL
        SELECT topic, kafka_partition, kafka_offset, kafka_time, msg_value FROM step_feed UNION ALL
        SELECT topic, kafka_partition, kafka_offset, kafka_time, msg_value FROM reading_feed UNION ALL
        SELECT topic, kafka_partition, kafka_offset, kafka_time, msg_value FROM consumption_feed)
    WHERE msg_value IS NOT NULL
)
SELECT topic, arg_min(kafka_partition, (kafka_partition, kafka_offset)) AS kafka_partition,
       arg_min(kafka_offset, (kafka_partition, kafka_offset)) AS first_offset, count(*) AS copies,
       (epoch_us(max(kafka_time)) - epoch_us(min(kafka_time))) / 1e6 AS span_seconds
FROM m GROUP BY topic, msg_value HAVING count(*) >= 2
