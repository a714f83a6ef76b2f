-- Scrap messages that are not resends of an identical payload within one hour (DuckDB).
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, kafka_time, msg_value FROM scrap_feed)
SELECT a.kafka_partition, a.kafka_offset, a.kafka_time, CASE WHEN a.msg_value IS NOT NULL THEN decode(a.msg_value) END AS value
FROM m a
WHERE a.msg_value IS NULL OR NOT EXISTS (
    SELECT 1 FROM m b WHERE b.msg_value = a.msg_value AND (
        (b.kafka_time < a.kafka_time AND b.kafka_time >= a.kafka_time - INTERVAL 1 HOUR)
        OR (b.kafka_time = a.kafka_time AND (b.kafka_partition, b.kafka_offset) < (a.kafka_partition, a.kafka_offset))))
