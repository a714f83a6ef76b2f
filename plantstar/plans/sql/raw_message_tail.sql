-- The stop log tailed as UTF-8 text, one row per position (DuckDB).
SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_time,
       CASE WHEN msg_value IS NOT NULL THEN decode(msg_value) END AS value
FROM stop_feed
