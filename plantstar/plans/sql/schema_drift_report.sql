-- Image fields the catalog lacks and catalog columns no image carries, per source table (DuckDB).
WITH env AS (
    SELECT try(json(decode(msg_value))) AS v FROM (
        SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM plant_changes WHERE msg_value IS NOT NULL UNION ALL
        SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM queue_changes WHERE msg_value IS NOT NULL)
), img AS (
    SELECT json_extract_string(v, '$.source.table') AS t,
           coalesce(CASE WHEN json_type(json_extract(v, '$.after')) = 'OBJECT' THEN json_extract(v, '$.after') END,
                    CASE WHEN json_type(json_extract(v, '$.before')) = 'OBJECT' THEN json_extract(v, '$.before') END) AS i
    FROM env WHERE json_type(v) = 'OBJECT'
), seen AS (SELECT DISTINCT t, unnest(json_keys(i)) AS c FROM img WHERE i IS NOT NULL AND t IS NOT NULL),
tables AS (SELECT DISTINCT t FROM img WHERE t IS NOT NULL),
cat AS (SELECT DISTINCT table_name AS t, column_name AS c FROM column_catalog WHERE table_schema = 'dbo')
SELECT t AS table_name, c AS column_name, 'not_in_catalog' AS issue FROM seen WHERE (t, c) NOT IN (SELECT (t, c) FROM cat)
UNION ALL
SELECT t, c, 'never_sent' FROM cat WHERE t IN (SELECT t FROM tables) AND (t, c) NOT IN (SELECT (t, c) FROM seen)
