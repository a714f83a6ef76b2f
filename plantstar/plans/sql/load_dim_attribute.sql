-- Process-attribute dimension: folded tags and class by tag pattern (DuckDB).
WITH env AS (
    SELECT kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM plant_changes WHERE msg_value IS NOT NULL)
    WHERE topic LIKE '%.dbo.dw_attribute'
), live AS (
    SELECT json_extract(v, '$.after') AS a, json_extract_string(v, '$.source.commit_lsn') AS lsn,
           TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) AS serial, kafka_offset,
           TRY_CAST(json_extract(v, '$.after.id') AS BIGINT) AS id
    FROM env WHERE json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.after')) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1
), rows AS (
    SELECT regexp_replace(regexp_replace(json_extract_string(a, '$.description'), ' MAX| MIN', '', 'g'),
                          '_set|_min|_max', '_val', 'g') AS codigo,
           regexp_replace(regexp_replace(json_extract_string(a, '$.attribute'), ' MAX| MIN', '', 'g'),
                          '_set|_min|_max', '_val', 'g') AS nome,
           CASE WHEN json_extract_string(a, '$.attribute') LIKE '%_bin%' THEN 'categórico'
                WHEN json_extract_string(a, '$.attribute') LIKE '%_ana%' THEN 'continua'
                WHEN json_extract_string(a, '$.attribute') LIKE '%_int%' THEN 'discreto'
                ELSE 'Sem registro' END AS classe,
           lsn, serial, kafka_offset, id
    FROM live
), per_nome AS (
    SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY nome ORDER BY lsn DESC, serial DESC, kafka_offset DESC, id ASC) = 1
), per_codigo AS (
    SELECT * FROM per_nome QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY lsn DESC, serial DESC, kafka_offset DESC, id ASC) = 1
)
SELECT row_number() OVER (ORDER BY codigo) AS sk_atributos, codigo, nome, classe, 'processo' AS tipo_atributo
FROM per_codigo WHERE codigo IS NOT NULL
