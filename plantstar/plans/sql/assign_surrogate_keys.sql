-- New employee codes with keys above every existing key, in code order (DuckDB).
WITH env AS (
    SELECT topic, kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM plant_changes WHERE msg_value IS NOT NULL)
    WHERE topic LIKE '%.dbo.dw_employee'
), live AS (
    SELECT json_extract(v, '$.after') AS a, json_extract_string(v, '$.source.commit_lsn') AS lsn,
           TRY_CAST(json_extract(v, '$.source.event_serial_no') AS BIGINT) AS serial, kafka_offset
    FROM env WHERE json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.after')) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(json_extract(a, '$.id') AS BIGINT)
                               ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1
), src AS (
    SELECT json_extract_string(a, '$.re') AS codigo, json_extract_string(a, '$.name') AS nome,
           TRY_CAST(json_extract(a, '$.id') AS BIGINT) AS natural_key,
           CASE json_extract_string(a, '$.active') WHEN 'SIM' THEN 'ATIVO' WHEN 'NAO' THEN 'INATIVO' ELSE '' END AS status
    FROM live WHERE json_extract_string(a, '$.re') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(a, '$.re') ORDER BY lsn DESC, serial DESC, kafka_offset DESC) = 1
)
SELECT codigo, (SELECT coalesce(max(sk_colaborador), 0) FROM employee_dim) + row_number() OVER (ORDER BY codigo) AS sk_colaborador
FROM (SELECT DISTINCT codigo FROM src WHERE codigo NOT IN (SELECT codigo FROM employee_dim WHERE codigo IS NOT NULL))
