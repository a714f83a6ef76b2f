-- Stops that started and never report an end; resent payloads count once (DuckDB).
WITH msgs AS (
    SELECT try(json(decode(msg_value))) AS v FROM (SELECT DISTINCT msg_value FROM stop_feed WHERE msg_value IS NOT NULL)
), rows AS (
    SELECT json_extract_string(v, '$.unidade_producao') AS unidade_producao,
           json_extract_string(v, '$.ordem_producao') AS ordem_producao,
           json_extract_string(v, '$.parada_codigo') AS parada_codigo,
           json_extract_string(v, '$.data_inicio') AS s0, json_extract_string(v, '$.data_fim') AS s1
    FROM msgs WHERE json_type(v) = 'OBJECT'
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(s0, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)')
             THEN try_strptime(replace(s0, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS data_inicio,
        CASE WHEN regexp_full_match(s1, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)')
             THEN try_strptime(replace(s1, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS data_fim
    FROM rows
)
SELECT unidade_producao, ordem_producao, parada_codigo, data_inicio, count(*) AS n_messages
FROM parsed WHERE data_inicio IS NOT NULL
GROUP BY ALL HAVING count(data_fim) = 0
