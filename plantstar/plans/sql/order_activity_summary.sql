-- One activity line per production order across four feeds; resent payloads count once (DuckDB).
WITH m AS (
    SELECT 'stop' AS feed, try(json(decode(msg_value))) AS v FROM (SELECT DISTINCT msg_value FROM stop_feed WHERE msg_value IS NOT NULL) UNION ALL
    SELECT 'scrap', try(json(decode(msg_value))) FROM (SELECT DISTINCT msg_value FROM scrap_feed WHERE msg_value IS NOT NULL) UNION ALL
    SELECT 'step', try(json(decode(msg_value))) FROM (SELECT DISTINCT msg_value FROM step_feed WHERE msg_value IS NOT NULL) UNION ALL
    SELECT 'reading', try(json(decode(msg_value))) FROM (SELECT DISTINCT msg_value FROM reading_feed WHERE msg_value IS NOT NULL)
), e AS (
    SELECT feed,
           CASE WHEN feed = 'stop' THEN json_extract_string(v, '$.ordem_producao') ELSE json_extract_string(v, '$.nr_ordem_producao') END AS nr,
           CASE feed WHEN 'stop' THEN CASE WHEN regexp_full_match(json_extract_string(v, '$.data_inicio'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)') THEN try_strptime(replace(json_extract_string(v, '$.data_inicio'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END
                     WHEN 'scrap' THEN CASE WHEN regexp_full_match(json_extract_string(v, '$.data_apontamento'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)') THEN try_strptime(replace(json_extract_string(v, '$.data_apontamento'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END
                     WHEN 'step' THEN CASE WHEN regexp_full_match(json_extract_string(v, '$.datahorainicio'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)') THEN try_strptime(replace(json_extract_string(v, '$.datahorainicio'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END
                     ELSE CASE WHEN regexp_full_match(json_extract_string(v, '$.data_atributo'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)') THEN try_strptime(replace(json_extract_string(v, '$.data_atributo'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END END AS t
    FROM m WHERE json_type(v) = 'OBJECT'
)
SELECT nr AS nr_producao, count(*) FILTER (WHERE feed = 'stop') AS n_stops, count(*) FILTER (WHERE feed = 'scrap') AS n_scrap,
       count(*) FILTER (WHERE feed = 'step') AS n_steps, count(*) FILTER (WHERE feed = 'reading') AS n_readings,
       min(t) AS first_event, max(t) AS last_event
FROM e WHERE nr IS NOT NULL GROUP BY nr
