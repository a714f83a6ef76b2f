-- Least-squares trend of each machine's readings per attribute, x in days since 2024-01-01 (DuckDB).
WITH msgs AS (
    SELECT try(json(decode(msg_value))) AS v FROM (SELECT DISTINCT msg_value FROM reading_feed WHERE msg_value IS NOT NULL)
), r AS (
    SELECT json_extract_string(v, '$.codigo_unidade_producao') AS u, json_extract_string(v, '$.atributo_codigo') AS a,
           CASE WHEN regexp_full_match(json_extract_string(v, '$.data_atributo'), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)')
                THEN try_strptime(replace(json_extract_string(v, '$.data_atributo'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%g']) END AS t,
           replace(trim(json_extract_string(v, '$.valor'), ' '), ',', '.') AS s
    FROM msgs WHERE json_type(v) = 'OBJECT'
), p AS (
    SELECT u, a, (epoch_us(t) - epoch_us(TIMESTAMP '2024-01-01 00:00:00')) / 86400e6 AS x, CAST(s AS DOUBLE) AS y
    FROM r WHERE t IS NOT NULL AND regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
), g AS (
    SELECT u, a, count(*) AS n, avg(x) AS mx, avg(y) AS my, min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1
    FROM p GROUP BY u, a
), s AS (
    SELECT p.u, p.a, sum((x - mx) * (y - my)) AS sxy, sum((x - mx) * (x - mx)) AS sxx, sum((y - my) * (y - my)) AS syy
    FROM p JOIN g ON p.u IS NOT DISTINCT FROM g.u AND p.a IS NOT DISTINCT FROM g.a GROUP BY p.u, p.a
)
SELECT g.u AS codigo_unidade_producao, g.a AS atributo_codigo, g.n,
       CASE WHEN x0 <> x1 THEN sxy / sxx END AS slope,
       CASE WHEN x0 <> x1 THEN my - (sxy / sxx) * mx END AS intercept,
       CASE WHEN x0 <> x1 AND y0 <> y1 THEN (sxy * sxy) / (sxx * syy) END AS r2
FROM g JOIN s ON g.u IS NOT DISTINCT FROM s.u AND g.a IS NOT DISTINCT FROM s.a
