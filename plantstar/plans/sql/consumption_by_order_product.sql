-- Material consumption per order and product; resent payloads count once (DuckDB).
WITH msgs AS (
    SELECT try(json(decode(msg_value))) AS v FROM (SELECT DISTINCT msg_value FROM consumption_feed WHERE msg_value IS NOT NULL)
), rows AS (
    SELECT json_extract_string(v, '$.ordem_producao') AS ordem_producao,
           json_extract_string(v, '$.codigo_produto') AS codigo_produto,
           CASE WHEN json_type(json_extract(v, '$.quantidade')) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(CAST(json_extract(v, '$.quantidade') AS FLOAT) AS DOUBLE) END AS q,
           CASE WHEN json_type(json_extract(v, '$.quantidade_peca')) IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(v, '$.quantidade_peca') AS INTEGER) END AS pecas
    FROM msgs WHERE json_type(v) = 'OBJECT'
)
SELECT ordem_producao, codigo_produto, count(*) AS n_postings, coalesce(sum(q), 0.0) AS quantity,
       CAST(coalesce(sum(pecas), 0) AS BIGINT) AS pieces
FROM rows GROUP BY ALL
