-- Employee codes held under more than one surrogate key (DuckDB).
SELECT codigo, count(*) AS n_rows, min(sk_colaborador) AS min_sk, max(sk_colaborador) AS max_sk,
       count(DISTINCT (nome, natural_key, status)) = 1 AS same_values
FROM employee_dim WHERE codigo IS NOT NULL GROUP BY codigo HAVING count(*) >= 2
