-- One row per day from 2000-01-01 to 2099-12-31 keyed by yyyyMMdd (DuckDB).
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS sk_calendario, CAST(d AS DATE) AS "DATA"
FROM range(TIMESTAMP '2000-01-01', TIMESTAMP '2100-01-01', INTERVAL 1 DAY) t(d)
