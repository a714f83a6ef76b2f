-- Every version's after-image of the stop-reason table, typed; junk and deletes give NULL images (DuckDB).
WITH m AS (
    SELECT kafka_partition, kafka_offset, try(json(decode(msg_value))) AS v
    FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_value FROM plant_changes WHERE topic LIKE '%.dbo.dw_stop_record')
), i AS (
    SELECT kafka_partition, kafka_offset,
           CASE WHEN json_type(v) = 'OBJECT' AND json_type(json_extract(v, '$.after')) = 'OBJECT' THEN json_extract(v, '$.after') END AS a
    FROM m
)
SELECT kafka_partition, kafka_offset,
       CASE WHEN json_type(json_extract(a, '$.id')) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(a, '$.id') AS BIGINT) END AS id,
       CASE WHEN json_type(json_extract(a, '$.code')) = 'VARCHAR' THEN json_extract_string(a, '$.code') WHEN json_type(json_extract(a, '$.code')) IN ('NULL') THEN NULL ELSE CAST(json_extract(a, '$.code') AS VARCHAR) END AS code,
       CASE WHEN json_type(json_extract(a, '$.description')) = 'VARCHAR' THEN json_extract_string(a, '$.description') WHEN json_type(json_extract(a, '$.description')) IN ('NULL') THEN NULL ELSE CAST(json_extract(a, '$.description') AS VARCHAR) END AS description,
       CASE WHEN json_type(json_extract(a, '$.category_id')) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(a, '$.category_id') AS BIGINT) END AS category_id,
       CASE WHEN json_type(json_extract(a, '$.user_id_insert')) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(a, '$.user_id_insert') AS BIGINT) END AS user_id_insert,
       CASE WHEN json_type(json_extract(a, '$.date_insert')) = 'VARCHAR' THEN json_extract_string(a, '$.date_insert') WHEN json_type(json_extract(a, '$.date_insert')) IN ('NULL') THEN NULL ELSE CAST(json_extract(a, '$.date_insert') AS VARCHAR) END AS date_insert,
       CASE WHEN json_type(json_extract(a, '$.user_id_update')) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(a, '$.user_id_update') AS BIGINT) END AS user_id_update,
       CASE WHEN json_type(json_extract(a, '$.date_update')) = 'VARCHAR' THEN json_extract_string(a, '$.date_update') WHEN json_type(json_extract(a, '$.date_update')) IN ('NULL') THEN NULL ELSE CAST(json_extract(a, '$.date_update') AS VARCHAR) END AS date_update,
       CASE WHEN json_type(json_extract(a, '$.access_key')) = 'VARCHAR' THEN json_extract_string(a, '$.access_key') WHEN json_type(json_extract(a, '$.access_key')) IN ('NULL') THEN NULL ELSE CAST(json_extract(a, '$.access_key') AS VARCHAR) END AS access_key,
       CASE WHEN json_type(json_extract(a, '$.registro_ega')) = 'VARCHAR' THEN json_extract_string(a, '$.registro_ega') WHEN json_type(json_extract(a, '$.registro_ega')) IN ('NULL') THEN NULL ELSE CAST(json_extract(a, '$.registro_ega') AS VARCHAR) END AS registro_ega,
       CASE WHEN json_type(json_extract(a, '$.pnp_pp')) = 'VARCHAR' THEN json_extract_string(a, '$.pnp_pp') WHEN json_type(json_extract(a, '$.pnp_pp')) IN ('NULL') THEN NULL ELSE CAST(json_extract(a, '$.pnp_pp') AS VARCHAR) END AS pnp_pp,
       CASE WHEN json_type(json_extract(a, '$.auto_fechamento')) = 'VARCHAR' THEN json_extract_string(a, '$.auto_fechamento') WHEN json_type(json_extract(a, '$.auto_fechamento')) IN ('NULL') THEN NULL ELSE CAST(json_extract(a, '$.auto_fechamento') AS VARCHAR) END AS auto_fechamento,
       CASE WHEN json_type(json_extract(a, '$.descontar_producao')) = 'VARCHAR' THEN json_extract_string(a, '$.descontar_producao') WHEN json_type(json_extract(a, '$.descontar_producao')) IN ('NULL') THEN NULL ELSE CAST(json_extract(a, '$.descontar_producao') AS VARCHAR) END AS descontar_producao,
       CASE WHEN json_type(json_extract(a, '$.previsto')) = 'VARCHAR' THEN json_extract_string(a, '$.previsto') WHEN json_type(json_extract(a, '$.previsto')) IN ('NULL') THEN NULL ELSE CAST(json_extract(a, '$.previsto') AS VARCHAR) END AS previsto,
       CASE WHEN json_type(json_extract(a, '$.tempo_maximo_pp')) = 'VARCHAR' THEN json_extract_string(a, '$.tempo_maximo_pp') WHEN json_type(json_extract(a, '$.tempo_maximo_pp')) IN ('NULL') THEN NULL ELSE CAST(json_extract(a, '$.tempo_maximo_pp') AS VARCHAR) END AS tempo_maximo_pp,
       CASE WHEN json_type(json_extract(a, '$.production_unit_id')) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(a, '$.production_unit_id') AS BIGINT) END AS production_unit_id,
       CASE WHEN json_type(json_extract(a, '$.help_chain_id')) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(a, '$.help_chain_id') AS BIGINT) END AS help_chain_id,
       CASE WHEN json_type(json_extract(a, '$.provided')) = 'VARCHAR' THEN json_extract_string(a, '$.provided') WHEN json_type(json_extract(a, '$.provided')) IN ('NULL') THEN NULL ELSE CAST(json_extract(a, '$.provided') AS VARCHAR) END AS provided
FROM i
