"""Registered row schemas of the messages.

Schemas are fixed and applied on read; every field is nullable. Feed times
are read as text and parsed by :func:`plantstar.functions.timefmt.plant_timestamp`,
because the feeds mix two layouts.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Audit columns shared by most source tables.
AUDIT = "user_id_insert bigint, date_insert string, user_id_update bigint, date_update string, access_key string"

#: Row schemas of the source tables that feed a dimension (Spark DDL).
CDC_ROW_DDL = {
    "dw_attribute": "id bigint, attribute string, title string, description string, active int, type string, "
                    "size int, precision int, list_options string, " + AUDIT +
                    ", editable int, attribute_group_id bigint, required int, microtime_id int",
    "dw_attribute_group": "id bigint, description string, " + AUDIT,
    "dw_attribute_values": "id bigint, technical_sheet_id bigint, attribute_id bigint, value_string string, "
                           "value_number float, value_boolean int, value_date string, value_list string, "
                           "record_access_key string, " + AUDIT + ", flag_integration string",
    "dw_category": "id bigint, code string, description string, category_type_id bigint, oee int, " + AUDIT,
    "dw_employee": "id bigint, re string, name string, active string, admission_date string, "
                   "employee_position_id bigint, cost_center_id bigint, " + AUDIT,
    "dw_integration_queue": "id bigint, type_integration string, data string, status string, plant string, "
                            "work_center string, unique_key string, " + AUDIT + ", flag string",
    "dw_loss_record": "id bigint, code string, description string, category_id bigint, " + AUDIT +
                      ", registro_ega string, descontar_producao string, previsto string, "
                      "production_unit_id bigint, help_chain_id bigint",
    "dw_production_unit": "id bigint, name string, code string, abbreviation string, "
                          "production_unit_id_parent int, " + AUDIT + ", production_unit_type_id bigint, status int",
    "dw_shift": "id bigint, code string, description string, hour_begin string, hour_end string, journey string, "
                + AUDIT,
    "dw_stop_record": "id bigint, code string, description string, category_id bigint, " + AUDIT +
                      ", registro_ega string, pnp_pp string, auto_fechamento string, descontar_producao string, "
                      "previsto string, tempo_maximo_pp string, production_unit_id bigint, help_chain_id bigint, "
                      "provided string",
    "dw_unit_measure": "id bigint, code_unit_measure string, description string, code_unit_measure_to string, "
                       "type_multiplier string, value_conversion float, " + AUDIT,
}

#: Topic prefixes of the change logs; a few tables were registered under the second one.
TOPIC_PREFIX = "mes.plantdb.dbo."
ALT_TOPIC_PREFIX = "mes_.plantdb.dbo."
ALT_PREFIX_TABLES = ("dw_shift", "dw_category", "dw_attribute_group", "dw_unit_measure")


def topic_of(table: str) -> str:
    return (ALT_TOPIC_PREFIX if table in ALT_PREFIX_TABLES else TOPIC_PREFIX) + table


#: Envelope source block of the change-data-capture connector.
SOURCE_DDL = ("version string, connector string, name string, ts_ms bigint, snapshot string, db string, "
              "sequence string, schema string, table string, change_lsn string, commit_lsn string, "
              "event_serial_no bigint")


def envelope_schema(row: T.StructType | str | None) -> T.StructType:
    """Envelope with ``before``/``after`` typed by ``row`` (raw JSON text when None)."""
    if row is None:
        image: T.DataType = T.StringType()
    elif isinstance(row, str):
        image = T.StructType.fromDDL(row)
    else:
        image = row
    return T.StructType([
        T.StructField("before", image),
        T.StructField("after", image),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("transaction", T.StringType()),
        T.StructField("source", T.StructType.fromDDL(SOURCE_DDL)),
    ])


#: Shop-floor feeds: times are text here and parsed after reading.
FEED_DDL = {
    "stop": "ordem_producao string, unidade_producao string, parada_codigo string, "
            "data_inicio string, data_fim string",
    "scrap": "data_apontamento string, refugo_quantidade string, nr_ordem_producao string, codigo_refugo string, "
             "codigo_unidade_producao string, codigo_operador string, id_op_apontamento int",
    "step": "operacao_nome string, microtempo_nome string, nr_ordem_producao string, turno_codigo string, "
            "colaborador_codigo string, ciclo_nro string, id bigint, datahorainicio string, "
            "datahorafinal string, etiqueta_valor string",
    "reading": "id_microtempo bigint, etiqueta_valor string, nr_ordem_producao string, microtempo_nome string, "
               "microtempo_seq string, microtempo_id_planta string, operacao_nome string, operacao_seq string, "
               "data_atributo string, atributo_nome string, atributo_codigo string, valor string, "
               "produto_codigo string, codigo_unidade_producao string",
    "consumption": "etiqueta_codigo string, operacao_nome string, ordem_producao string, "
                   "unidade_producao_id string, data string, quantidade float, origem string, destino string, "
                   "quantidade_peca int, turno_codigo_arg string, codigo_produto string",
}

#: Time fields of each feed (parsed to ``timestamp_ntz``).
FEED_TIME_FIELDS = {
    "stop": ("data_inicio", "data_fim"),
    "scrap": ("data_apontamento",),
    "step": ("datahorainicio", "datahorafinal"),
    "reading": ("data_atributo",),
    "consumption": ("data",),
}

#: Topics of the shop-floor feeds.
FEED_TOPICS = {
    "stop": "mes.shopfloor.paradas",
    "scrap": "mes.shopfloor.refugos",
    "step": "mes.shopfloor.microtempo",
    "reading": "mes.shopfloor.atributo_processo",
    "consumption": "mes2.shopfloor.consumo",
}

#: Production-order documents held base64-encoded in the integration queue.
#: Only the fields the jobs read are declared; the rest of a document is ignored.
ORDER_DOCUMENT_DDL = (
    "array<struct<statusOrdem:string, turno:string, numeroOrdem:string, centroDeTrabalho:string, "
    "rgMaterial:string, descricaoProduto:string, qtdeProduzir:bigint, qtdeRefugo:bigint, "
    "percentualRefugoPrevisto:decimal(12,6), inicio:string, "
    "fim:string, seq:array<struct<operacoes:array<struct<oper:string, "
    "componentes:array<struct<componente:string, denominacao:string, qtdeNecessaria:double, um:string>>>>>>>>"
)
