"""Facts: machine stops, scrap postings and production readings.

Each fact parses its feed with the registered schema, resolves business codes
to surrogate keys through dimension lookups, and keeps one row per distinct
event. Events that fail a check are not lost: the ``*_checked`` plans carry
the first failing check, so rejects can be listed, fixed and replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantstar.functions.timefmt import clock_text, date_key, seconds_of_day
from plantstar.plans.context import Warehouse
from plantstar.sources.messages import parse_feed, unique_positions

#: Stop code meaning "no production scheduled".
UNSCHEDULED_STOP_CODE = "1102"

STOP_FACT_COLUMNS = ["fk_unidade_producao", "fk_data_parada_inicio", "fk_data_parada_fim", "fk_parada_producao",
                     "nr_producao", "hora_inicio_parada", "hora_fim_parada", "tempo_sem_programacao",
                     "tempo_perdido"]
SCRAP_FACT_COLUMNS = ["fk_colaborador_producao", "fk_unidade_producao", "fk_refugo", "fk_data_refugo",
                      "hora_refugo", "nr_producao", "quantidade_refugada"]
PRODUCTION_FACT_COLUMNS = ["fk_unidade_producao", "fk_turno_producao", "fk_data_inicio", "fk_data_fim",
                           "fk_produto_producao", "fk_atributos_producao", "fk_microtempo_producao",
                           "fk_colaborador_producao", "etiqueta_valor", "nr_producao", "hora_inicio", "hora_fim",
                           "ciclo_nro", "valor"]


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check that fails (``(name, failed)`` in order), NULL when all pass."""
    out = None
    for name, failed in checks:
        out = F.when(failed, F.lit(name)) if out is None else out.when(failed, F.lit(name))
    return out


def _lookup_join(df: DataFrame, keys: DataFrame, left_code: str, code: str = "codigo") -> DataFrame:
    """Left join of ``df`` to a one-row-per-code lookup; the code columns are renamed apart."""
    k = keys.withColumnRenamed(code, "_code_" + left_code)
    return df.join(k, df[left_code] == k["_code_" + left_code], "left").drop("_code_" + left_code)


# Machine stops ---------------------------------------------------------------

def stop_minutes(start: Column, end: Column, code: Column, oee_sn: Column, exact: bool = False,
                 unscheduled_code: str = UNSCHEDULED_STOP_CODE) -> tuple[Column, Column]:
    """``(tempo_sem_programacao, tempo_perdido)`` of a stop.

    Same day: clock difference in minutes (whole seconds). Across days: whole
    days × 1440, and lost time ignores the OEE flag. With ``exact``, the true
    elapsed minutes are used and the flag always applies.
    """
    same_day = F.to_date(start) == F.to_date(end)
    if exact:
        d = F.timestamp_diff("SECOND", start, end) / 60.0
        lost = F.when(oee_sn == "N", d)
    else:
        d = F.when(same_day, (seconds_of_day(end) - seconds_of_day(start)) / 60.0) \
             .otherwise(F.datediff(F.to_date(end), F.to_date(start)) * 1440.0)
        lost = F.when(~same_day | (oee_sn == "N"), d)
    return F.when(code == unscheduled_code, d).cast("double"), lost.cast("double")


def stops_checked(wh: Warehouse, feed: DataFrame | None = None) -> DataFrame:
    """Every stop message (positions once) with its keys and ``reject`` = first failing check."""
    return check_stops(wh, parse_feed(unique_positions(feed if feed is not None else wh["stop_feed"]), "stop"))


def check_stops(wh: Warehouse, ev: DataFrame) -> DataFrame:
    """Parsed stops with their keys and ``reject``."""
    wh.prepare("production_unit", "stop_reason")
    ev = _lookup_join(ev, wh.unit_keys(), "unidade_producao")
    ev = _lookup_join(ev, wh.stop_reason_keys(), "parada_codigo")
    ev = ev.withColumn("fk_data_parada_inicio", date_key("data_inicio")) \
           .withColumn("fk_data_parada_fim", date_key("data_fim"))
    reject = first_failure([
        ("bad_message", ~F.col("is_object")),
        ("null_order", F.col("ordem_producao").isNull()),
        ("bad_start", F.col("data_inicio").isNull()),
        ("bad_end", F.col("data_fim").isNull()),
        ("unknown_unit", F.col("sk_unidade_producao").isNull()),
        ("unknown_reason", F.col("sk_parada").isNull()),
        ("outside_calendar", F.col("fk_data_parada_inicio").isNull() | F.col("fk_data_parada_fim").isNull()),
    ])
    return ev.withColumn("reject", reject)


def stop_fact_rows(checked: DataFrame, exact: bool = False, *keep: str) -> DataFrame:
    ok = checked.where(F.col("reject").isNull())
    unscheduled, lost = stop_minutes(F.col("data_inicio"), F.col("data_fim"), F.col("parada_codigo"),
                                     F.col("oee_sn"), exact)
    return ok.select(
        F.col("sk_unidade_producao").alias("fk_unidade_producao"),
        "fk_data_parada_inicio", "fk_data_parada_fim",
        F.col("sk_parada").alias("fk_parada_producao"),
        F.col("ordem_producao").alias("nr_producao"),
        clock_text("data_inicio").alias("hora_inicio_parada"),
        clock_text("data_fim").alias("hora_fim_parada"),
        unscheduled.alias("tempo_sem_programacao"),
        lost.alias("tempo_perdido"), *keep,
    )


def fact_stops(wh: Warehouse, exact: bool = False) -> DataFrame:
    return stop_fact_rows(stops_checked(wh), exact).distinct()


def stop_rejects(wh: Warehouse) -> DataFrame:
    return stops_checked(wh).where(F.col("reject").isNotNull()).select(
        "kafka_partition", "kafka_offset", F.col("reject").alias("reason"),
        "ordem_producao", "unidade_producao", "parada_codigo")


def loaded_stop_events(wh: Warehouse) -> DataFrame:
    """Distinct stop events the stop fact loads, with full timestamps and codes."""
    return (stops_checked(wh).where(F.col("reject").isNull())
            .select("ordem_producao", "unidade_producao", "parada_codigo", "data_inicio", "data_fim",
                    "sk_unidade_producao", "sk_parada", "oee_sn")
            .distinct())


# Scrap -----------------------------------------------------------------------

def scrap_checked(wh: Warehouse, feed: DataFrame | None = None) -> DataFrame:
    """Every scrap message (positions once) with its keys and ``reject`` = first failing check."""
    return check_scrap(wh, parse_feed(unique_positions(feed if feed is not None else wh["scrap_feed"]), "scrap"))


def check_scrap(wh: Warehouse, ev: DataFrame) -> DataFrame:
    """Parsed scrap postings with their keys and ``reject``."""
    wh.prepare("employee", "production_unit", "scrap_reason")
    ev = _lookup_join(ev, wh.employee_keys(), "codigo_operador")
    ev = _lookup_join(ev, wh.unit_keys(), "codigo_unidade_producao")
    ev = _lookup_join(ev, wh.scrap_reason_keys(), "codigo_refugo")
    ev = ev.withColumn("fk_data_refugo", date_key("data_apontamento"))
    reject = first_failure([
        ("bad_message", ~F.col("is_object")),
        ("null_order", F.col("nr_ordem_producao").isNull()),
        ("bad_date", F.col("data_apontamento").isNull()),
        ("unknown_employee", F.col("sk_colaborador").isNull()),
        ("unknown_unit", F.col("sk_unidade_producao").isNull()),
        ("unknown_scrap_reason", F.col("sk_refugo").isNull()),
        ("outside_calendar", F.col("fk_data_refugo").isNull()),
    ])
    return ev.withColumn("reject", reject)


def scrap_fact_rows(checked: DataFrame, *keep: str) -> DataFrame:
    return checked.where(F.col("reject").isNull()).select(
        F.col("sk_colaborador").alias("fk_colaborador_producao"),
        F.col("sk_unidade_producao").alias("fk_unidade_producao"),
        F.col("sk_refugo").alias("fk_refugo"),
        "fk_data_refugo",
        clock_text("data_apontamento").alias("hora_refugo"),
        F.col("nr_ordem_producao").alias("nr_producao"),
        F.col("refugo_quantidade").alias("quantidade_refugada"), *keep,
    )


def fact_scrap(wh: Warehouse) -> DataFrame:
    return scrap_fact_rows(scrap_checked(wh)).distinct()


def scrap_rejects(wh: Warehouse) -> DataFrame:
    """Scrap postings that the fact cannot load, with the first check they fail."""
    return scrap_checked(wh).where(F.col("reject").isNotNull()).select(
        "kafka_partition", "kafka_offset", F.col("reject").alias("reason"), "nr_ordem_producao",
        "codigo_operador", "codigo_unidade_producao", "codigo_refugo", "refugo_quantidade")


# Consumption -----------------------------------------------------------------

CONSUMPTION_DIMENSIONS = ("production_unit", "product", "shift")


def consumption_checked(wh: Warehouse) -> DataFrame:
    """Every consumption posting (positions once) with its keys and ``reject`` = first failing check.

    Postings name their unit by its id in the source system, not by its code.
    """
    wh.prepare(*CONSUMPTION_DIMENSIONS)
    ev = parse_feed(unique_positions(wh["consumption_feed"]), "consumption")
    units = wh.dim("production_unit").where("natural_key is not null").groupBy(
        F.col("natural_key").cast("string").alias("unit_id")).agg(F.min("sk_unidade_producao").alias("sk_unidade_producao"))
    ev = _lookup_join(ev, units, "unidade_producao_id", "unit_id")
    ev = _lookup_join(ev, wh.product_keys(), "codigo_produto")
    ev = _lookup_join(ev, wh.shift_keys(), "turno_codigo_arg")
    ev = ev.withColumn("fk_data_consumo", date_key("data"))
    return ev.withColumn("reject", first_failure([
        ("bad_message", ~F.col("is_object")),
        ("null_order", F.col("ordem_producao").isNull()),
        ("bad_date", F.col("data").isNull()),
        ("unknown_unit", F.col("sk_unidade_producao").isNull()),
        ("unknown_product", F.col("sk_produto").isNull()),
        ("unknown_shift", F.col("sk_turno").isNull()),
        ("outside_calendar", F.col("fk_data_consumo").isNull()),
    ]))


def fact_consumption(wh: Warehouse) -> DataFrame:
    """Material taken for production orders; a posting that was sent again counts once."""
    return consumption_checked(wh).where(F.col("reject").isNull()).select(
        F.col("sk_unidade_producao").alias("fk_unidade_producao"), F.col("sk_produto").alias("fk_produto_producao"),
        F.col("sk_turno").alias("fk_turno_producao"), "fk_data_consumo", clock_text("data").alias("hora_consumo"),
        F.col("ordem_producao").alias("nr_producao"), "etiqueta_codigo", "origem", "destino", "quantidade",
        "quantidade_peca").distinct()


def consumption_rejects(wh: Warehouse) -> DataFrame:
    """Consumption postings that the fact cannot load, with the first check they fail."""
    return consumption_checked(wh).where(F.col("reject").isNotNull()).select(
        "kafka_partition", "kafka_offset", F.col("reject").alias("reason"), "ordem_producao", "unidade_producao_id",
        "codigo_produto", "turno_codigo_arg")


# Production ------------------------------------------------------------------

PRODUCTION_DIMENSIONS = ("production_unit", "product", "attribute", "cycle_step", "shift", "employee")
READING_FIELDS = ["id_microtempo", "etiqueta_valor", "nr_ordem_producao", "microtempo_nome", "atributo_codigo", "valor",
                  "produto_codigo", "codigo_unidade_producao"]
STEP_FIELDS = ["id", "turno_codigo", "colaborador_codigo", "ciclo_nro", "datahorainicio", "datahorafinal"]


def readable(feed: DataFrame, kind: str, fields: list[str], *keep: str) -> DataFrame:
    """``fields`` of a feed's messages (positions once) that are JSON objects."""
    messages = unique_positions(feed).where(F.col("msg_value").isNotNull())
    return parse_feed(messages, kind).where("is_object").select(*keep, *fields)


def _reading_keys(wh: Warehouse, readings: DataFrame) -> DataFrame:
    found = _lookup_join(readings, wh.unit_keys(), "codigo_unidade_producao")
    found = _lookup_join(found, wh.product_keys(), "produto_codigo")
    found = _lookup_join(found, wh.attribute_keys(), "atributo_codigo")
    return _lookup_join(found, wh.cycle_step_keys(), "microtempo_nome", code="nome")


def _step_keys(wh: Warehouse, steps: DataFrame) -> DataFrame:
    found = _lookup_join(_lookup_join(steps, wh.shift_keys(), "turno_codigo"), wh.employee_keys(), "colaborador_codigo")
    return found.withColumn("fk_data_inicio", date_key("datahorainicio")).withColumn("fk_data_fim", date_key("datahorafinal"))


def _all_found(*keys: str) -> Column:
    return F.greatest(*(F.col(k).isNull() for k in keys)) == F.lit(False)


_READING_KEYS = ("sk_unidade_producao", "sk_produto", "sk_atributos", "sk_microtempo")
_STEP_KEYS = ("sk_turno", "sk_colaborador", "fk_data_inicio", "fk_data_fim")


def production_rows(wh: Warehouse, readings: DataFrame, steps: DataFrame, *keep: Column) -> DataFrame:
    """Fact rows of parsed readings, each joined to every step message with its id; repeated rows stay.
    ``keep`` adds columns worked out from both.

    Lookups come before the join, so it sees only readings and steps that can meet. Both sides are large:
    they meet in a shuffle join on the step id, whose skewed ids adaptive execution splits.
    """
    wh.prepare(*PRODUCTION_DIMENSIONS)
    known = _reading_keys(wh, readings).where(_all_found(*_READING_KEYS))
    placed = _step_keys(wh, steps).where(_all_found(*_STEP_KEYS))
    return known.join(placed, known["id_microtempo"] == placed["id"]).select(
        F.col("sk_unidade_producao").alias("fk_unidade_producao"),
        F.col("sk_turno").alias("fk_turno_producao"),
        "fk_data_inicio", "fk_data_fim",
        F.col("sk_produto").alias("fk_produto_producao"),
        F.col("sk_atributos").alias("fk_atributos_producao"),
        F.col("sk_microtempo").alias("fk_microtempo_producao"),
        F.col("sk_colaborador").alias("fk_colaborador_producao"),
        "etiqueta_valor", F.col("nr_ordem_producao").alias("nr_producao"),
        clock_text("datahorainicio").alias("hora_inicio"), clock_text("datahorafinal").alias("hora_fim"),
        "ciclo_nro", "valor", *keep,
    )


def fact_production(wh: Warehouse) -> DataFrame:
    return production_rows(wh, readable(wh["reading_feed"], "reading", READING_FIELDS),
                           readable(wh["step_feed"], "step", STEP_FIELDS)).distinct()


def production_rejects(wh: Warehouse) -> DataFrame:
    """Readings that the fact cannot load, with the first check they fail.

    Step messages are judged first and reduced to one row for each step id, which says whether any of
    them can be loaded. So a reading has one verdict, however many messages its step has.
    """
    wh.prepare(*PRODUCTION_DIMENSIONS)
    steps = (_step_keys(wh, readable(wh["step_feed"], "step", STEP_FIELDS)).where(F.col("id").isNotNull())
             .groupBy(F.col("id").alias("_step")).agg(F.bool_or(_all_found(*_STEP_KEYS)).alias("_good")))
    readings = parse_feed(unique_positions(wh["reading_feed"]), "reading").select(
        "kafka_partition", "kafka_offset", "is_object", *READING_FIELDS)
    judged = _reading_keys(wh, readings).join(steps, F.col("id_microtempo") == F.col("_step"), "left")
    reject = first_failure([
        ("bad_message", ~F.col("is_object")),
        ("no_step", F.col("_step").isNull()),
        ("unknown_unit", F.col("sk_unidade_producao").isNull()),
        ("unknown_product", F.col("sk_produto").isNull()),
        ("unknown_attribute", F.col("sk_atributos").isNull()),
        ("unknown_cycle_step", F.col("sk_microtempo").isNull()),
        ("bad_step", ~F.col("_good")),
    ])
    return judged.withColumn("reason", reject).where(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "reason", "id_microtempo", "nr_ordem_producao", "codigo_unidade_producao",
        "produto_codigo", "atributo_codigo", "microtempo_nome")
