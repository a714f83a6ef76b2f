"""Reports over the facts: downtime, scrap, production and the unit tree."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantstar.functions.documents import explode_orders
from plantstar.functions.text import decimal_comma_number, grouped_decimal_number
from plantstar.functions.timefmt import elapsed_seconds, key_to_date, plant_timestamp
from plantstar.operators.hierarchy import parent_chains
from plantstar.operators.intervals import covered_seconds, merge_touching, split_by_day
from plantstar.operators.ordering import number_rows
from plantstar.plans import facts as X
from plantstar.plans.context import Warehouse
from plantstar.plans.dimensions import queue_rows
from plantstar.sources.cdc import VERSION_ORDER
from plantstar.sources.messages import feed_rows, parse_feed, unique_payloads


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double")


def _quantity_sum(c: str) -> Column:
    """Exact sum of quantities sent as decimal text, returned as a double (0 if none)."""
    return F.coalesce(F.sum(grouped_decimal_number(c, exact=True)).cast("double"), F.lit(0.0))


# Downtime --------------------------------------------------------------------

def lost_minutes_by_unit_day(wh: Warehouse) -> DataFrame:
    fact = X.fact_stops(wh)
    units = wh.dim("production_unit").select(F.col("sk_unidade_producao").alias("fk_unidade_producao"),
                                             F.col("codigo").alias("unidade_producao"))
    return (fact.join(units, "fk_unidade_producao", "inner")
            .groupBy("unidade_producao", key_to_date("fk_data_parada_inicio").alias("dia"))
            .agg(F.count(F.lit(1)).alias("n_stops"), _sum0("tempo_perdido").alias("lost_minutes"),
                 _sum0("tempo_sem_programacao").alias("unscheduled_minutes")))


def stop_pareto_by_reason(wh: Warehouse) -> DataFrame:
    """Reasons ranked by lost minutes with the cumulative share of the total.

    The ranking window runs over one row per reason, a set bounded by the
    stop-reason dimension, after the facts were aggregated in parallel.
    """
    fact = X.fact_stops(wh)
    reasons = wh.dim("stop_reason").select(F.col("sk_parada").alias("fk_parada_producao"), "codigo", "nome")
    per = (fact.join(reasons, "fk_parada_producao", "inner").groupBy("codigo", "nome")
           .agg(F.count(F.lit(1)).alias("n_stops"), _sum0("tempo_perdido").alias("lost_minutes")))
    w = Window.orderBy(F.col("lost_minutes").desc(), F.col("codigo").asc())
    total = F.sum("lost_minutes").over(Window.partitionBy())
    running = F.sum("lost_minutes").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return per.select("codigo", "nome", "n_stops", "lost_minutes", F.row_number().over(w).cast("int").alias("rank"),
                      F.when(total != 0, running / total).alias("cum_share"))


def _clock_seconds(c: Column) -> Column:
    p = F.split(c, ":")
    return (p[0].cast("int") * 3600 + p[1].cast("int") * 60
            + F.coalesce(F.get(p, 2).cast("int"), F.lit(0)))


def shift_hours(shifts: DataFrame) -> DataFrame:
    """Each shift window ``[hora_inicio, hora_fim)`` (wrapping past midnight when it ends at or
    before its start) with every clock hour it touches, for an equi-join on the hour."""
    s = shifts.select(F.col("codigo").alias("turno_codigo"), _clock_seconds(F.col("hora_inicio")).alias("_b"),
                      _clock_seconds(F.col("hora_fim")).alias("_e"))
    s = s.where(F.col("_b").isNotNull() & F.col("_e").isNotNull())
    hours = s.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_hour"))
    lo, hi = F.col("_hour") * 3600, F.col("_hour") * 3600 + 3600
    wraps = F.col("_e") <= F.col("_b")
    touches = F.when(wraps, (lo < F.col("_e")) | (hi > F.col("_b"))).otherwise((lo < F.col("_e")) & (hi > F.col("_b")))
    return hours.where(touches)


def in_window(t: Column, b: Column, e: Column) -> Column:
    return F.when(e <= b, (t >= b) | (t < e)).otherwise((t >= b) & (t < e))


def lost_minutes_by_shift(wh: Warehouse) -> DataFrame:
    """Stops attributed to every shift whose window holds the stop's start clock time.

    A range join written as an equi-join on the start hour (each shift lists
    the hours it touches) plus the exact window test, so no stop is paired
    with every shift.
    """
    stops = X.loaded_stop_events(wh)
    t = F.hour("data_inicio") * 3600 + F.minute("data_inicio") * 60 + F.second("data_inicio")
    stops = stops.select("data_inicio", "data_fim", t.alias("_t"), F.hour("data_inicio").alias("_hour"))
    hours = shift_hours(wh.dim("shift"))
    joined = stops.join(hours, "_hour", "inner").where(in_window(F.col("_t"), F.col("_b"), F.col("_e")))
    return (joined.groupBy("turno_codigo", F.to_date("data_inicio").alias("dia"))
            .agg(F.count(F.lit(1)).alias("n_stops"),
                 _sum0(elapsed_seconds("data_inicio", "data_fim") / 60.0).alias("elapsed_minutes")))


def stop_episodes(wh: Warehouse) -> DataFrame:
    """Overlapping or touching stops of one machine merged into downtime episodes.

    A stop opens a new episode when it starts after the latest end seen so far
    on its machine (see :func:`merge_touching`, which spreads a busy machine's
    stops over many tasks).
    """
    stops = (X.loaded_stop_events(wh).where(F.col("data_fim") >= F.col("data_inicio"))
             .select("unidade_producao", "parada_codigo", "data_inicio", "data_fim"))
    numbered = merge_touching(stops, "unidade_producao", "data_inicio", "data_fim", ["parada_codigo"])
    ep = numbered.groupBy("unidade_producao", "episode").agg(
        F.min("data_inicio").alias("episode_start"), F.max("data_fim").alias("episode_end"),
        F.count(F.lit(1)).alias("n_stops"), F.count_distinct("parada_codigo").alias("n_reasons"))
    return ep.select("unidade_producao", "episode_start", "episode_end", "n_stops", "n_reasons",
                     (elapsed_seconds("episode_start", "episode_end") / 60.0).alias("minutes"))


def oee_by_unit_day(wh: Warehouse) -> DataFrame:
    """Availability of each machine and day: planned shift time without lost time, as a share of planned shift time.

    Time in which no production is scheduled (stops of that code) counts as not planned. Lost is what planned time
    remains inside stops that count against it. Overlaps count once.
    """
    planned = wh["shift_plan"].where("unidade_producao is not null and fim > inicio").select(
        "unidade_producao", "inicio", "fim", F.lit("planned").alias("kind"))
    stops = X.loaded_stop_events(wh).where("data_fim >= data_inicio")
    kinds = F.array_compact(F.array(F.when(F.col("parada_codigo") == X.UNSCHEDULED_STOP_CODE, F.lit("unscheduled")),
                                    F.when(F.col("oee_sn") == "N", F.lit("lost"))))
    stopped = stops.select("unidade_producao", F.col("data_inicio").alias("inicio"), F.col("data_fim").alias("fim"),
                           F.explode(kinds).alias("kind"))
    scheduled = (F.col("planned") > 0) & (F.col("unscheduled") == 0)
    found = covered_seconds(split_by_day(planned.unionByName(stopped), "inicio", "fim"), ["unidade_producao"],
                            ["planned", "unscheduled", "lost"], {"scheduled_s": scheduled, "lost_s": scheduled & (F.col("lost") > 0)})
    return found.where("scheduled_s > 0").select(
        "unidade_producao", "dia", (F.col("scheduled_s") / 60).alias("scheduled_minutes"), (F.col("lost_s") / 60).alias("lost_minutes"),
        ((F.col("scheduled_s") - F.col("lost_s")) / F.col("scheduled_s")).alias("availability"))


# Scrap -------------------------------------------------------------------------

def scrap_by_reason_day(wh: Warehouse) -> DataFrame:
    fact = X.fact_scrap(wh)
    reasons = wh.dim("scrap_reason").select(F.col("sk_refugo").alias("fk_refugo"),
                                            F.col("codigo").alias("codigo_refugo"))
    q = grouped_decimal_number("quantidade_refugada", exact=True)
    return (fact.join(reasons, "fk_refugo", "inner").withColumn("_q", q)
            .groupBy("codigo_refugo", key_to_date("fk_data_refugo").alias("dia"))
            .agg(F.count(F.lit(1)).alias("n_postings"),
                 F.coalesce(F.sum("_q").cast("double"), F.lit(0.0)).alias("quantity"),
                 F.count(F.when(F.col("_q").isNull(), 1)).alias("n_invalid")))


def operator_scrap_top10(wh: Warehouse, top: int = 10) -> DataFrame:
    """Top operators by scrapped quantity per month (a top-k report)."""
    fact = X.fact_scrap(wh)
    emp = wh.dim("employee").select(F.col("sk_colaborador").alias("fk_colaborador_producao"), "codigo", "nome")
    per = (fact.join(emp, "fk_colaborador_producao", "inner")
           .withColumn("mes", F.date_format(key_to_date("fk_data_refugo"), "yyyy-MM"))
           .groupBy("mes", "fk_colaborador_producao", "codigo", "nome")
           .agg(_quantity_sum("quantidade_refugada").alias("quantity")))
    w = Window.partitionBy("mes").orderBy(F.col("quantity").desc(), F.col("codigo").asc())
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
            .select("mes", "rank", "codigo", "nome", "quantity"))


def planned_quantities(wh: Warehouse) -> DataFrame:
    """``nr_producao, qtde_produzir`` of each queued order, from its latest document."""
    from plantstar.plans.documents import flatten_order_payload
    orders = flatten_order_payload(wh["queue_changes"], with_version=True)
    return (orders.where(F.col("numeroOrdem").isNotNull()).groupBy("numeroOrdem")
            .agg(F.max(F.struct("commit_lsn", "event_serial_no", "kafka_offset", "order_pos", "qtdeProduzir"))
                 .alias("_b"))
            .select(F.col("numeroOrdem").alias("nr_producao"), F.col("_b.qtdeProduzir").alias("qtde_produzir")))


def order_scrap(wh: Warehouse) -> DataFrame:
    """``nr_producao, scrap_quantity`` of each order with scrap postings."""
    return X.fact_scrap(wh).groupBy("nr_producao").agg(_quantity_sum("quantidade_refugada").alias("scrap_quantity"))


def order_scrap_ratio(wh: Warehouse) -> DataFrame:
    out = order_scrap(wh).join(planned_quantities(wh), "nr_producao", "left")
    ratio = F.when(F.col("qtde_produzir").isNotNull() & (F.col("qtde_produzir") != 0),
                   F.col("scrap_quantity") / F.col("qtde_produzir"))
    return out.select("nr_producao", "qtde_produzir", "scrap_quantity", ratio.alias("scrap_ratio"))


def order_scrap_overrun(wh: Warehouse) -> DataFrame:
    """The scrap posting with which each order first passed the scrap that its document plans for.

    Postings are summed for each order and hour first. Running totals over those few sums tell what came before each
    hour, so only the postings of one hour are ever put in order together, however many an order has.
    """
    orders = explode_orders(queue_rows(wh["queue_changes"]).where(F.col("orders").isNotNull()), list(VERSION_ORDER))
    latest = (orders.where("order.numeroOrdem is not null").groupBy(F.col("order.numeroOrdem").alias("nr_producao"))
              .agg(F.max(F.struct(*VERSION_ORDER, "order_pos", F.col("order.qtdeProduzir").cast("decimal(18,0)").alias("planned"),
                                  F.col("order.percentualRefugoPrevisto").alias("percent"))).alias("_o")))
    tolerated = latest.select("nr_producao", (F.col("_o.planned") * (F.col("_o.percent") * F.expr("0.01BD"))).alias("tolerance")
                              ).where("tolerance is not null")
    postings = (feed_rows(wh["scrap_feed"], "scrap", payloads_once=True, with_position=True)
                .withColumn("q", grouped_decimal_number("refugo_quantidade", exact=True))
                .where("q is not null and data_apontamento is not null")
                .withColumnRenamed("nr_ordem_producao", "nr_producao").withColumn("hour", F.date_trunc("hour", "data_apontamento")))
    earlier = Window.partitionBy("nr_producao").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (postings.groupBy("nr_producao", "hour").agg(F.sum("q").alias("total"))
             .select("nr_producao", "hour", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")))
    moment = ["data_apontamento", "kafka_partition", "kafka_offset"]
    so_far = Window.partitionBy("nr_producao", "hour").orderBy(*moment).rowsBetween(Window.unboundedPreceding, 0)
    running = (postings.join(tolerated, "nr_producao").withColumn("in_hour", F.sum("q").over(so_far))
               .join(hours, ["nr_producao", "hour"]).withColumn("loss", F.col("before") + F.col("in_hour")))
    first = running.where("loss > tolerance").groupBy("nr_producao").agg(
        F.min(F.struct(*moment, "codigo_unidade_producao", "codigo_refugo", "tolerance", "loss")).alias("_p"))
    return first.select("nr_producao", "_p.data_apontamento", "_p.codigo_unidade_producao", "_p.codigo_refugo",
                        F.col("_p.tolerance").cast("double").alias("tolerance_quantity"),
                        F.col("_p.loss").cast("double").alias("loss_quantity"))


def scrap_drivers_by_attribute(wh: Warehouse) -> DataFrame:
    """How far each process attribute's mean reading in an order goes along with the order's share of scrap.

    Readings are reduced to one mean for each order and attribute before they meet the orders, so every order weighs the same.
    """
    readings = parse_feed(unique_payloads(wh["reading_feed"]), "reading", keep=("topic",)).where("is_object")
    means = (readings.withColumn("_v", decimal_comma_number("valor"))
             .where("_v is not null and nr_ordem_producao is not null and atributo_codigo is not null")
             .groupBy(F.col("nr_ordem_producao").alias("nr_producao"), "atributo_codigo").agg(F.avg("_v").alias("x")))
    shares = (planned_quantities(wh).where("qtde_produzir <> 0").join(order_scrap(wh), "nr_producao", "left")
              .select("nr_producao", (F.coalesce("scrap_quantity", F.lit(0.0)) / F.col("qtde_produzir")).alias("y")))
    one = means.join(shares, "nr_producao").groupBy("atributo_codigo").agg(
        F.count(F.lit(1)).alias("n_orders"), F.corr("x", "y").alias("r"), F.regr_slope("y", "x").alias("b"),
        (F.min("x") < F.max("x")).alias("x_varies"), (F.min("y") < F.max("y")).alias("y_varies"))
    fitted = (F.col("n_orders") >= 3) & F.col("x_varies")
    return one.select("atributo_codigo", "n_orders", F.when(fitted & F.col("y_varies"), F.col("r")).alias("correlation"),
                      F.when(fitted, F.col("b")).alias("slope"))


# Production report ------------------------------------------------------------

REPORT_COLUMNS = ["data_inicio", "data_fim", "valor", "ciclo_nro", "nr_producao", "colaborador_teste_nome",
                  "nome_operacao", "nome_microtempo", "nome", "unidade_producao_codigo", "turno_codigo", "descricao",
                  "jornada", "hora_inicio", "hora_fim", "atributo_codigo", "classe", "nome_atributo",
                  "tipo_atributo", "materia_prima_codigo", "nome_materia_prima"]
REPORT_LO = _dt.date(2024, 2, 1)
REPORT_HI = _dt.date(2024, 2, 2)


def _date_and_clock(d: Column, clock: Column) -> Column:
    return plant_timestamp(F.concat_ws(" ", F.date_format(d, "yyyy-MM-dd"), clock))


def report_rows(wh: Warehouse, lo: _dt.date = REPORT_LO, hi: _dt.date = REPORT_HI) -> DataFrame:
    """Production readings whose start date lies in ``[lo, hi]`` with their labels (a star join)."""
    fact = X.fact_production(wh)
    start = key_to_date("fk_data_inicio")
    fact = fact.where(start.between(F.lit(lo), F.lit(hi)))
    emp = wh.dim("employee").select(F.col("sk_colaborador").alias("fk_colaborador_producao"),
                                    F.col("nome").alias("colaborador_teste_nome"))
    step = wh.dim("cycle_step").select(F.col("sk_microtempo").alias("fk_microtempo_producao"),
                                       F.col("nome").alias("nome_microtempo"))
    unit = wh.dim("production_unit").select(F.col("sk_unidade_producao").alias("fk_unidade_producao"), "nome",
                                            F.col("codigo").alias("unidade_producao_codigo"))
    shift = wh.dim("shift").select(F.col("sk_turno").alias("fk_turno_producao"),
                                   F.col("codigo").alias("turno_codigo"), "descricao", "jornada",
                                   F.col("hora_inicio").alias("_shift_inicio"), F.col("hora_fim").alias("_shift_fim"))
    attr = wh.dim("attribute").select(F.col("sk_atributos").alias("fk_atributos_producao"),
                                      F.col("codigo").alias("atributo_codigo"), "classe",
                                      F.col("nome").alias("nome_atributo"), "tipo_atributo")
    rows = fact
    for d, k in [(emp, "fk_colaborador_producao"), (step, "fk_microtempo_producao"), (unit, "fk_unidade_producao"),
                 (shift, "fk_turno_producao"), (attr, "fk_atributos_producao")]:
        rows = rows.join(d, k, "left")
    return rows.select(
        _date_and_clock(key_to_date("fk_data_inicio"), F.col("hora_inicio")).alias("data_inicio"),
        _date_and_clock(key_to_date("fk_data_fim"), F.col("hora_fim")).alias("data_fim"),
        "valor", "ciclo_nro", "nr_producao", "colaborador_teste_nome",
        F.lit(None).cast("string").alias("nome_operacao"), "nome_microtempo", "nome", "unidade_producao_codigo",
        "turno_codigo", "descricao", "jornada", F.col("_shift_inicio").alias("hora_inicio"),
        F.col("_shift_fim").alias("hora_fim"), "atributo_codigo", "classe", "nome_atributo", "tipo_atributo",
        F.lit(None).cast("string").alias("materia_prima_codigo"),
        F.lit(None).cast("string").alias("nome_materia_prima"),
    )


def production_report(wh: Warehouse, lo: _dt.date = REPORT_LO, hi: _dt.date = REPORT_HI, n: int = 25) -> DataFrame:
    """The first ``n`` report rows by all columns (ascending, NULLs first), planned as a top-k."""
    rows = report_rows(wh, lo, hi)
    return rows.orderBy(*[F.col(c).asc_nulls_first() for c in REPORT_COLUMNS]).limit(n)


REPORT_QUESTION = "Analise os dados de produção abaixo e aponte anomalias nos valores dos atributos."


def report_prompt_batches(wh: Warehouse, lo: _dt.date = REPORT_LO, hi: _dt.date = REPORT_HI,
                          question: str = REPORT_QUESTION, size: int = 25) -> DataFrame:
    """All report rows, in report order, packed ``size`` at a time into question + JSON array texts.

    Rows are numbered without a single-task sort, and each batch collects at
    most ``size`` rows, so no group grows with the data.
    """
    rows = report_rows(wh, lo, hi)
    numbered = number_rows(rows, [(c, True, True) for c in REPORT_COLUMNS], "row_no", 0)
    opts = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
            "ignoreNullFields": "true"}
    js = numbered.select((F.col("row_no") / size).cast("long").alias("_b"), "row_no",
                         F.to_json(F.struct(*REPORT_COLUMNS), opts).alias("_j"))
    batches = js.groupBy("_b").agg(F.array_sort(F.collect_list(F.struct("row_no", "_j"))).alias("_rows"))
    body = F.array_join(F.transform("_rows", lambda r: r["_j"]), ",")
    return batches.select(F.col("_b").cast("int").alias("batch_no"), F.size("_rows").cast("int").alias("n_rows"),
                          F.concat(F.lit(question + "\n["), body, F.lit("]")).alias("prompt"))


# Unit tree ---------------------------------------------------------------------

def unit_hierarchy_paths(wh: Warehouse) -> DataFrame:
    return parent_chains(wh.dim("production_unit")).drop("ancestors")


def lost_minutes_rollup_hierarchy(wh: Warehouse) -> DataFrame:
    """Lost minutes of each unit and of everything below it in the unit tree."""
    chains = parent_chains(wh.dim("production_unit"))
    units = wh.dim("production_unit").select("sk_unidade_producao", "codigo")
    own = (X.fact_stops(wh).groupBy(F.col("fk_unidade_producao").alias("sk_unidade_producao"))
           .agg(_sum0("tempo_perdido").alias("own_minutes")))
    own = units.join(own, "sk_unidade_producao", "left").select(
        "codigo", F.coalesce("own_minutes", F.lit(0.0)).alias("own_minutes"))
    pairs = chains.select(F.col("codigo").alias("_unit"), F.explode("ancestors").alias("codigo"))
    pairs = pairs.join(own.withColumnRenamed("codigo", "_unit").withColumnRenamed("own_minutes", "_m"), "_unit")
    sub = pairs.groupBy("codigo").agg(F.sum("_m").alias("subtree_minutes"),
                                      F.count(F.when(F.col("_unit") != F.col("codigo"), 1)).alias("n_descendants"))
    return own.join(sub, "codigo", "left").select(
        "codigo", "own_minutes", F.coalesce("subtree_minutes", "own_minutes").alias("subtree_minutes"),
        F.coalesce("n_descendants", F.lit(0)).cast("bigint").alias("n_descendants"))


def plant_daily_summary(wh: Warehouse) -> DataFrame:
    """Downtime, scrap and consumption per plant and day, units rolled up to their root."""
    chains = parent_chains(wh.dim("production_unit")).where(F.col("root_codigo").isNotNull())
    units = wh.dim("production_unit").select("sk_unidade_producao", "codigo", "natural_key")
    plant_of = units.join(chains.select("codigo", F.col("root_codigo").alias("plant")), "codigo", "inner")
    lost = (X.fact_stops(wh).join(plant_of.select(F.col("sk_unidade_producao").alias("fk_unidade_producao"), "plant"),
                                  "fk_unidade_producao")
            .groupBy("plant", key_to_date("fk_data_parada_inicio").alias("dia"))
            .agg(_sum0("tempo_perdido").alias("lost_minutes")))
    scrap = (X.fact_scrap(wh).join(plant_of.select(F.col("sk_unidade_producao").alias("fk_unidade_producao"),
                                                   "plant"), "fk_unidade_producao")
             .groupBy("plant", key_to_date("fk_data_refugo").alias("dia"))
             .agg(_quantity_sum("quantidade_refugada").alias("scrap_quantity")))
    cons = feed_rows(wh["consumption_feed"], "consumption").where(F.col("data").isNotNull())
    by_nk = plant_of.where(F.col("natural_key").isNotNull()).select(
        F.col("natural_key").cast("string").alias("unidade_producao_id"), "plant")
    consumption = (cons.join(by_nk, "unidade_producao_id", "inner")
                   .groupBy("plant", F.to_date("data").alias("dia"))
                   .agg(_sum0(F.col("quantidade").cast("double")).alias("consumption")))
    out = lost.join(scrap, ["plant", "dia"], "full").join(consumption, ["plant", "dia"], "full")
    return out.select("plant", "dia", *[F.coalesce(c, F.lit(0.0)).alias(c)
                                        for c in ("lost_minutes", "scrap_quantity", "consumption")])
