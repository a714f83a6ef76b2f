"""Analytics straight over the shop-floor feeds: step times, readings, consumption, arrival audits.

Resent messages (same payload, new offset) are counted once where a job says
so: :func:`unique_payloads` keeps one copy per payload in a single partial
aggregation. Quantiles and distinct counts use mergeable sketches, so they
aggregate map-side like sums do.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantstar.functions.text import decimal_comma_number
from plantstar.functions.timefmt import PLANT_UTC_OFFSET_HOURS, elapsed_seconds, plant_time
from plantstar.plans.context import Warehouse
from plantstar.session import materialize
from plantstar.sources.messages import feed_rows, parse_feed, unique_positions

#: Accuracy of the approximate percentile sketches (relative rank error ≈ 1 / accuracy).
PERCENTILE_ACCURACY = 10000
#: Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.02


def topic_batch_scan(wh: Warehouse, feed: str = "stop_feed", kind: str = "stop") -> DataFrame:
    """One row per message of a feed, parsed by its registered schema (bad messages give NULL fields)."""
    rows = parse_feed(unique_positions(wh[feed]), kind, keep=("kafka_partition", "kafka_offset"))
    return rows.drop("is_object")


def step_feed_scan(wh: Warehouse) -> DataFrame:
    return topic_batch_scan(wh, "step_feed", "step")


def open_stops(wh: Warehouse) -> DataFrame:
    """Stops that started but never report an end, one row per (unit, order, code, start)."""
    stops = feed_rows(wh["stop_feed"], "stop", payloads_once=True).where(F.col("data_inicio").isNotNull())
    keys = ["unidade_producao", "ordem_producao", "parada_codigo", "data_inicio"]
    g = stops.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_messages"),
                                 F.count("data_fim").alias("_ended"))
    return g.where(F.col("_ended") == 0).select(*keys, "n_messages")


def step_durations(wh: Warehouse) -> DataFrame:
    """One row per step id with both times parsed (the payload at its lowest position): name and seconds."""
    steps = (feed_rows(wh["step_feed"], "step", payloads_once=True, with_position=True)
             .where(F.col("id").isNotNull() & F.col("datahorainicio").isNotNull()
                    & F.col("datahorafinal").isNotNull()))
    first = steps.groupBy("id").agg(F.min(F.struct("kafka_partition", "kafka_offset", "microtempo_nome",
                                                   "datahorainicio", "datahorafinal")).alias("_s"))
    return first.select("id", F.col("_s.microtempo_nome").alias("microtempo_nome"),
                        elapsed_seconds("_s.datahorainicio", "_s.datahorafinal").alias("seconds"))


def cycle_time_stats(wh: Warehouse) -> DataFrame:
    return step_durations(wh).groupBy("microtempo_nome").agg(
        F.count(F.lit(1)).alias("n_steps"), F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"), F.avg("seconds").alias("avg_seconds"),
        F.stddev_pop("seconds").alias("stddev_seconds"))


def approx_cycle_time_quantiles(wh: Warehouse) -> DataFrame:
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    g = step_durations(wh).groupBy("microtempo_nome").agg(F.count(F.lit(1)).alias("n_steps"), q.alias("_q"))
    return g.select("microtempo_nome", "n_steps", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def readings(wh: Warehouse, payloads_once: bool = True) -> DataFrame:
    r = feed_rows(wh["reading_feed"], "reading", payloads_once=payloads_once)
    return r.withColumn("valor_num", decimal_comma_number("valor"))


def reading_stats_by_attribute(wh: Warehouse) -> DataFrame:
    r = readings(wh).where(F.col("data_atributo").isNotNull())
    return r.groupBy("codigo_unidade_producao", "atributo_codigo", F.to_date("data_atributo").alias("dia")).agg(
        F.count("valor_num").alias("n_numeric"),
        F.count(F.when(F.col("valor_num").isNull(), 1)).alias("n_invalid"),
        F.min("valor_num").alias("min_valor"), F.max("valor_num").alias("max_valor"),
        F.avg("valor_num").alias("avg_valor"))


def approx_distinct_orders_by_unit_day(wh: Warehouse) -> DataFrame:
    r = feed_rows(wh["reading_feed"], "reading", payloads_once=True).where(F.col("data_atributo").isNotNull())
    return r.groupBy("codigo_unidade_producao", F.to_date("data_atributo").alias("dia")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.approx_count_distinct("nr_ordem_producao", DISTINCT_RSD).cast("double").alias("approx_orders"))


def approx_reading_quantiles(wh: Warehouse) -> DataFrame:
    r = readings(wh).where(F.col("valor_num").isNotNull())
    q = F.percentile_approx("valor_num", [0.05, 0.5, 0.95], PERCENTILE_ACCURACY)
    g = r.groupBy("atributo_codigo").agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
    return g.select("atributo_codigo", "n_values", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p05", "p50", "p95"])])


TREND_ORIGIN = _dt.datetime(2024, 1, 1)


def reading_trend_fit(wh: Warehouse, origin: _dt.datetime = TREND_ORIGIN) -> DataFrame:
    """Least-squares line of each machine's readings per attribute over time (x in days)."""
    r = readings(wh).where(F.col("valor_num").isNotNull() & F.col("data_atributo").isNotNull())
    x = F.timestamp_diff("MICROSECOND", plant_time(origin), F.col("data_atributo")) / 86400e6
    pts = r.select("codigo_unidade_producao", "atributo_codigo", x.alias("x"), F.col("valor_num").alias("y"))
    g = pts.groupBy("codigo_unidade_producao", "atributo_codigo").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("_intercept"), F.regr_r2("y", "x").alias("_r2"),
        F.min("x").alias("_x0"), F.max("x").alias("_x1"), F.min("y").alias("_y0"), F.max("y").alias("_y1"))
    fit = F.col("_x0") != F.col("_x1")
    return g.select("codigo_unidade_producao", "atributo_codigo", "n",
                    F.when(fit, F.col("_slope")).alias("slope"), F.when(fit, F.col("_intercept")).alias("intercept"),
                    F.when(fit & (F.col("_y0") != F.col("_y1")), F.col("_r2")).alias("r2"))


def reading_zscore_outliers(wh: Warehouse, k: float = 4.0) -> DataFrame:
    """Readings more than ``k`` population standard deviations from their attribute's mean.

    Per-attribute moments come from a partial aggregation and are written
    once; the readings then meet that small file in a join the planner sizes
    from the file, so it is broadcast instead of shuffling every reading.
    """
    r = readings(wh, payloads_once=False).where(F.col("valor_num").isNotNull()) \
        .select("kafka_partition", "kafka_offset", "atributo_codigo", F.col("valor_num").alias("value"))
    stats = materialize(
        r.groupBy("atributo_codigo").agg(F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_std")),
        wh.spark, "attribute-moments")
    joined = r.join(stats, r["atributo_codigo"].eqNullSafe(stats["atributo_codigo"]), "inner").drop(stats["atributo_codigo"])
    out = joined.where((F.col("_std") > 0) & (F.abs(F.col("value") - F.col("_mean")) > k * F.col("_std")))
    return out.select("kafka_partition", "kafka_offset", "atributo_codigo", "value",
                      ((F.col("value") - F.col("_mean")) / F.col("_std")).alias("z"))


def consumption_postings(wh: Warehouse, payloads_once: bool = False) -> DataFrame:
    return feed_rows(wh["consumption_feed"], "consumption", payloads_once=payloads_once)


def consumption_by_order_product(wh: Warehouse) -> DataFrame:
    c = consumption_postings(wh, payloads_once=True)
    return c.groupBy("ordem_producao", "codigo_produto").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.coalesce(F.sum(F.col("quantidade").cast("double")), F.lit(0.0)).alias("quantity"),
        F.coalesce(F.sum(F.col("quantidade_peca").cast("bigint")), F.lit(0)).cast("bigint").alias("pieces"))


#: Order field and event time of each feed, for cross-feed order activity.
ORDER_EVENT_FIELDS = {
    "stop": ("stop_feed", "ordem_producao", "data_inicio", "n_stops"),
    "scrap": ("scrap_feed", "nr_ordem_producao", "data_apontamento", "n_scrap"),
    "step": ("step_feed", "nr_ordem_producao", "datahorainicio", "n_steps"),
    "reading": ("reading_feed", "nr_ordem_producao", "data_atributo", "n_readings"),
}


def order_activity_summary(wh: Warehouse) -> DataFrame:
    parts = []
    for kind, (table, order, when, _) in ORDER_EVENT_FIELDS.items():
        rows = feed_rows(wh[table], kind, payloads_once=True)
        parts.append(rows.select(F.col(order).alias("nr_producao"), F.lit(kind).alias("_feed"),
                                 F.col(when).alias("_t")).where(F.col("nr_producao").isNotNull()))
    allv = reduce(DataFrame.unionByName, parts)
    counts = [F.count(F.when(F.col("_feed") == k, 1)).alias(v[3]) for k, v in ORDER_EVENT_FIELDS.items()]
    return allv.groupBy("nr_producao").agg(*counts, F.min("_t").alias("first_event"), F.max("_t").alias("last_event"))


def orphan_readings(wh: Warehouse) -> DataFrame:
    """Readings whose cycle step never arrived (NULL step id or an id no step message has)."""
    r = feed_rows(wh["reading_feed"], "reading")
    steps = feed_rows(wh["step_feed"], "step").where(F.col("id").isNotNull()).select(F.col("id").alias("id_microtempo"))
    return r.join(steps, "id_microtempo", "left_anti").select(
        "kafka_partition", "kafka_offset", "id_microtempo", "nr_ordem_producao", "atributo_codigo")


#: Event time of each feed: the first parsed field wins.
EVENT_TIME_FIELDS = {
    "stop": ("stop_feed", ("data_fim", "data_inicio")),
    "scrap": ("scrap_feed", ("data_apontamento",)),
    "step": ("step_feed", ("datahorafinal", "datahorainicio")),
    "reading": ("reading_feed", ("data_atributo",)),
    "consumption": ("consumption_feed", ("data",)),
}


def _epoch_micros_ntz(c: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", plant_time(_dt.datetime(1970, 1, 1)), c)


def late_arrivals(wh: Warehouse, threshold_seconds: float = 3600.0) -> DataFrame:
    """How long after their event time the messages reached the log, per topic and plant day."""
    parts = []
    for kind, (table, fields) in EVENT_TIME_FIELDS.items():
        rows = feed_rows(wh[table], kind)
        t = F.coalesce(*[F.col(f) for f in fields])
        parts.append(rows.select("topic", "kafka_time", t.alias("_event")).where(F.col("_event").isNotNull()))
    allv = reduce(DataFrame.unionByName, parts)
    delay = (F.unix_micros("kafka_time") - _epoch_micros_ntz(F.col("_event"))
             - F.lit(PLANT_UTC_OFFSET_HOURS * 3600 * 1_000_000)) / 1e6
    d = allv.select("topic", F.to_date("_event").alias("dia"), delay.alias("_delay"))
    return d.groupBy("topic", "dia").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count(F.when(F.col("_delay") > threshold_seconds, 1)).alias("n_late"),
        F.max("_delay").alias("max_delay_seconds"))


FEED_TABLES = ("stop_feed", "scrap_feed", "step_feed", "reading_feed", "consumption_feed")


def resent_messages(wh: Warehouse) -> DataFrame:
    """Payloads sent more than once per topic: copies, first position and time span."""
    # Digests stand for the payloads, so that only they are shuffled.
    parts = [wh[t].where(F.col("msg_value").isNotNull())
             .select("topic", "kafka_partition", "kafka_offset", "kafka_time", F.unhex(F.sha2("msg_value", 256)).alias("digest"))
             .distinct() for t in FEED_TABLES]
    allv = reduce(DataFrame.unionByName, parts)
    g = allv.groupBy("topic", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("kafka_partition", "kafka_offset")).alias("_first"),
        F.min("kafka_time").alias("_t0"), F.max("kafka_time").alias("_t1"))
    return g.where(F.col("copies") >= 2).select(
        "topic", F.col("_first.kafka_partition").alias("kafka_partition"),
        F.col("_first.kafka_offset").alias("first_offset"), "copies",
        ((F.unix_micros("_t1") - F.unix_micros("_t0")) / 1e6).alias("span_seconds"))
