"""Loads that bring fact tables and the whole warehouse up to date with newly arrived messages.

Appending loads (:func:`append_months`) add a batch's rows to tables with fixed names. An incremental refresh
(:func:`refresh_with`) also follows changes of the master data: it finds the business codes whose members changed, takes
out the facts that refer to them, and works those out again together with the new messages. Events rejected earlier are
among them as soon as their code appears.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantstar.operators.keys import keep_keys
from plantstar.plans import facts as X
from plantstar.plans.context import DIMENSION_SOURCES, Warehouse
from plantstar.plans.warehouse import DIMENSIONS
from plantstar.session import is_folder, materialize
from plantstar.sinks.appends import AppendedTable
from plantstar.sinks.files import read_current, write_snapshot
from plantstar.sources.cdc import VERSION_ORDER, live_images, table_of_topic
from plantstar.sources.messages import parse_feed

STOP_FIELDS = ["ordem_producao", "unidade_producao", "parada_codigo", "data_inicio", "data_fim"]
SCRAP_FIELDS = ["data_apontamento", "refugo_quantidade", "nr_ordem_producao", "codigo_refugo", "codigo_unidade_producao",
                "codigo_operador"]
#: Feeds of the facts: kind and the fields that the facts use.
FEEDS = {"stop_feed": ("stop", STOP_FIELDS), "scrap_feed": ("scrap", SCRAP_FIELDS),
         "reading_feed": ("reading", X.READING_FIELDS), "step_feed": ("step", X.STEP_FIELDS)}
#: Facts: the feed whose messages they count, and the date key they are partitioned by.
FACTS = {"fact_stops": ("stop_feed", "fk_data_parada_inicio"), "fact_scrap": ("scrap_feed", "fk_data_refugo"),
         "fact_production": ("reading_feed", "fk_data_inicio")}
#: The date key that each fact table is partitioned by.
DATE_KEYS = {**{name: key for name, (_, key) in FACTS.items()}, "fact_consumption": "fk_data_consumo"}


def _events(messages: DataFrame, feed: str, *keep: str) -> DataFrame:
    """Parsed events of a feed. Copies of a message stay: facts hold each row once, so messages need no shuffle of their own."""
    kind, fields = FEEDS[feed]
    return parse_feed(messages.where(F.col("msg_value").isNotNull()), kind, keep).where("is_object").select(*fields, *keep)


def _stop_rows(wh: Warehouse, stops: DataFrame, *keep: str) -> DataFrame:
    return X.stop_fact_rows(X.check_stops(wh, stops.withColumn("is_object", F.lit(True))), False, *keep)


def _scrap_rows(wh: Warehouse, postings: DataFrame, *keep: str) -> DataFrame:
    return X.scrap_fact_rows(X.check_scrap(wh, postings.withColumn("is_object", F.lit(True))), *keep)


def _production_rows(wh: Warehouse, readings: DataFrame, steps: DataFrame, chosen: Column) -> DataFrame:
    """Fact rows of all pairs of a reading and a step of which at least one is ``chosen``."""
    return X.production_rows(wh, readings.where(chosen), steps).unionByName(
        X.production_rows(wh, readings.where(~chosen), steps.where(chosen)))


def _side_by_side(work: Callable, items) -> list:
    """``work`` of every item, in order; the items' Spark jobs run side by side."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        return list(pool.map(work, items))


# Appending to named tables -------------------------------------------------------

#: How each fact is built, and the dimensions that it refers to.
BUILDS: dict[str, tuple[Callable[[Warehouse], DataFrame], tuple[str, ...]]] = {
    "fact_stops": (X.fact_stops, ("production_unit", "stop_reason")),
    "fact_scrap": (X.fact_scrap, ("employee", "production_unit", "scrap_reason")),
    "fact_production": (X.fact_production, X.PRODUCTION_DIMENSIONS),
}
#: Facts that append to a named table but are not loaded month by month.
OTHER_BUILDS = {"fact_consumption": (X.fact_consumption, X.CONSUMPTION_DIMENSIONS)}


def keep_dimensions(wh: Warehouse, target: str, names: tuple[str, ...]) -> None:
    """Store the named dimensions under ``target`` and let codes keep the keys that earlier runs stored there."""
    run_id = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    wh.prepare(*names)
    for table, name in DIMENSIONS:
        if name in names:
            members = wh.dim(name)
            if is_folder(wh.spark, f"{target}/{table}"):
                sk = next(c for c in members.columns if c.startswith("sk_"))
                members = keep_keys(members, read_current(wh.spark, target, table), "codigo", sk)
            write_snapshot(members, target, table, run_id)
            wh.use_dim(name, read_current(wh.spark, target, table))


def append_fact(wh: Warehouse, name: str, target: str, batch: str | None = None) -> DataFrame:
    """Append the fact rows of the run's messages to the table ``name`` under ``target`` and return the whole table.

    Rows that the table holds already are left out, so messages may be loaded again. ``batch`` names the load; one that is recorded
    already adds nothing.
    """
    build, _ = (BUILDS | OTHER_BUILDS)[name]
    rows = build(wh)
    table = fact_table(wh.spark, target, name, rows.schema)
    table.append_new(batch or uuid.uuid4().hex, rows)
    return table.read()



def _month(time: str) -> Column:
    """First day of a time's calendar month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")), "month")


def append_months(table: AppendedTable, rows: DataFrame, months: list[_dt.date]) -> dict[_dt.date, int]:
    """Append fact rows month by month and return what each month added; a month that is loaded already adds nothing.

    ``rows`` have the ``batch_month`` from which they can be loaded. Repeated rows belong to the first month that is still to be
    loaded, and those that the table holds to none, so one grouping of all rows settles what every month adds.
    """
    left = [month for month in months if not table.holds(str(month))]
    if not left:
        return dict.fromkeys(months, 0)
    to_load = F.col("batch_month").isin(left)
    held = table.read().withColumn("batch_month", F.lit(min(months) - _dt.timedelta(days=1)))
    first = (rows.where(to_load).unionByName(held).groupBy(*table.schema.names)
             .agg(F.min("batch_month").alias("batch_month")).where(to_load))
    new = materialize(first, table.spark, "months", "batch_month")
    return {month: table.append(str(month), new.where(F.col("batch_month") == F.lit(month))) for month in months}


def fact_table(spark: SparkSession, target: str, name: str, schema: StructType) -> AppendedTable:
    """A fact table that grows by batches, partitioned by its date key."""
    return AppendedTable(spark, target, name, schema, DATE_KEYS[name])


def append_all_months(wh: Warehouse, target: str) -> DataFrame:
    """Load the three facts month by month as messages arrived, and report what each batch added.

    ``table_name, batch_month, n_messages, n_added, n_total``: one row for each fact table and month with a message in any feed.
    """
    wh.prepare("employee", "scrap_reason", "stop_reason", *X.PRODUCTION_DIMENSIONS)
    events, counts = {}, []
    for name in FEEDS:
        messages = wh[name].withColumn("batch_month", _month("kafka_time"))
        counts.append(messages.select(F.lit(name).alias("feed"), "batch_month", "kafka_partition", "kafka_offset").distinct()
                      .groupBy("feed", "batch_month").count())
        events[name] = _events(messages, name, "batch_month")
    n_messages = {(r["feed"], r["batch_month"]): r["count"] for r in reduce(DataFrame.unionByName, counts).collect()}
    months = sorted({month for _, month in n_messages})
    # A reading may wait for a step of a later month, and a step for a reading.
    steps = events["step_feed"].groupBy(*X.STEP_FIELDS).agg(F.min("batch_month").alias("step_month"))
    both = F.greatest("batch_month", "step_month").alias("batch_month")
    rows = {"fact_stops": _stop_rows(wh, events["stop_feed"], "batch_month"),
            "fact_scrap": _scrap_rows(wh, events["scrap_feed"], "batch_month"),
            "fact_production": X.production_rows(wh, events["reading_feed"], steps, both)}

    def load(name: str) -> dict[_dt.date, int]:
        return append_months(fact_table(wh.spark, target, name, rows[name].drop("batch_month").schema), rows[name], months)

    added = dict(zip(FACTS, _side_by_side(load, FACTS)))
    report, totals = [], dict.fromkeys(FACTS, 0)
    for month in months:
        for name in FACTS:
            totals[name] += added[name][month]
            report.append((name, month, n_messages.get((FACTS[name][0], month), 0), added[name][month], totals[name]))
    return wh.spark.createDataFrame(report, "table_name string, batch_month date, n_messages bigint, n_added bigint, n_total bigint")


# Incremental refresh -----------------------------------------------------------

#: How facts refer to dimensions: foreign key, dimension, and the field of the feed that holds the code.
REFERENCES = {
    "fact_stops": [("fk_unidade_producao", "production_unit", "unidade_producao"),
                   ("fk_parada_producao", "stop_reason", "parada_codigo")],
    "fact_scrap": [("fk_colaborador_producao", "employee", "codigo_operador"),
                   ("fk_unidade_producao", "production_unit", "codigo_unidade_producao"),
                   ("fk_refugo", "scrap_reason", "codigo_refugo")],
    "fact_production": [("fk_unidade_producao", "production_unit", "codigo_unidade_producao"),
                        ("fk_produto_producao", "product", "produto_codigo"),
                        ("fk_atributos_producao", "attribute", "atributo_codigo"),
                        ("fk_microtempo_producao", "cycle_step", "microtempo_nome"),
                        ("fk_turno_producao", "shift", "turno_codigo"),
                        ("fk_colaborador_producao", "employee", "colaborador_codigo")],
}
#: Columns of a member that facts depend on besides its key.
_USED = {"stop_reason": ["oee_sn"]}


def _members(dim: DataFrame, name: str) -> DataFrame:
    """What facts see of a dimension: ``code`` that feeds send, ``sk``, ``member`` (its codigo) and columns in use.

    Cycle steps are found by name; the lowest codigo stands for all members of a name.
    """
    code = F.col("nome" if name == "cycle_step" else "codigo")
    sk = next(c for c in dim.columns if c.startswith("sk_"))
    used = [F.min_by(c, sk).alias(c) for c in _USED.get(name, [])]
    return dim.where(code.isNotNull()).groupBy(code.alias("code")).agg(
        F.min(sk).alias("sk"), F.min("codigo").cast("string").alias("member"), *used)


def _changed_codes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Codes whose member appeared, vanished or changed, with the key they had."""
    new = after.select(F.col("code").alias("new_code"), F.struct(*after.columns).alias("new"))
    old = before.select("code", "sk", F.struct(*before.columns).alias("old"))
    return (old.join(new, F.col("code") == F.col("new_code"), "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select(F.coalesce("code", "new_code").alias("code"), "sk"))


def _holds(rows: DataFrame, keys: list[tuple[str, DataFrame]]) -> DataFrame:
    """``rows`` with ``hit``: whether any of the columns has a value among its keys (one column, distinct)."""
    hit = F.lit(False)
    for i, (column, values) in enumerate(keys):
        rows = rows.join(values.select(F.col(values.columns[0]).alias(f"_hit{i}")), F.col(column) == F.col(f"_hit{i}"), "left")
        hit = hit | F.col(f"_hit{i}").isNotNull()
    return rows.withColumn("hit", hit).drop(*(f"_hit{i}" for i in range(len(keys))))


def _differences(removed: DataFrame, added: DataFrame) -> tuple[int, int]:
    """Rows only in ``added`` and only in ``removed``; equal rows are matched one to one."""
    both = added.withColumn("_n", F.lit(1)).unionByName(removed.withColumn("_n", F.lit(-1)))
    one = both.groupBy(*added.columns).agg(F.sum("_n").alias("_n"))
    found = one.agg(F.sum(F.greatest("_n", F.lit(0))), F.sum(F.greatest(-F.col("_n"), F.lit(0)))).first()
    return int(found[0] or 0), int(found[1] or 0)


class Refresh:
    """One incremental refresh of the warehouse under ``target``: what it held, and the messages that arrived since."""

    def __init__(self, spark: SparkSession, target: str, messages: Mapping[str, DataFrame], run_id: str):
        self.spark, self.target, self.run_id = spark, target, run_id
        self.wh, self.old = Warehouse(spark, messages), Warehouse(spark, {})
        self.first = not is_folder(spark, f"{target}/fact_production")
        self.report: list[tuple[str, int, int, int, int]] = []

    def _current(self, table: str, like: DataFrame) -> DataFrame:
        return like.limit(0) if self.first else read_current(self.spark, self.target, table, like.schema)

    def _write(self, rows: DataFrame, table: str, partition_by: str | None = None) -> tuple[int, DataFrame]:
        n = write_snapshot(rows, self.target, table, self.run_id, partition_by)
        return n, read_current(self.spark, self.target, table, rows.schema)

    def dimensions(self) -> None:
        """Fold new changes into the live rows of the source tables and build all dimensions from them; keys stay."""
        _side_by_side(self._live, ("plant_changes", "queue_changes"))
        self.wh.prepare(*(name for _, name in DIMENSIONS))
        self.report += _side_by_side(self._dimension, DIMENSIONS)
        used = sorted({dim for references in REFERENCES.values() for _, dim, _ in references})
        self.seen = {dim: (_members(self.old.dim(dim), dim), _members(self.wh.dim(dim), dim)) for dim in used}
        self.changed = dict(zip(used, _side_by_side(
            lambda dim: materialize(_changed_codes(*self.seen[dim]), self.spark, f"changed-{dim}"), used)))

    def _live(self, log: str) -> None:
        tables = set().union(*(s.get(log, set()) for s in DIMENSION_SOURCES.values()))
        new = live_images(self.wh[log].where(table_of_topic().isin(*tables)))
        best = F.max(F.struct(*VERSION_ORDER, "value")).alias("_b")
        live = (new.unionByName(self._current(f"live_{log}", new)).groupBy("table", "id").agg(best).select("table", "id", "_b.*"))
        self.wh.use_live(log, self._write(live, f"live_{log}")[1])

    def _dimension(self, named: tuple[str, str]) -> tuple[str, int, int, int, int]:
        table, name = named
        built = self.wh.dim(name)
        before = self._current(table, built)
        sk = next(c for c in built.columns if c.startswith("sk_"))
        n, after = self._write(built if self.first else keep_keys(built, before, "codigo", sk), table)
        self.old.use_dim(name, before)
        self.wh.use_dim(name, after)
        return table, before.count(), n, *_differences(before.drop(sk), after.drop(sk))

    def _all_events(self, feed: str, references: list[tuple[str, str, str]]) -> DataFrame:
        """All parsed events of a feed; ``chosen`` marks those of this run and earlier ones with a changed code."""
        rows = _events(self.wh[feed], feed)
        if feed == "step_feed":
            rows = rows.distinct()  # each would pair with all readings of its id
        rows = rows.withColumn("run", F.lit(self.run_id))
        parsed = AppendedTable(self.spark, self.target, f"parsed_{feed}", rows.schema)
        parsed.append(self.run_id, rows)
        events, is_new = parsed.read(), F.col("run") == self.run_id
        codes = [(field, self.changed[dim].select("code")) for _, dim, field in references if field in rows.columns]
        return (events.where(is_new).withColumn("hit", F.lit(True)).unionByName(_holds(events.where(~is_new), codes))
                .withColumnRenamed("hit", "chosen").drop("run"))

    def fact(self, name: str, rows_of: Callable[[Warehouse, list[DataFrame], Column], DataFrame], feeds: list[str],
             ) -> tuple[str, int, int, int, int]:
        """Replace a fact table by the rows that no change touches and those worked out again or new; return its line of the report."""
        events = _side_by_side(lambda feed: self._all_events(feed, REFERENCES[name]), feeds)
        rows = rows_of(self.wh, events, F.col("chosen"))
        before = self._current(name, rows)
        marked = _holds(before, [(fk, self.changed[dim].where("sk is not null").select("sk")) for fk, dim, _ in REFERENCES[name]])
        kept, removed = marked.where("not hit").drop("hit"), materialize(marked.where("hit").drop("hit"), self.spark, f"{name}-removed")
        n, after = self._write(kept.unionByName(rows).distinct(), name, FACTS[name][1])
        n_before, n_gone = before.count(), 0 if removed.isEmpty() else self._gone(name, removed, before, after)
        return name, n_before, n, n - n_before + n_gone, n_gone

    def _gone(self, name: str, removed: DataFrame, before: DataFrame, after: DataFrame) -> int:
        """How many rows of ``before`` have no equal in ``after``, by the codes that their keys stand for.

        Only rows that agree with a removed one in all other columns can differ, so no others are compared.
        """
        keys = {fk for fk, _, _ in REFERENCES[name]}
        others = F.xxhash64(*(c for c in removed.columns if c not in keys))
        alike = removed.select(others.alias("_others")).distinct()

        def named(rows: DataFrame, side: int) -> DataFrame:
            rows = rows.join(alike, others == F.col("_others"), "left_semi")
            for fk, dim, _ in REFERENCES[name]:
                member = self.seen[dim][side].select(F.col("sk").alias(fk), F.col("member").alias(f"{fk}_code"))
                rows = rows.join(member, fk, "left").drop(fk)
            return rows

        return _differences(named(before, 0), named(after, 1))[1]


def refresh_with(spark: SparkSession, target: str, messages: Mapping[str, DataFrame], run_id: str) -> DataFrame:
    """Bring the warehouse under ``target`` up to date with ``messages`` and report how each table changed.

    ``messages`` has the newly arrived messages of each log, and ``employee_dim``, the employee dimension as loaded before these
    logs. An empty target is filled from them. The result equals a warehouse built from all messages so far, except that
    codes keep their surrogate keys and new ones get larger keys. Dimensions come before facts, and each table is replaced
    as a whole. Runs are ordered by ``run_id``; one without new messages changes nothing.

    Returns ``table_name, n_before, n_after, n_added, n_removed``; a changed row counts as added and as removed. Rows are compared
    without surrogate keys, by the codes that they stand for.
    """
    run = Refresh(spark, target, messages, run_id)
    run.dimensions()
    run.report += _side_by_side(lambda fact: run.fact(*fact), [
        ("fact_stops", lambda wh, e, chosen: _stop_rows(wh, e[0].where(chosen)), ["stop_feed"]),
        ("fact_scrap", lambda wh, e, chosen: _scrap_rows(wh, e[0].where(chosen)), ["scrap_feed"])])
    # Last, as its table tells later runs that the first one ended.
    run.report.append(run.fact("fact_production", lambda wh, e, chosen: _production_rows(wh, *e, chosen), ["reading_feed", "step_feed"]))
    return spark.createDataFrame(run.report, "table_name string, n_before bigint, n_after bigint, n_added bigint, n_removed bigint")


CUTOFF = _dt.datetime(2024, 1, 15, tzinfo=_dt.timezone.utc)


def refresh_since(wh: Warehouse, target: str, cutoff: _dt.datetime = CUTOFF) -> DataFrame:
    """Load a new warehouse with the messages before ``cutoff``, then refresh it with all others and report the changes."""
    micros = F.timestamp_micros(F.lit(int(cutoff.timestamp() * 1_000_000)))
    logs = ("plant_changes", "queue_changes", *FEEDS)
    early = {name: wh[name].where(F.col("kafka_time") < micros) for name in logs}
    late = {name: wh[name].where(F.col("kafka_time") >= micros) for name in logs}
    dim = {"employee_dim": wh["employee_dim"]}
    refresh_with(wh.spark, target, early | dim, "1")
    return refresh_with(wh.spark, target, late | dim, "2")
