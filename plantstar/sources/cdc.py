"""Change-data-capture logs: envelopes, after-images and version order.

Each message value is an envelope ``{before, after, op, ts_ms, transaction,
source{..., commit_lsn, event_serial_no}}``. Versions of a row are ordered by
``(source.commit_lsn, source.event_serial_no, kafka_offset)``; a redelivered
envelope has the same commit position and counts as the same version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantstar.sources.messages import unique_positions, value_text, with_json_object
from plantstar.sources.schemas import CDC_ROW_DDL, envelope_schema

#: Columns ordering the versions of a row.
VERSION_ORDER = ("commit_lsn", "event_serial_no", "kafka_offset")


def table_messages(log: DataFrame, table: str) -> DataFrame:
    """Messages of one source table, whatever the topic prefix (``…​.dbo.<table>``)."""
    return log.where(F.col("topic").endswith(".dbo." + table))


def row_schema(table: str, registry: dict[str, str] | None = None) -> T.StructType:
    ddl = (registry or CDC_ROW_DDL)[table]
    return T.StructType.fromDDL(ddl) if isinstance(ddl, str) else ddl


def envelopes(log: DataFrame, row: T.StructType | str | None, keep_invalid: bool = False) -> DataFrame:
    """Parse envelopes with ``before``/``after`` typed by ``row``.

    Positions count once. Tombstones and non-JSON values are dropped unless
    ``keep_invalid``; then they stay with ``is_object`` false and NULL fields.
    Output: message columns, ``op``, ``ts_ms``, ``before``, ``after``, the source
    block's ordering fields, ``source_table`` and ``id`` (of after, else before).
    """
    env = with_json_object(
        unique_positions(log).select("topic", "kafka_partition", "kafka_offset", "kafka_time", "msg_value"),
        value_text(), envelope_schema(row), out="_e").drop("msg_value")
    if not keep_invalid:
        env = env.where("is_object")
    ok = F.col("is_object")
    cols = [
        F.when(ok, F.col("_e.op")).alias("op"),
        F.when(ok, F.col("_e.ts_ms")).alias("ts_ms"),
        F.when(ok, F.col("_e.before")).alias("before"),
        F.when(ok, F.col("_e.after")).alias("after"),
        F.when(ok, F.col("_e.source.snapshot")).alias("snapshot"),
        F.when(ok, F.col("_e.source.change_lsn")).alias("change_lsn"),
        F.when(ok, F.col("_e.source.commit_lsn")).alias("commit_lsn"),
        F.when(ok, F.col("_e.source.event_serial_no")).alias("event_serial_no"),
        F.when(ok, F.col("_e.source.ts_ms")).alias("source_ts_ms"),
        F.when(ok, F.col("_e.source.table")).alias("source_table"),
    ]
    out = env.select("topic", "kafka_partition", "kafka_offset", "kafka_time", "is_object", *cols)
    if row is not None:
        out = out.withColumn("id", F.coalesce(F.col("after.id"), F.col("before.id")))
    return out


def table_envelopes(log: DataFrame, table: str, registry: dict[str, str] | None = None) -> DataFrame:
    return envelopes(table_messages(log, table), row_schema(table, registry))


def version_struct(*extra: str | Column) -> Column:
    return F.struct(*VERSION_ORDER, *extra)


def current_state(env: DataFrame, keys: tuple[str, ...] = ("source_table", "id")) -> DataFrame:
    """Latest version per key; keys whose latest version is a delete give no row."""
    best = F.max(version_struct("op", "ts_ms")).alias("_v")
    return (env.groupBy(*keys).agg(best)
            .where(~F.col("_v.op").eqNullSafe("d"))
            .select(*keys, "_v.op", "_v.commit_lsn", "_v.ts_ms"))


def table_of_topic(topic: Column | str = "topic") -> Column:
    """Source table of a change-log topic (``<prefix>.<db>.dbo.<table>``)."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.when(t.contains(".dbo."), F.substring_index(t, ".", -1))


def live_images(log: DataFrame) -> DataFrame:
    """Last live envelope of every row of every table in a change log, in one pass.

    Envelopes are parsed with only the row id; the winning envelope's raw text
    is kept so each table parses just its live rows with its own schema
    (:func:`typed_live`). Output: ``table, id, commit_lsn, event_serial_no,
    kafka_offset, value``.
    """
    base = (unique_positions(log).where(F.col("msg_value").isNotNull())
            .select(table_of_topic().alias("table"), "kafka_offset", value_text().alias("value")))
    env = (with_json_object(base, F.col("value"), envelope_schema("id bigint"), out="_e", flag="_ok")
           .where(F.col("_ok") & F.col("_e.after").isNotNull() & F.col("table").isNotNull()))
    version = F.struct(F.col("_e.source.commit_lsn").alias("commit_lsn"),
                       F.col("_e.source.event_serial_no").alias("event_serial_no"), "kafka_offset")
    best = F.max(F.struct(version.alias("_v"), "value")).alias("_b")
    return (env.groupBy("table", F.col("_e.after.id").alias("id")).agg(best)
            .select("table", "id", "_b._v.commit_lsn", "_b._v.event_serial_no", "_b._v.kafka_offset", "_b.value"))


def typed_live(live: DataFrame, table: str, registry: dict[str, str] | None = None) -> DataFrame:
    """Live rows of one table from :func:`live_images`, with ``after`` typed by the table's schema."""
    parsed = F.from_json("value", envelope_schema(row_schema(table, registry)))
    return (live.where(F.col("table") == table)
            .select("id", *VERSION_ORDER, parsed["after"].alias("after")))
