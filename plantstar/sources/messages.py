"""Message logs: one table per log with Kafka's columns.

A log is a Parquet dump of topics (``topic, kafka_partition, kafka_offset,
kafka_time, msg_key, msg_value``) or, in production, the Kafka source itself
(see :func:`plantstar.streaming.sources.kafka_log_stream`). ``(topic, kafka_partition, kafka_offset)``
identifies a message; dumps may hold exact copies of a message and producers
may resend a payload under a new offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantstar.functions.timefmt import plant_timestamp
from plantstar.sources.schemas import FEED_DDL, FEED_TIME_FIELDS

POSITION = ["topic", "kafka_partition", "kafka_offset"]
_CORRUPT = "_corrupt_record"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


#: Message columns the jobs read (the key is not used).
MESSAGE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "kafka_time", "msg_value"]


def unique_positions(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each (topic, partition, offset) once.

    Copies of a position are identical rows, so a distinct over the needed
    columns is enough: it hash-aggregates map-side, with no sort.
    """
    cols = columns or MESSAGE_COLUMNS
    cols = list(dict.fromkeys(POSITION + [c for c in cols if c in log.columns]))
    return log.select(*cols).distinct()


def unique_payloads(log: DataFrame, with_position: bool = False) -> DataFrame:
    """Each distinct non-null payload of a topic once.

    With ``with_position`` the payload keeps its lowest (partition, offset)
    and that message's broker time. Either way it is one partial aggregation,
    so a payload resent many times costs no more than one copy.
    """
    msgs = log.where(F.col("msg_value").isNotNull())
    if not with_position:
        return msgs.select("topic", "msg_value").distinct()
    first = F.min(F.struct("kafka_partition", "kafka_offset", "kafka_time")).alias("_first")
    return (msgs.groupBy("topic", "msg_value").agg(first)
            .select("topic", "_first.kafka_partition", "_first.kafka_offset", "_first.kafka_time", "msg_value"))


def value_text(c: str | Column = "msg_value") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def with_json_object(df: DataFrame, text: Column, schema: T.StructType, out: str = "_m",
                     flag: str = "is_object") -> DataFrame:
    """Add ``out`` (``text`` parsed by ``schema``) and ``flag`` (whether it is a JSON object).

    Unknown fields are ignored, missing ones are NULL, and a field whose value
    does not fit its type is NULL while the other fields keep their values.
    The flag tells a JSON object from a NULL, truncated or non-object value;
    the extra check only runs on the rare values the parser flagged.

    The parse sits in a one-element generator, so it runs once per message:
    the optimizer can neither copy it into each field access nor push a
    filter on the flag below it.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(_CORRUPT, T.StringType())])
    parsed = F.from_json(text, with_corrupt, {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE"})
    gen = df.select("*", F.inline(F.array(F.struct(text.alias("_text"), parsed.alias(out)))))
    t = F.col("_text")
    is_object = (F.when(t.isNull(), F.lit(False))
                 .when(F.col(out)[_CORRUPT].isNull(), t.rlike(r"^\s*\{"))
                 .otherwise(F.json_object_keys(t).isNotNull()))
    return gen.withColumn(flag, is_object).drop("_text")


def parse_feed(log: DataFrame, kind: str, keep: tuple[str, ...] = ("topic", "kafka_partition", "kafka_offset",
                                                                     "kafka_time")) -> DataFrame:
    """Typed rows of a shop-floor feed: message columns, ``is_object`` and the payload fields.

    Time fields are parsed to plant-clock ``timestamp_ntz``; a value that is not
    a JSON object gives a row whose payload fields are all NULL.
    """
    schema = T.StructType.fromDDL(FEED_DDL[kind])
    times = set(FEED_TIME_FIELDS[kind])
    fields = []
    for f in schema.fields:
        v = F.col("_m")[f.name]
        v = F.when(F.col("is_object"), v)
        fields.append((plant_timestamp(v) if f.name in times else v).alias(f.name))
    parsed = with_json_object(log.select(*keep, "msg_value"), value_text(), schema)
    return parsed.select(*keep, "is_object", *fields)


def feed_rows(log: DataFrame, kind: str, payloads_once: bool = False, with_position: bool = False) -> DataFrame:
    """Deduplicated, parsed feed: positions once (or payloads once), non-JSON values dropped.

    Counting payloads once drops the message columns unless ``with_position``
    asks for each payload's first position.
    """
    if payloads_once and not with_position:
        return parse_feed(unique_payloads(log), kind, keep=("topic",)).where("is_object").drop("is_object")
    msgs = unique_payloads(log, True) if payloads_once else \
        unique_positions(log, ["kafka_time", "msg_value"]).where(F.col("msg_value").isNotNull())
    return parse_feed(msgs, kind).where("is_object").drop("is_object")
