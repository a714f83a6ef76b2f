"""Production-order documents carried base64-encoded in the integration queue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantstar.sources.schemas import ORDER_DOCUMENT_DDL


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_base64_text(c) -> Column:
    """White space removed, base64-decoded, read as UTF-8; any failure (or NULL) gives NULL."""
    cleaned = F.regexp_replace(_col(c), r"\s+", "")
    raw = F.try_to_binary(cleaned, F.lit("base64"))
    return F.try_validate_utf8(raw.cast("string"))


def _orders(text: Column, whole: Column) -> Column:
    """The orders of an array text, given ``whole``, the text parsed in one go."""
    order = ORDER_DOCUMENT_DDL.removeprefix("array<").removesuffix(">")
    each = F.transform(F.from_json(text, "array<string>"), lambda e: F.from_json(e, order))
    return F.when(text.rlike(r"^\s*\[") & text.rlike(r"\]\s*$"),
                  F.when(whole.isNull() | F.exists(whole, lambda o: o.isNull()), each).otherwise(whole))


def parse_order_array(text) -> Column:
    """A JSON array of orders; text that is no JSON array gives NULL.

    An element that is no readable order gives an order without values, and the others stay: where the
    array can't be parsed as a whole, each element is parsed by itself.
    """
    return _orders(_col(text), F.from_json(_col(text), ORDER_DOCUMENT_DDL))


def _once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add ``value`` as the output of a one-element generator, so that it is worked out once a row, however often it is used."""
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def decoded_orders(queue_rows: DataFrame, data_col: str = "data") -> DataFrame:
    """Adds ``orders`` (array of order structs, NULL when the payload cannot be read).

    Documents are long, so each is decoded once and parsed once.
    """
    texts = _once(queue_rows, decode_base64_text(data_col), "_text")
    parsed = _once(texts, F.from_json("_text", ORDER_DOCUMENT_DDL), "_whole")
    return _once(parsed, _orders(F.col("_text"), F.col("_whole")), "orders").drop("_text", "_whole")


def explode_orders(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per order with its 1-based position ``order_pos``."""
    return df.select(*keep, F.posexplode("orders").alias("_pos", "order")) \
             .withColumn("order_pos", (F.col("_pos") + 1).cast("int")).drop("_pos")


def explode_components(orders: DataFrame, keep: list[str]) -> DataFrame:
    """order → sequence → operation → component, one row per component with 1-based positions."""
    seq = orders.select(*keep, "order", F.posexplode("order.seq").alias("_sp", "_seq"))
    ops = seq.select(*keep, "order", "_sp", F.posexplode("_seq.operacoes").alias("_op", "_oper"))
    comps = ops.select(*keep, "order", "_sp", "_op", "_oper", F.posexplode("_oper.componentes").alias("_cp", "_comp"))
    return comps.select(
        *keep,
        "order",
        (F.col("_sp") + 1).cast("int").alias("seq_pos"),
        (F.col("_op") + 1).cast("int").alias("op_pos"),
        (F.col("_cp") + 1).cast("int").alias("comp_pos"),
        F.col("_oper.oper").alias("oper"),
        F.col("_comp.componente").alias("componente"),
        F.col("_comp.denominacao").alias("denominacao"),
        F.col("_comp.qtdeNecessaria").alias("qtdeNecessaria"),
        F.col("_comp.um").alias("um"),
    )


def component_count(order: Column) -> Column:
    """Number of components over all sequences and operations (0 if none)."""
    per_seq = F.transform(F.coalesce(order["seq"], F.array()),
                          lambda s: F.aggregate(F.coalesce(s["operacoes"], F.array()), F.lit(0),
                                                lambda acc, o: acc + F.coalesce(F.array_size(o["componentes"]), F.lit(0))))
    return F.aggregate(per_seq, F.lit(0), lambda acc, n: acc + n).cast("int")
