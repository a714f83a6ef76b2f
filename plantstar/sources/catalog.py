"""Row schemas and topics derived from the source database's column catalog.

The catalog (one row per column: schema, table, type, ordinal …) is the
registry of staging schemas: one reader parses every change-log topic with
the schema its table has in the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantstar.functions.text import entity_name
from plantstar.sources.schemas import TOPIC_PREFIX

#: SQL Server type → Spark type, as the staging readers map them.
TYPE_MAP = (
    (("varchar", "char", "text", "nvarchar", "nchar", "ntext"), "STRING"),
    (("int", "smallint", "tinyint"), "INT"),
    (("bigint",), "BIGINT"),
    (("float", "real"), "FLOAT"),
    (("decimal", "numeric"), "DECIMAL(10,0)"),
    (("bit",), "BOOLEAN"),
    (("datetime", "smalldatetime"), "TIMESTAMP"),
)
#: Anything else (date, time, datetime2, binary …) is read as text.
TYPE_DEFAULT = "STRING"


def spark_type(data_type: Column, lossless: bool = False, precision: Column | None = None,
               scale: Column | None = None) -> Column:
    """Spark DDL type of a catalog type. ``lossless`` keeps float as DOUBLE and the declared decimal scale."""
    out = None
    for names, t in TYPE_MAP:
        if lossless and t == "FLOAT":
            t = "DOUBLE"
        value = F.lit(t)
        if lossless and t.startswith("DECIMAL") and precision is not None and scale is not None:
            value = F.when(precision.isNotNull(), F.format_string("DECIMAL(%d,%d)", precision,
                                                                  F.coalesce(scale, F.lit(0)))).otherwise(F.lit(t))
        cond = data_type.isin(list(names))
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out.otherwise(F.lit(TYPE_DEFAULT))


def base_tables(catalog: DataFrame) -> DataFrame:
    return catalog.where((F.col("table_schema") == "dbo") & (F.col("table_type") == "BASE TABLE"))


def catalog_schema_map(catalog: DataFrame, lossless: bool = False) -> DataFrame:
    """One row per base table of ``dbo``: topic, DDL (columns in ordinal order) and column count."""
    tables = base_tables(catalog).select("table_name").distinct()
    cols = catalog.select(
        "table_name", "ordinal_position",
        F.concat_ws(" ", "column_name", spark_type(F.col("data_type"), lossless, F.col("numeric_precision"),
                                                   F.col("numeric_scale"))).alias("_c"))
    ddl = cols.groupBy("table_name").agg(
        F.array_sort(F.collect_list(F.struct("ordinal_position", "_c"))).alias("_cols"))
    return tables.join(ddl, "table_name", "inner").select(
        "table_name", F.concat(F.lit(TOPIC_PREFIX), F.col("table_name")).alias("topic"),
        F.array_join(F.transform("_cols", lambda c: c["_c"]), ", ").alias("ddl"),
        F.size("_cols").cast("int").alias("n_columns"))


def catalog_table_list(catalog: DataFrame) -> DataFrame:
    """Base tables of ``dbo`` with the entity name of each staging reader."""
    return base_tables(catalog).select("table_name").distinct().select(
        "table_name", entity_name(F.col("table_name")).alias("entity_name"))


def catalog_registry(catalog: DataFrame, lossless: bool = False) -> dict[str, str]:
    """Table → DDL from the catalog. The catalog is schema metadata of a fixed size, not data."""
    return {r["table_name"]: r["ddl"] for r in catalog_schema_map(catalog, lossless).select("table_name", "ddl")
            .collect()}
