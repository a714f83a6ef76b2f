"""The employee dimension's merge steps, each usable on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantstar.operators.keys import assign_surrogate_keys
from plantstar.operators.merge import changed_rows, classify_upserts, key_scan, keyed_update, pending_inserts
from plantstar.plans.context import Warehouse
from plantstar.plans.dimensions import EMPLOYEE_COLUMNS, employee_source
from plantstar.session import materialize

COMPARED = ["codigo", "nome", "natural_key", "status"]


def _source_target(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    return employee_source(wh["plant_changes"]), wh["employee_dim"].select(*EMPLOYEE_COLUMNS)


def employee_changed_rows(wh: Warehouse) -> DataFrame:
    s, t = _source_target(wh)
    return changed_rows(s, t, COMPARED)


def employee_upsert_classify(wh: Warehouse) -> DataFrame:
    s, t = _source_target(wh)
    return classify_upserts(changed_rows(s, t, COMPARED), t, "codigo")


def employee_keyed_update(wh: Warehouse) -> DataFrame:
    s, t = _source_target(wh)
    return keyed_update(t, s, ["nome", "status"], "codigo")


def employee_pending_inserts(wh: Warehouse) -> DataFrame:
    """Writes the updated target snapshot, then returns the source rows still to insert."""
    s, t = _source_target(wh)
    materialize(keyed_update(t, s, ["nome", "status"], "codigo"), wh.spark, "employee-updated")
    return pending_inserts(s, t, "codigo").select(*COMPARED)


def employee_target_key_scan(wh: Warehouse) -> DataFrame:
    s, t = _source_target(wh)
    return key_scan(t, s, "codigo")


def employee_new_keys(wh: Warehouse) -> DataFrame:
    s, t = _source_target(wh)
    return assign_surrogate_keys(t, s, "codigo", "sk_colaborador")


def dimension_key_audit(wh: Warehouse) -> DataFrame:
    """Codes the employee dimension holds under two or more surrogate keys."""
    t = wh["employee_dim"].where(F.col("codigo").isNotNull())
    g = t.groupBy("codigo").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("sk_colaborador").alias("min_sk"),
        F.max("sk_colaborador").alias("max_sk"),
        F.count_distinct(F.struct("nome", "natural_key", "status")).alias("_variants"))
    return g.where(F.col("n_rows") >= 2).select("codigo", "n_rows", "min_sk", "max_sk",
                                                (F.col("_variants") == 1).alias("same_values"))
