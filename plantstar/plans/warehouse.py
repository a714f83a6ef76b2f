"""Refresh of the whole warehouse in dependency order."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from plantstar.operators.keys import build_calendar
from plantstar.plans import facts as X
from plantstar.plans.context import Warehouse
from plantstar.sinks.files import export_csv, read_current, write_snapshot

#: Dimension jobs in load order: (table name, dimension).
DIMENSIONS = [
    ("load_dim_employee", "employee"), ("load_dim_shift", "shift"), ("load_dim_production_unit", "production_unit"),
    ("load_dim_scrap_reason", "scrap_reason"), ("load_dim_stop_reason", "stop_reason"),
    ("load_dim_cycle_step", "cycle_step"), ("load_dim_attribute", "attribute"),
    ("load_dim_raw_material", "raw_material"), ("load_dim_product", "product"),
]
#: Fact jobs in load order: (table name, build, date key the table is partitioned by).
FACTS = [("fact_stops", X.fact_stops, "fk_data_parada_inicio"), ("fact_scrap", X.fact_scrap, None),
         ("fact_production", X.fact_production, "fk_data_inicio")]


def refresh_warehouse(spark: SparkSession, folder: str, target: str, run_id: str | None = None) -> DataFrame:
    """Build the calendar, the nine dimensions, then the three facts, each from the tables written before it.

    Every table is written as a new snapshot; the first failure stops the run
    and leaves earlier tables written and later ones untouched. Returns one row
    per written table with its row count.
    """
    run_id = run_id or _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    wh = Warehouse(spark, folder)
    counts: list[tuple[str, int]] = [("build_calendar", write_snapshot(build_calendar(spark), target,
                                                                      "build_calendar", run_id))]
    for table, dim in DIMENSIONS:
        counts.append((table, write_snapshot(wh.dim(dim), target, table, run_id)))
        wh.use_dim(dim, read_current(spark, target, table))
        if dim == "product":
            export_csv(wh.dim(dim), f"{target}/exports/dim_product_csv")
    for table, build, date_key in FACTS:
        counts.append((table, write_snapshot(build(wh), target, table, run_id, partition_by=date_key)))
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")
