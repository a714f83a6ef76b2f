"""Runnable jobs: each takes a session and the folder holding the input tables.

These are the entry points a scheduler (or ``python -m plantstar``) calls;
each returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstar.plans import cdc_jobs, documents, facts, feeds, loading, merge_jobs, models, reports, warehouse
from plantstar.plans import dimensions as dims
from plantstar.plans.context import Warehouse
from plantstar.session import run_dir
from plantstar.sinks.files import export_csv, export_json_lines, read_current, write_snapshot
from plantstar.sources import catalog
# Streaming jobs drain their log and return the final result; a ``base`` folder lets the next run read on.
from plantstar.streaming.jobs import (consumption_stream, fact_scrap_stream, fact_stops_stream, machine_status_stream, raw_message_tail,
                                      replay_from_offsets, stream_dedup_resent, stream_dim_stop_reason,
                                      stream_lost_minutes_hourly, stream_reading_latest)

__all__ = ["consumption_stream", "fact_scrap_stream", "fact_stops_stream", "machine_status_stream", "raw_message_tail", "replay_from_offsets",
           "stream_dedup_resent", "stream_dim_stop_reason", "stream_lost_minutes_hourly", "stream_reading_latest"]


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, folder)


def _stored(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Write ``rows`` as a snapshot of ``table`` in a new folder for this run, and return them as written."""
    target = run_dir(spark, "tables")
    write_snapshot(rows, target, table, "1")
    written = read_current(spark, target, table)
    return written.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in rows.schema.fields))


# Dimensions
def load_dim_employee(spark, folder):
    wh = _wh(spark, folder)
    return _stored(spark, dims.load_dim_employee(wh["plant_changes"], wh["employee_dim"]), "load_dim_employee")


def load_dim_shift(spark, folder):
    return _stored(spark, dims.load_dim_shift(_wh(spark, folder)["plant_changes"]), "load_dim_shift")


def load_dim_production_unit(spark, folder):
    return _stored(spark, dims.load_dim_production_unit(_wh(spark, folder)["plant_changes"]), "load_dim_production_unit")


def load_dim_scrap_reason(spark, folder):
    return _stored(spark, dims.load_dim_scrap_reason(_wh(spark, folder)["plant_changes"]), "load_dim_scrap_reason")


def load_dim_stop_reason(spark, folder):
    return _stored(spark, dims.load_dim_stop_reason(_wh(spark, folder)["plant_changes"]), "load_dim_stop_reason")


def load_dim_cycle_step(spark, folder):
    return _stored(spark, dims.load_dim_cycle_step(_wh(spark, folder)["plant_changes"]), "load_dim_cycle_step")


def load_dim_attribute(spark, folder):
    return _stored(spark, dims.load_dim_attribute(_wh(spark, folder)["plant_changes"]), "load_dim_attribute")


def load_dim_raw_material(spark, folder):
    return _stored(spark, dims.load_dim_raw_material(_wh(spark, folder)["queue_changes"]), "load_dim_raw_material")


def load_dim_product(spark, folder, csv=None):
    """Also overwrites the folder ``csv`` (by default one of this run) with the dimension as CSV."""
    wh = _wh(spark, folder)
    written = _stored(spark, dims.load_dim_product(wh["queue_changes"], wh["plant_changes"]), "load_dim_product")
    export_csv(written, csv or f"{run_dir(spark, 'exports')}/dim_product_csv")
    return written


# Facts and rejects
def _appended(spark: SparkSession, folder: str, name: str, target: str | None) -> DataFrame:
    """Append to the fact table ``name`` under ``target``, with the surrogate keys kept there; by default to a new table of this run."""
    wh = _wh(spark, folder)
    if target:
        loading.keep_dimensions(wh, target, (loading.BUILDS | loading.OTHER_BUILDS)[name][1])
    return loading.append_fact(wh, name, target or run_dir(spark, "tables"))


def fact_stops(spark, folder, target=None):
    return _appended(spark, folder, "fact_stops", target)


def stop_rejects(spark, folder):
    return _stored(spark, facts.stop_rejects(_wh(spark, folder)), "stop_rejects")


def fact_scrap(spark, folder, target=None):
    return _appended(spark, folder, "fact_scrap", target)


def scrap_rejects(spark, folder):
    return _stored(spark, facts.scrap_rejects(_wh(spark, folder)), "scrap_rejects")


def order_payload_rejects(spark, folder):
    return _stored(spark, documents.order_payload_rejects(_wh(spark, folder)["queue_changes"]), "order_payload_rejects")


def fact_production(spark, folder, target=None):
    return _appended(spark, folder, "fact_production", target)


def fact_consumption(spark, folder, target=None):
    return _appended(spark, folder, "fact_consumption", target)


def consumption_rejects(spark, folder):
    return _stored(spark, facts.consumption_rejects(_wh(spark, folder)), "consumption_rejects")


def production_rejects(spark, folder):
    return _stored(spark, facts.production_rejects(_wh(spark, folder)), "production_rejects")


def fact_append_batches(spark, folder, target=None):
    return loading.append_all_months(_wh(spark, folder), target or run_dir(spark, "warehouse"))


def warehouse_incremental_refresh(spark, folder, target=None):
    return loading.refresh_since(_wh(spark, folder), target or run_dir(spark, "warehouse"))


# Reports
def lost_minutes_by_unit_day(spark, folder):
    return reports.lost_minutes_by_unit_day(_wh(spark, folder))


def stop_pareto_by_reason(spark, folder):
    return reports.stop_pareto_by_reason(_wh(spark, folder))


def lost_minutes_by_shift(spark, folder):
    return reports.lost_minutes_by_shift(_wh(spark, folder))


def oee_by_unit_day(spark, folder):
    return reports.oee_by_unit_day(_wh(spark, folder))


def order_scrap_overrun(spark, folder):
    return reports.order_scrap_overrun(_wh(spark, folder))


def scrap_drivers_by_attribute(spark, folder):
    return reports.scrap_drivers_by_attribute(_wh(spark, folder))


def material_recall_trace(spark, folder):
    return documents.material_recall_trace(_wh(spark, folder))


def stop_episodes(spark, folder):
    return reports.stop_episodes(_wh(spark, folder))


def scrap_by_reason_day(spark, folder):
    return reports.scrap_by_reason_day(_wh(spark, folder))


def operator_scrap_top10(spark, folder):
    return reports.operator_scrap_top10(_wh(spark, folder))


def order_scrap_ratio(spark, folder):
    return reports.order_scrap_ratio(_wh(spark, folder))


def production_report(spark, folder):
    return reports.production_report(_wh(spark, folder))


def report_prompt_batches(spark, folder, texts=None):
    """Also writes the folder ``texts`` (by default one of this run) with one JSON object for each batch."""
    written = _stored(spark, reports.report_prompt_batches(_wh(spark, folder)), "report_prompt_batches")
    export_json_lines(written, texts or f"{run_dir(spark, 'exports')}/report_prompts")
    return written


def unit_hierarchy_paths(spark, folder):
    return reports.unit_hierarchy_paths(_wh(spark, folder))


def lost_minutes_rollup_hierarchy(spark, folder):
    return reports.lost_minutes_rollup_hierarchy(_wh(spark, folder))


def plant_daily_summary(spark, folder):
    return reports.plant_daily_summary(_wh(spark, folder))


# Feed analytics
def topic_batch_scan(spark, folder):
    return feeds.topic_batch_scan(_wh(spark, folder))


def step_feed_scan(spark, folder):
    return feeds.step_feed_scan(_wh(spark, folder))


def open_stops(spark, folder):
    return feeds.open_stops(_wh(spark, folder))


def cycle_time_stats(spark, folder):
    return feeds.cycle_time_stats(_wh(spark, folder))


def approx_cycle_time_quantiles(spark, folder):
    return feeds.approx_cycle_time_quantiles(_wh(spark, folder))


def reading_stats_by_attribute(spark, folder):
    return feeds.reading_stats_by_attribute(_wh(spark, folder))


def approx_distinct_orders_by_unit_day(spark, folder):
    return feeds.approx_distinct_orders_by_unit_day(_wh(spark, folder))


def approx_reading_quantiles(spark, folder):
    return feeds.approx_reading_quantiles(_wh(spark, folder))


def reading_trend_fit(spark, folder):
    return feeds.reading_trend_fit(_wh(spark, folder))


def reading_zscore_outliers(spark, folder):
    return feeds.reading_zscore_outliers(_wh(spark, folder))


def consumption_by_order_product(spark, folder):
    return feeds.consumption_by_order_product(_wh(spark, folder))


def order_activity_summary(spark, folder):
    return feeds.order_activity_summary(_wh(spark, folder))


def orphan_readings(spark, folder):
    return feeds.orphan_readings(_wh(spark, folder))


def late_arrivals(spark, folder):
    return feeds.late_arrivals(_wh(spark, folder))


def resent_messages(spark, folder):
    return feeds.resent_messages(_wh(spark, folder))


# Change logs and catalog
def cdc_after_image(spark, folder):
    return cdc_jobs.cdc_after_image(_wh(spark, folder))


def cdc_untyped(spark, folder):
    return cdc_jobs.cdc_untyped(_wh(spark, folder))


def cdc_current_state(spark, folder):
    return cdc_jobs.cdc_current_state(_wh(spark, folder))


def cdc_change_activity(spark, folder):
    return cdc_jobs.cdc_change_activity(_wh(spark, folder))


def employee_history_intervals(spark, folder):
    return cdc_jobs.employee_history_intervals(_wh(spark, folder))


def employee_as_of(spark, folder):
    return cdc_jobs.employee_as_of(_wh(spark, folder))


def schema_drift_report(spark, folder):
    return cdc_jobs.schema_drift_report(_wh(spark, folder))


def recipe_setpoint_unpivot(spark, folder):
    return cdc_jobs.recipe_setpoint_unpivot(_wh(spark, folder))


def stage_cdc_topics(spark, folder):
    return cdc_jobs.stage_cdc_topics(_wh(spark, folder))


def catalog_schema_map(spark, folder):
    return catalog.catalog_schema_map(_wh(spark, folder)["column_catalog"])


def catalog_table_list(spark, folder):
    return catalog.catalog_table_list(_wh(spark, folder)["column_catalog"])


# Order documents
def flatten_order_payload(spark, folder):
    return documents.flatten_order_payload(_wh(spark, folder)["queue_changes"])


def order_components(spark, folder):
    return documents.order_components(_wh(spark, folder)["queue_changes"])


def product_description_conflicts(spark, folder):
    wh = _wh(spark, folder)
    return documents.product_description_conflicts(wh["queue_changes"], wh["plant_changes"])


def unknown_codes_report(spark, folder):
    return documents.unknown_codes_report(_wh(spark, folder))


# Employee merge steps
def changed_rows(spark, folder):
    return merge_jobs.employee_changed_rows(_wh(spark, folder))


def upsert_classify(spark, folder):
    return merge_jobs.employee_upsert_classify(_wh(spark, folder))


def keyed_update(spark, folder):
    return merge_jobs.employee_keyed_update(_wh(spark, folder))


def upsert_pending_inserts(spark, folder):
    return merge_jobs.employee_pending_inserts(_wh(spark, folder))


def target_key_scan(spark, folder):
    return merge_jobs.employee_target_key_scan(_wh(spark, folder))


def assign_surrogate_keys(spark, folder):
    return merge_jobs.employee_new_keys(_wh(spark, folder))


def dimension_key_audit(spark, folder):
    return merge_jobs.dimension_key_audit(_wh(spark, folder))


# Models and the full refresh
def stop_duration_model(spark, folder):
    return models.stop_duration_model(_wh(spark, folder))


def scrap_forecast_by_order(spark, folder):
    return models.scrap_forecast_by_order(_wh(spark, folder))


def warehouse_refresh(spark, folder):
    return warehouse.refresh_warehouse(spark, folder, run_dir(spark, "warehouse"))


def order_lead_times(spark, folder):
    return documents.order_lead_times(_wh(spark, folder))
