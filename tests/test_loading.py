"""Loads that append to named tables or refresh a warehouse: repeated and failed runs, stable keys, equality with a full build."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import envelope, log, write_tables
from plantstar.plans import facts, jobs, loading
from plantstar.plans.context import Warehouse
from plantstar.session import run_dir
from plantstar.sinks.appends import AppendedTable

DB = "mes.plantdb.dbo."


def unit(spark, codes, start=0):
    rows = [envelope("dw_production_unit", "c", None, {"id": start + i, "code": c, "name": c}, start + i) for i, c in enumerate(codes)]
    return log(spark, DB + "dw_production_unit", rows, start=start)


def reasons(spark, flag="NAO", lsn=1):
    rows = [envelope("dw_stop_record", "c", None, {"id": 1, "code": "1100", "category_id": 1, "descontar_producao": flag}, lsn)]
    category = [envelope("dw_category", "c", None, {"id": 1, "description": "c"}, 1)]
    return log(spark, DB + "dw_stop_record", rows, start=lsn).union(log(spark, "mes_.plantdb.dbo.dw_category", category))


def stops(spark, units, start=0):
    return log(spark, "mes.shopfloor.paradas", [
        {"ordem_producao": "1", "unidade_producao": u, "parada_codigo": "1100", "data_inicio": "2024-01-05 10:00:00",
         "data_fim": "2024-01-05 10:30:00"} for u in units], start=start)


def test_batches_count_once_and_failed_ones_not_at_all(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "day long, v string")
    table = AppendedTable(spark, run_dir(spark, "t"), "fact", rows.schema, "day")
    assert table.read().count() == 0
    assert table.append("one", rows) == 2 and table.append("one", rows) == 0
    with pytest.raises(Exception, match="broken"):
        table.append("two", rows.withColumn("v", F.when(F.col("day") == 2, F.raise_error(F.lit("broken"))).otherwise("x")))
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, "b")]
    more = spark.createDataFrame([(2, "b"), (2, None), (3, "c")], rows.schema)
    assert table.append_new("two", more) == 2 and table.append_new("three", more) == 0
    assert table.read().count() == 4
    assert {r.batch: r.n_rows for r in table.commits().collect()} == {"one": 2, "two": 2, "three": 0}


def test_runs_over_different_messages_fill_one_fact_table(spark):
    target = run_dir(spark, "warehouse")
    first = write_tables(spark, {"plant_changes": unit(spark, ["M2"]).union(reasons(spark)), "stop_feed": stops(spark, ["M2"])})
    second = write_tables(spark, {"plant_changes": unit(spark, ["M2", "M1"]).union(reasons(spark)), "stop_feed": stops(spark, ["M1"], 9)})
    assert jobs.fact_stops(spark, first, target).count() == 1
    for _ in range(2):
        rows = jobs.fact_stops(spark, second, target).collect()
        # M2 keeps its key although M1 comes first by code.
        assert sorted(r.fk_unidade_producao for r in rows) == [1, 2]


@pytest.fixture(scope="module")
def refreshed(spark, data_root):
    folder, target = os.path.join(data_root, "sf0.001"), run_dir(spark, "warehouse")
    wh = Warehouse(spark, folder)
    return wh, target, {r.table_name: r for r in loading.refresh_since(wh, target).collect()}


def named(wh, name, rows):
    """Fact rows with codes in place of surrogate keys."""
    for fk, dim, _ in loading.REFERENCES[name]:
        member = loading._members(wh.dim(dim), dim).select(F.col("sk").alias(fk), F.col("member").alias(f"{fk}_code"))
        rows = rows.join(member, fk, "left").drop(fk)
    return sorted(map(str, rows.select(*sorted(rows.columns)).collect()))


def test_incremental_refresh_equals_a_full_build(spark, refreshed):
    wh, target, report = refreshed
    stored = Warehouse(spark, {})
    for table, dim in loading.DIMENSIONS:
        stored.use_dim(dim, loading.read_current(spark, target, table))
        assert report[table].n_after == wh.dim(dim).count()
    for name, build in {"fact_stops": facts.fact_stops, "fact_scrap": facts.fact_scrap, "fact_production": facts.fact_production}.items():
        assert named(stored, name, loading.read_current(spark, target, name)) == named(wh, name, build(wh))
    assert all(r.n_before + r.n_added - r.n_removed == r.n_after for r in report.values())


def test_refresh_without_messages_changes_nothing(spark, refreshed):
    wh, target, report = refreshed
    none = {name: wh[name].limit(0) for name in ("plant_changes", "queue_changes", *loading.FEEDS)}
    again = loading.refresh_with(spark, target, none | {"employee_dim": wh["employee_dim"]}, "3").collect()
    assert {r.table_name: (r.n_before, r.n_after, r.n_added, r.n_removed) for r in again} == {
        k: (r.n_after, r.n_after, 0, 0) for k, r in report.items()}


def test_refresh_restates_facts_and_retries_rejects(spark, data_root):
    wh, target = Warehouse(spark, os.path.join(data_root, "sf0.001")), run_dir(spark, "warehouse")
    empty = {name: wh[name].limit(0).select(*log(spark, "t", []).columns) for name in ("plant_changes", "queue_changes", *loading.FEEDS)}
    employees = {"employee_dim": wh["employee_dim"].limit(0)}
    first = empty | {"plant_changes": unit(spark, ["M2"]).union(reasons(spark)), "stop_feed": stops(spark, ["M1", "M2"])}
    loading.refresh_with(spark, target, first | employees, "1")
    later = empty | {"plant_changes": unit(spark, ["M1"], 5).union(reasons(spark, "SIM", 2))}
    told = {r.table_name: r for r in loading.refresh_with(spark, target, later | employees, "2").collect()}
    assert (told["fact_stops"].n_before, told["fact_stops"].n_added, told["fact_stops"].n_removed) == (1, 2, 1)
    rows = loading.read_current(spark, target, "fact_stops").collect()
    # Stops of a reason that counts as production loss elsewhere have no lost minutes of their own.
    assert sorted((r.fk_unidade_producao, r.tempo_perdido) for r in rows) == [(1, None), (2, None)]


def test_months_end_with_the_whole_fact(spark, refreshed):
    wh, target = refreshed[0], run_dir(spark, "months")
    report = loading.append_all_months(wh, target).collect()
    for name, (build, _) in loading.BUILDS.items():
        last = max((r for r in report if r.table_name == name), key=lambda r: r.batch_month)
        assert last.n_total == build(wh).count()
    assert all(r.n_added == 0 for r in loading.append_all_months(wh, target).collect())


def test_rows_belong_to_the_first_month_that_is_to_be_loaded(spark):
    jan, feb, mar = (dt.date(2024, m, 1) for m in (1, 2, 3))
    rows = spark.createDataFrame([(1, "a", jan), (1, "a", feb), (1, "b", feb), (1, "b", feb), (2, None, mar), (2, None, feb)],
                                 "day long, v string, batch_month date")
    table = AppendedTable(spark, run_dir(spark, "t"), "fact", rows.drop("batch_month").schema, "day")
    assert loading.append_months(table, rows.where(F.col("batch_month") == F.lit(jan)), [jan]) == {jan: 1}
    late = spark.createDataFrame([(3, "late", jan), (3, "late", mar), (4, "lost", jan)], rows.schema)
    assert loading.append_months(table, rows.union(late), [jan, feb, mar]) == {jan: 0, feb: 2, mar: 1}
    assert loading.append_months(table, rows.union(late), [jan, feb, mar]) == {jan: 0, feb: 0, mar: 0}
    assert sorted(map(str, table.read().collect())) == sorted(map(str, spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, None), (3, "late")], table.schema).collect()))


def test_every_reading_is_loaded_or_rejected(spark, refreshed):
    wh = refreshed[0]
    rejects = facts.production_rejects(wh)
    positions = wh["reading_feed"].select("kafka_partition", "kafka_offset").distinct()
    kept = wh["reading_feed"].join(rejects, ["kafka_partition", "kafka_offset"], "left_anti")
    assert rejects.select("kafka_partition", "kafka_offset").distinct().count() == rejects.count() < positions.count()

    def production(feed):
        return facts.production_rows(wh, facts.readable(feed, "reading", facts.READING_FIELDS),
                                     facts.readable(wh["step_feed"], "step", facts.STEP_FIELDS)).distinct()

    assert production(kept).count() == facts.fact_production(wh).count()
    lost = wh["reading_feed"].join(rejects, ["kafka_partition", "kafka_offset"], "left_semi")
    assert production(lost).count() == 0


def test_scrap_rejects_name_the_first_failure(spark):
    good = {"nr_ordem_producao": "1", "data_apontamento": "2024-01-05 10:00:00", "codigo_operador": "000001",
            "codigo_unidade_producao": "M1", "codigo_refugo": "R01", "refugo_quantidade": "n/d"}
    cases = [None, "[1]", good | {"nr_ordem_producao": None}, good | {"data_apontamento": "0000-00-00 00:00:00"}, good | {"codigo_operador": "x"},
             good | {"codigo_unidade_producao": None}, good | {"codigo_refugo": "R99"}, good | {"data_apontamento": "1999-01-05 10:00:00"}, good]
    loss = log(spark, DB + "dw_loss_record", [envelope("dw_loss_record", "c", None, {"id": 1, "code": "R01"}, 1)])
    people = log(spark, DB + "dw_employee", [envelope("dw_employee", "c", None, {"id": 1, "re": "000001"}, 1)])
    members = spark.createDataFrame([], "sk_colaborador long, codigo string, nome string, natural_key long, status string")
    wh = Warehouse(spark, {"plant_changes": unit(spark, ["M1"]).union(loss).union(people), "employee_dim": members,
                           "scrap_feed": log(spark, "mes.shopfloor.refugos", cases)})
    assert {r.kafka_offset: r.reason for r in facts.scrap_rejects(wh).collect()} == dict(enumerate(
        ["bad_message", "bad_message", "null_order", "bad_date", "unknown_employee", "unknown_unit", "unknown_scrap_reason",
         "outside_calendar"]))


def test_both_logs_are_staged_whatever_their_topics(spark):
    shifts = [envelope("dw_shift", "c", None, {"id": 1, "code": "T1"}, 1)]
    people = [envelope("dw_employee", "c", None, {"id": 1, "re": "1"}, 1)]
    catalog = spark.createDataFrame([], "table_schema string, table_name string, table_type string, column_name string, data_type string, "
                                        "ordinal_position int, numeric_precision int, numeric_scale int")
    folder = write_tables(spark, {
        "plant_changes": log(spark, "mes.plantdb.dbo.dw_employee", people).union(log(spark, "mes_.plantdb.dbo.dw_employee", people * 2)),
        "queue_changes": log(spark, "mes.plantdb.dbo.dw_shift", shifts).union(log(spark, "mes.plantdb.dbo.other", ["{}"])),
        "column_catalog": catalog})
    assert {r.topic: (r.n_rows, r.typed) for r in jobs.stage_cdc_topics(spark, folder).collect()} == {
        "mes.plantdb.dbo.dw_employee": (1, True), "mes_.plantdb.dbo.dw_employee": (2, True),
        "mes.plantdb.dbo.dw_shift": (1, True), "mes.plantdb.dbo.other": (1, False)}


def test_consumption_rejects_name_the_first_failure(spark):
    good = {"ordem_producao": "1", "data": "2024-01-05 10:00:00", "unidade_producao_id": "0", "codigo_produto": "77",
            "turno_codigo_arg": "T1", "quantidade": -2.5, "quantidade_peca": 3}
    cases = [None, "[1]", good | {"ordem_producao": None}, good | {"data": "0000-00-00 00:00:00"}, good | {"unidade_producao_id": "00"},
             good | {"codigo_produto": "077"}, good | {"turno_codigo_arg": "t1"}, good | {"data": "1999-01-05 10:00:00"}, good, good]
    shift = log(spark, "mes_.plantdb.dbo.dw_shift", [envelope("dw_shift", "c", None, {"id": 1, "code": "T1"}, 1)])
    wh = Warehouse(spark, {"plant_changes": unit(spark, ["M1"]).union(shift),
                           "consumption_feed": log(spark, "mes2.shopfloor.consumo", cases)})
    wh.use_dim("product", spark.createDataFrame([(5, "77")], "sk_produto long, codigo string"))
    assert {r.kafka_offset: r.reason for r in facts.consumption_rejects(wh).collect()} == dict(enumerate(
        ["bad_message", "bad_message", "null_order", "bad_date", "unknown_unit", "unknown_product", "unknown_shift", "outside_calendar"]))
    assert [(r.fk_produto_producao, r.fk_data_consumo, r.quantidade) for r in facts.fact_consumption(wh).collect()] == [(5, 20240105, -2.5)]
