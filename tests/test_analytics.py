"""Approximate and statistical jobs checked against exact computations on real tables."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantstar.plans import feeds, reports
from plantstar.plans.context import Warehouse


@pytest.fixture(scope="module")
def wh(spark, sf001):
    return Warehouse(spark, sf001)


def test_reading_quantiles_rank_error(wh):
    approx = {r.atributo_codigo: r for r in feeds.approx_reading_quantiles(wh).collect()}
    exact = {}
    for r in feeds.readings(wh).where(F.col("valor_num").isNotNull()).select("atributo_codigo", "valor_num").collect():
        exact.setdefault(r[0], []).append(r[1])
    assert set(approx) == set(exact)
    for code, values in exact.items():
        values.sort()
        n = len(values)
        row = approx[code]
        assert row.n_values == n
        for q, got in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert got in values
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            tol = max(1, 0.01 * n)
            assert lo - tol <= q * n <= hi + tol


def test_distinct_orders_within_tolerance(wh):
    got = {(r[0], r[1]): (r[2], r[3]) for r in feeds.approx_distinct_orders_by_unit_day(wh).collect()}
    from plantstar.sources.messages import feed_rows
    rows = feed_rows(wh["reading_feed"], "reading", payloads_once=True).where(F.col("data_atributo").isNotNull())
    exact = {(r[0], r[1]): (r[2], r[3]) for r in rows.groupBy(
        "codigo_unidade_producao", F.to_date("data_atributo")).agg(
        F.count(F.lit(1)), F.count_distinct("nr_ordem_producao")).collect()}
    assert set(got) == set(exact)
    for k, (n, est) in got.items():
        n_exact, d = exact[k]
        assert n == n_exact
        assert abs(est - d) <= max(0.1 * d, 2)


def test_trend_fit_matches_numpy(wh):
    fits = {(r[0], r[1]): r for r in feeds.reading_trend_fit(wh).collect()}
    x = F.timestamp_diff("MICROSECOND", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"), F.col("data_atributo")) / 86400e6
    pts = (feeds.readings(wh).where(F.col("valor_num").isNotNull() & F.col("data_atributo").isNotNull())
           .select("codigo_unidade_producao", "atributo_codigo", x.alias("x"), "valor_num").collect())
    groups = {}
    for r in pts:
        groups.setdefault((r[0], r[1]), []).append((r[2], r[3]))
    checked = 0
    for k, xy in groups.items():
        xs, ys = np.array([p[0] for p in xy]), np.array([p[1] for p in xy])
        row = fits[k]
        assert row.n == len(xy)
        if len(set(xs)) < 2:
            assert row.slope is None
            continue
        slope, intercept = np.polyfit(xs, ys, 1)
        assert row.slope == pytest.approx(slope, rel=1e-6, abs=1e-6)
        assert row.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-6)
        if len(set(ys)) > 1:
            resid = ys - (intercept + slope * xs)
            r2 = 1 - (resid ** 2).sum() / ((ys - ys.mean()) ** 2).sum()
            assert row.r2 == pytest.approx(r2, rel=1e-6, abs=1e-6)
        checked += 1
    assert checked > 10


def test_prompt_batches_round_trip(wh):
    rows = reports.report_rows(wh).collect()
    batches = sorted(reports.report_prompt_batches(wh, question="Q?", size=7).collect(), key=lambda r: r.batch_no)
    assert [b.batch_no for b in batches] == list(range(len(batches)))
    decoded = []
    for b in batches:
        head, body = b.prompt.split("\n", 1)
        assert head == "Q?"
        items = json.loads(body)
        assert len(items) == b.n_rows <= 7
        decoded += items
    assert len(decoded) == len(rows)

    def norm(d):
        return tuple(sorted((k, v) for k, v in d.items() if v is not None))

    expected = [{k: (v.strftime("%Y-%m-%dT%H:%M:%S") if hasattr(v, "strftime") else v)
                 for k, v in r.asDict().items()} for r in rows]
    assert sorted(map(norm, decoded)) == sorted(map(norm, expected))
    ordered = [tuple(d.get(c) for c in reports.REPORT_COLUMNS) for d in decoded]
    assert ordered == sorted(ordered, key=lambda t: tuple((v is not None, v or "") for v in t))


def test_cycle_time_quantiles_rank_error(wh):
    approx = {r.microtempo_nome: r for r in feeds.approx_cycle_time_quantiles(wh).collect()}
    exact = {}
    for r in feeds.step_durations(wh).collect():
        exact.setdefault(r.microtempo_nome, []).append(r.seconds)
    assert set(approx) == set(exact)
    for name, values in exact.items():
        values.sort()
        n = len(values)
        row = approx[name]
        assert row.n_steps == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert got in values
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            tol = max(1, 0.01 * n)
            assert lo - tol <= q * n <= hi + tol


def test_warehouse_refresh_counts_are_stable(spark, sf001):
    from plantstar.plans import facts
    from plantstar.plans.warehouse import refresh_warehouse
    from plantstar.session import run_dir
    target = run_dir(spark, "refresh-test")
    first = dict(tuple(r) for r in refresh_warehouse(spark, sf001, target, "r1").collect())
    second = dict(tuple(r) for r in refresh_warehouse(spark, sf001, target, "r2").collect())
    assert first == second
    assert first["fact_stops"] == facts.fact_stops(Warehouse(spark, sf001)).count()
    written = spark.read.parquet(f"{target}/fact_stops/snapshot=r2")
    assert "fk_data_parada_inicio" in written.columns and written.count() == first["fact_stops"]
