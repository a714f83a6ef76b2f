import pytest

from plantstar.operators.hierarchy import parent_chains
from plantstar.operators.keys import assign_surrogate_keys, rank_codes
from plantstar.operators.merge import SchemaMismatch, changed_rows, classify_upserts, keyed_update, upsert_scd1
from plantstar.operators.ordering import number_rows

DIM = "sk bigint, codigo string, nome string"


def test_upsert_scd1_and_rerun(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], DIM)
    source = spark.createDataFrame([("b", None), ("c", "z")], "codigo string, nome string")
    first = upsert_scd1(target, source, "codigo", "sk", ["nome"])
    rows = sorted(tuple(r) for r in first.collect())
    assert rows == [(1, "a", "x"), (2, "b", None), (3, "c", "z")]
    again = upsert_scd1(spark.createDataFrame(rows, DIM), source, "codigo", "sk", ["nome"])
    assert sorted(tuple(r) for r in again.collect()) == rows


def test_upsert_rejects_unknown_source_column(spark):
    target = spark.createDataFrame([(1, "a", "x")], DIM)
    source = spark.createDataFrame([("a", "x", 1)], "codigo string, nome string, extra int")
    with pytest.raises(SchemaMismatch):
        upsert_scd1(target, source.select("codigo", "nome", "extra"), "codigo", "sk", ["nome", "extra"])


def test_new_keys_follow_binary_order_above_existing(spark):
    target = spark.createDataFrame([(7, "m", "x"), (3, "a", "y")], DIM)
    source = spark.createDataFrame([(c,) for c in ["b", "Z", "é", "a", "b", None, "ab"]], "codigo string")
    got = dict(tuple(r) for r in assign_surrogate_keys(target, source, "codigo", "sk").collect())
    # Binary (UTF-8 byte) order: 'Z' < 'ab' < 'b' < 'é'; 'a' already has a key.
    assert got == {"Z": 8, "ab": 9, "b": 10, "é": 11}


def test_rank_codes_is_dense_across_ranges(spark):
    codes = spark.createDataFrame([(f"c{i:05d}",) for i in range(500)], "codigo string")
    got = sorted(tuple(r) for r in rank_codes(codes, "codigo", "sk").collect())
    assert got == [(f"c{i:05d}", i + 1) for i in range(500)]


def test_number_rows_matches_a_sort(spark):
    data = [(i % 7, None if i % 5 == 0 else f"s{i % 11}") for i in range(300)]
    df = spark.createDataFrame(data, "a int, b string")
    got = [(r.a, r.b) for r in number_rows(df, [("a", False, True), ("b", True, True)]).orderBy("row_no").collect()]
    expected = sorted(data, key=lambda r: (-r[0], r[1] is not None, r[1] or ""))
    assert got == expected


def test_changed_rows_null_safe_and_classify(spark):
    target = spark.createDataFrame([(1, "a", None), (2, "b", "y")], DIM)
    source = spark.createDataFrame([("a", None), ("b", "Y"), ("c", "z")], "codigo string, nome string")
    changed = changed_rows(source, target.select("codigo", "nome"), ["codigo", "nome"])
    labels = {r.codigo: r.upsert for r in classify_upserts(changed, target, "codigo").collect()}
    assert labels == {"b": "UPDATE", "c": "INSERT"}


def test_keyed_update_overwrites_with_null_and_duplicates(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "a", "x2"), (3, "b", "y")], DIM)
    source = spark.createDataFrame([("a", None), ("q", "w")], "codigo string, nome string")
    got = sorted(tuple(r) for r in keyed_update(target, source, ["nome"], "codigo").collect())
    assert got == [(1, "a", None), (2, "a", None), (3, "b", "y")]


def test_parent_chains_with_broken_and_cycle(spark):
    units = spark.createDataFrame(
        [("P", 1, None), ("A", 2, 1), ("M", 3, 2), ("X", 4, 99), ("C1", 5, 6), ("C2", 6, 5)],
        "codigo string, natural_key bigint, unidade_pai int")
    got = {r.codigo: (r.root_codigo, r.depth, r.path, r.broken, r.cycle)
           for r in parent_chains(units).collect()}
    assert got["P"] == ("P", 0, "P", False, False)
    assert got["M"] == ("P", 2, "P/A/M", False, False)
    assert got["X"] == ("X", 0, "X", True, False)
    assert got["C1"] == (None, 1, "C2/C1", False, True)


def test_merge_touching_matches_a_sequential_scan(spark):
    import datetime as dt
    import random
    from plantstar.operators.intervals import merge_touching
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        unit = "HOT" if i % 3 else f"U{i % 7}"
        s = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 20000))
        rows.append((unit, s, s + dt.timedelta(minutes=rnd.choice([0, 1, 5, 30, 120])), f"c{i % 4}"))
    df = spark.createDataFrame(rows, "u string, s timestamp_ntz, e timestamp_ntz, c string")
    got = {(r.u, r.s, r.e, r.c, r.episode) for r in merge_touching(df, "u", "s", "e", ["c"]).collect()}
    expected = set()
    for unit in {r[0] for r in rows}:
        end, ep = None, 0
        for r in sorted((r for r in rows if r[0] == unit), key=lambda r: (r[1], r[2], r[3])):
            if end is None or r[1] > end:
                ep += 1
            end = r[2] if end is None else max(end, r[2])
            expected.add((unit, r[1], r[2], r[3], ep))
    assert got == expected
