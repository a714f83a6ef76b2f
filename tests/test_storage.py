"""Snapshots, logs stored as folders, deep unit trees and topics without a schema; all rows are made up."""

import os

from builders import log
from plantstar.operators.hierarchy import parent_chains
from plantstar.sinks.files import read_current, write_snapshot


def test_an_unfinished_snapshot_is_passed_over(spark, tmp_path):
    write_snapshot(spark.range(5), str(tmp_path), "t", "1")
    write_snapshot(spark.range(9), str(tmp_path), "t", "2")
    os.rename(tmp_path / "t/snapshot=2/_SUCCESS", tmp_path / "gone")
    assert read_current(spark, str(tmp_path), "t").count() == 5


def test_a_chain_of_seventy_units_is_followed_to_its_root(spark):
    units = spark.createDataFrame([(f"U{i}", i, i - 1 if i else None) for i in range(70)],
                                  "codigo string, natural_key long, unidade_pai long")
    rows = {r.codigo: r for r in parent_chains(units).collect()}
    assert len(rows) == 70 and rows["U69"].depth == 69 and {r.root_codigo for r in rows.values()} == {"U0"}
