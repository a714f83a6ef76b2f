import base64
import datetime as dt

from pyspark.sql import functions as F

from plantstar.functions.documents import decode_base64_text
from plantstar.functions.text import (classify_by_pattern, decimal_comma_number, employee_status, entity_name,
                                      fold_description, fold_tag, grouped_decimal_number, trailing_digits)
from plantstar.functions.timefmt import clock_text, date_key, plant_timestamp
from plantstar.plans.facts import stop_minutes


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_trailing_digits(spark):
    assert one_col(spark, ["000123", "000", "A1-007", "12X", "", None], trailing_digits) == \
        ["123", "0", "7", "", "", None]


def test_tag_folding(spark):
    assert one_col(spark, ["t_ana_max", "p_set_min"], fold_tag) == ["t_ana_val", "p_val_val"]
    assert one_col(spark, ["TEMP MAXIMA", "PRESSAO MIN"], fold_description) == ["TEMPIMA", "PRESSAO"]


def test_classify_like_wildcard(spark):
    # '_' is a LIKE wildcard, so 'turbina' matches '%_bin%'.
    assert one_col(spark, ["turbina", "t_ana_int", "x_int", None], classify_by_pattern) == \
        ["categórico", "continua", "discreto", "Sem registro"]


def test_employee_status(spark):
    assert one_col(spark, ["SIM", "NAO", "sim", "AFASTADO", None], employee_status) == \
        ["ATIVO", "INATIVO", "", "", ""]


def test_number_parsing(spark):
    assert one_col(spark, ["89,330", " 3,0 ", "ERRO", "", None, "12"], decimal_comma_number) == \
        [89.33, 3.0, None, None, None, 12.0]
    assert one_col(spark, ["1.234,5", "15,7", "-4", "n/d", ""], grouped_decimal_number) == \
        [1234.5, 15.7, -4.0, None, None]


def test_entity_name(spark):
    assert one_col(spark, ["dw_help_chain", "ftp_rg", "flyway_schema_history", "a_dw_b"], entity_name) == \
        ["HelpChain", "FtpRg", "FlywaySchemaHistory", "ADwB"]


def test_plant_timestamp_layouts(spark):
    got = one_col(spark, ["2024-01-04 02:58:52", "2024-01-04T02:58:52.123", "2024-01-04T02:58:52",
                          "2024-02-30 10:00:00", "0000-00-00 00:00:00", "2024-01-04 02:58:52.5", "x", None],
                  plant_timestamp)
    assert got[:3] == [dt.datetime(2024, 1, 4, 2, 58, 52), dt.datetime(2024, 1, 4, 2, 58, 52, 123000),
                       dt.datetime(2024, 1, 4, 2, 58, 52)]
    assert got[3:] == [None] * 5


def test_clock_and_date_key(spark):
    df = spark.createDataFrame([("2024-01-04T23:58:52.987",)], "v string").select(plant_timestamp("v").alias("t"))
    r = df.select(clock_text("t"), date_key("t")).first()
    assert tuple(r) == ("23:58:52", 20240104)


def test_base64_failures_give_null(spark):
    good = base64.b64encode('[{"a": "ç"}]'.encode()).decode()
    wrapped = good[:8] + "\r\n " + good[8:]
    bad_utf8 = base64.b64encode(b"\xff").decode()
    assert one_col(spark, [None, "!!!", bad_utf8, wrapped], decode_base64_text) == [None, None, None, '[{"a": "ç"}]']


def minutes(spark, code, flag, start, end, exact=False):
    df = spark.createDataFrame([(code, flag, start, end)], "c string, f string, s string, e string")
    u, lost = stop_minutes(plant_timestamp("s"), plant_timestamp("e"), F.col("c"), F.col("f"), exact)
    return tuple(df.select(u, lost).first())


def test_stop_minutes_rules(spark):
    assert minutes(spark, "1102", "N", "2024-01-01 08:00:00", "2024-01-01 08:01:30") == (1.5, 1.5)
    assert minutes(spark, "1101", "S", "2024-01-01 08:00:00", "2024-01-01 08:01:30") == (None, None)
    # Across midnight the whole days count, and lost time ignores the flag.
    assert minutes(spark, "1102", "S", "2024-01-01 23:50:00", "2024-01-02 00:10:00") == (1440.0, 1440.0)
    assert minutes(spark, "1102", "S", "2024-01-01 23:50:00", "2024-01-02 00:10:00", exact=True) == (20.0, None)
    # Fractions of a second are cut before the clock difference.
    assert minutes(spark, "1102", "N", "2024-01-01 08:00:00", "2024-01-01T08:00:59.900") == (59 / 60, 59 / 60)
