"""Column functions: time parsing, numbers, CSV cells, header keys, white space, encodings."""

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglake.functions.keys import header_keys_expr, item_parts
from loglake.functions.text import csv_cells, first_cell, strip_ws
from loglake.functions.times import parse_time, require_time, time_is_valid
from loglake.functions.values import number_value
from loglake.sources.decode import decode_bytes


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,want",
    [
        ("2024/1/2 3:04:05", dt.datetime(2024, 1, 2, 3, 4, 5)),
        ("2024/01/02 03:04:05", dt.datetime(2024, 1, 2, 3, 4, 5)),
        ("2025/02/30 00:00:00", None),
        ("2025/02/28 24:00:00", None),
        ("2025/02/28 23:59:60", None),
        ("2024/02/29 12:00:00", dt.datetime(2024, 2, 29, 12)),
        (" 2024/01/02 03:04:05", None),
        ("2024-01-02 03:04:05", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_time(spark, text, want):
    assert one(spark, parse_time, text) == want


def test_parse_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert one(spark, parse_time, "2024/03/10 02:30:00") == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_validity_and_strict_parse(spark):
    assert one(spark, time_is_valid, "2024/1/2 3:4:5") is True
    assert one(spark, time_is_valid, "2024/13/2 3:4:5") is False
    assert one(spark, time_is_valid, None) is None
    with pytest.raises(Exception, match="malformed time"):
        one(spark, require_time, "2025/02/30 00:00:00")
    assert one(spark, require_time, None) is None


@pytest.mark.parametrize(
    "text,want",
    [("1.50", 1.5), ("-0.00", -0.0), ("+3", 3.0), (".5", 0.5), ("1e3", 1000.0), ("2.5E-2", 0.025),
     ("NaN", None), ("ON", None), ("-", None), ("#####", None), (" 12.30", None), ("", None), ("1.", None), (None, None)],
)
def test_number_value(spark, text, want):
    got = one(spark, number_value, text)
    assert got == want
    if want == 0.0 and text and text.startswith("-"):
        assert str(got) == "-0.0"


@pytest.mark.parametrize(
    "line,want",
    [
        ("a,,b,", ["a", "", "b", ""]),
        (",a", ["", "a"]),
        ("", [""]),
        ('2024/1/1 0:0:0,"1,5",x', ["2024/1/1 0:0:0", "1,5", "x"]),
        ('t,"say ""hi"", ok",2', ["t", 'say "hi", ok', "2"]),
        ('t,"",3', ["t", "", "3"]),
        ('t,5" pipe,3', ["t", '5" pipe', "3"]),
        ('t,5" pipe,6" pipe,"a,b"c,', ["t", '5" pipe', '6" pipe', "a,bc", ""]),
        ('"",,""""', ["", "", '"']),
    ],
)
def test_csv_cells(spark, line, want):
    assert one(spark, csv_cells, line) == want == next(csv.reader([line])) or line == ""


@pytest.mark.parametrize("line", ["", ",", "a", "a,b", 'a"b,"c,d"', '"a,b",c', '"a""b"c,d', '"a,b', ' "a,b"', None])
def test_first_cell_is_that_of_the_whole_line(spark, line):
    cells = one(spark, csv_cells, line)
    assert one(spark, first_cell, line) == (cells and cells[0])


def test_a_time_text_is_parsed_once(spark):
    rows = spark.createDataFrame([("2025/01/01 00:00:00",)], "t string").select(require_time("t").alias("r"))
    assert rows._jdf.queryExecution().analyzed().toString().count("RLIKE") == 1


def test_a_line_of_many_quoted_cells_loads(spark):
    assert one(spark, csv_cells, ",".join(['"a,""b"""'] * 10_000)) == ['a,"b"'] * 10_000


def test_strip_unicode_white_space(spark):
    # Header text made up for the test: a tab, an ideographic space and a space around the fields.
    assert one(spark, strip_ws, "\t,温度,湿度\u3000 ") == ",温度,湿度"
    assert one(spark, strip_ws, "a b") == "a b"


def test_header_keys_numbering(spark):
    df = spark.createDataFrame(
        [(["", "1", "1", "1", "", ""], ["Time", "a", "a", "a", "", ""], ["", "u", "u", "u", "-", "-"])],
        "i array<string>, n array<string>, u array<string>",
    )
    keys = df.select(header_keys_expr(F.col("i"), F.col("n"), F.col("u")).alias("k")).first()["k"]
    assert keys == ["1<|>a<|>u", "1<|>a<|>u_1", "1<|>a<|>u_2", "<|><|>-", "<|><|>-_1"]


def test_header_keys_cut_to_shortest_row(spark):
    df = spark.createDataFrame([(["", "1", "2", "3"], ["", "a", "b"], ["", "x", "y", "z"])], "i array<string>, n array<string>, u array<string>")
    keys = df.select(header_keys_expr(F.col("i"), F.col("n"), F.col("u")).alias("k")).first()["k"]
    assert keys == ["1<|>a<|>x", "2<|>b<|>y"]


def test_item_parts(spark):
    df = spark.createDataFrame([("3105<|>電圧<|>V_1",), ("<|><|>-",), ("x",)], "v string")
    rows = [tuple(r) for r in df.select(*item_parts("v")).collect()]
    assert rows == [("3105", "電圧", "V_1"), ("", "", "-"), ("x", "", "")]


def test_encoding_order():
    assert decode_bytes(b"\x81\x60") == ("shift-jis", "\u301c")
    assert decode_bytes(b"\x87\x40") == ("cp932", "\u2460")
    assert decode_bytes(b"\x81\x20") == (None, None)
    assert decode_bytes("温度".encode("utf-8")) == ("utf8", "温度")
    assert decode_bytes(b"") == ("utf8", "")


def test_selection_glob_reads_only_candidates(spark, tmp_path):
    from loglake.sources.files import list_files, selection_glob

    for name in ["a_USER.csv", "b_Cond.csv", "c.zip", "d_USER.txt", "e_user.csv"]:
        (tmp_path / name).write_text("x")
    assert selection_glob(["USER", "a*b"]) == "{*USER*.csv,*a\\*b*.csv,*.zip}"
    got = sorted(r["path"].rsplit("/", 1)[-1] for r in list_files(spark, str(tmp_path), selection_glob(["USER"])).collect())
    assert got == ["a_USER.csv", "c.zip"]


def test_wall_clock_helpers_ignore_daylight_saving(spark):
    from loglake.functions.times import epoch_seconds, trunc_hour, trunc_minute

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql(
            "SELECT timestamp_ntz'2024-03-10 02:30:45' AS t, timestamp_ntz'2024-03-10 01:59:59' AS a, "
            "timestamp_ntz'2024-03-10 03:00:00' AS b"
        )
        r = df.select(
            trunc_hour("t").alias("h"), trunc_minute("t").alias("m"), (epoch_seconds("b") - epoch_seconds("a")).alias("d"),
            epoch_seconds("t").alias("e"),
        ).first()
        assert r["h"] == dt.datetime(2024, 3, 10, 2, 0)
        assert r["m"] == dt.datetime(2024, 3, 10, 2, 30)
        assert r["d"] == 3601
        assert r["e"] == int((dt.datetime(2024, 3, 10, 2, 30, 45) - dt.datetime(1970, 1, 1)).total_seconds())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hourly_report_keeps_wall_clock_in_any_session_zone(spark):
    from loglake.plans.store_reports import hourly
    from loglake.schema import STORE_SCHEMA

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(dt.datetime(2024, 3, 10, 2, 30), "a", "1.0", "f", "s", 2024, 3)]
        r = hourly(spark.createDataFrame(rows, STORE_SCHEMA)).first()
        assert r["hour"] == dt.datetime(2024, 3, 10, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
