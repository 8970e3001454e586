"""Thinning, clock repair and export files, on readings made up for the tests."""

import datetime as dt

import pytest

from loglake.operators import store as st
from loglake.plans.day_files import EXPORT_DAY_FILES_SQL, day_file_lines, export_day_files, write_day_files
from loglake.plans.ingest import LoadOptions, read_export_batch_from_folder
from loglake.plans.store_repairs import repair_clock_errors, thin_old_months
from loglake.schema import STORE_SCHEMA
from tests.compare import assert_same, duck

T = dt.datetime


def rows(spark, data):
    """Store rows from (time, item, value, source file)."""
    full = [(t, item, value, name, "s", t and t.year, t and t.month) for t, item, value, name in data]
    return spark.createDataFrame(full, STORE_SCHEMA)


def read(spark, store):
    return {(r["Time"], r["Item"]): r["Value"] for r in st.read_store(spark, store).collect()}


def test_thinning(spark, tmp_path):
    store = str(tmp_path / "store")
    steady = [(T(2025, month, 1), "a", "1", "f") for month in range(1, 8)]
    changes = [(T(2025, 1, day), "b", value, "f") for day, value in enumerate(["1.5", "1.50", None, None, None, "2", "2"], 1)]
    st.write_store(rows(spark, [*steady, *changes, (None, "a", "1", "f")]), store)
    before = st.state_of(spark, store).months
    thin_old_months(spark, store, T(2025, 5, 1))
    left = read(spark, store)
    assert [t.month for t, item in left if item == "a" and t] and sorted(t.month for t, i in left if i == "a" and t) == [1, 5, 6, 7]
    assert sorted(t.day for t, i in left if i == "b") == [1, 2, 3, 5, 6, 7] and (None, "a") in left
    after = st.state_of(spark, store).months
    assert all(after[part] == before[part] for part in before if part[-1] in "567_") and "year=2025/month=2" not in after
    assert thin_old_months(spark, store, T(2025, 5, 1)) == []


def test_clock_repair(spark, tmp_path):
    store, moved = str(tmp_path / "store"), str(tmp_path / "moved")
    name = "20250610_A_USER.csv"
    data = [
        (T(2035, 6, 10, 1), "a", "moves", name),
        (T(2035, 6, 10, 2), "a", "taken", name), (T(2025, 6, 10, 2), "a", "sound", name),
        (T(2035, 6, 10, 3), "a", "twice", name), (T(2036, 1, 1, 3), "a", "twice", name),
        (T(2025, 7, 10), "a", "30 days", name), (T(2025, 7, 11, 5), "a", "31 days", name),
        (T(2035, 6, 10, 1), "b", "no such day", "20250631_A_USER.csv"), (T(2035, 6, 11), "b", "no day", "x.csv"), (None, "a", "no time", name),
        (T(2019, 2, 1, 4), "c", "alone in its month", name),
    ]
    st.write_store(rows(spark, data), store)
    repair_clock_errors(spark, store, moved)
    want = {(t, item): value for t, item, value, _ in data}
    changed = {(T(2035, 6, 10, 1), "a"): (T(2025, 6, 10, 1), "a"), (T(2025, 7, 11, 5), "a"): (T(2025, 6, 10, 5), "a"), (T(2019, 2, 1, 4), "c"): (T(2025, 6, 10, 4), "c")}
    assert read(spark, store) == {changed.get(key, key): value for key, value in want.items()}
    assert {((r["Time"], r["Item"]), (r["new_time"], r["Item"])) for r in spark.read.parquet(moved).collect()} == set(changed.items())
    assert "year=2019/month=2" not in st.state_of(spark, store).months
    assert st.read_store(spark, store).where("not (year <=> year(Time) and month <=> month(Time))").isEmpty()
    assert repair_clock_errors(spark, store, str(tmp_path / "again")) == []


def test_day_files_are_read_back(spark, tmp_path):
    data = [
        (T(2025, 1, 1, 0, 0, 1), "1<|>温度<|>degC", 'a "b", c', "1_USER.csv"), (T(2025, 1, 1), "2<|>x<|>", None, "1_USER.csv"),
        (None, "1<|>温度<|>degC", "4", "1_USER.csv"), (T(2025, 1, 3), "2<|>x<|>", "5", "1_USER.csv"), (T(2025, 1, 3), "3<|><|>m", "6", "2_USER.csv"),
    ]
    folder = tmp_path / "files"
    write_day_files(rows(spark, [*data, (T(2025, 1, 4), "1<|>a<|>b", "7", None)]), str(folder))
    assert (folder / "1_USER.csv").read_text("utf-8").split("\n") == [
        ",1,2,", ",温度,x,", ",degC,,", ",4,,", "2025/01/01 00:00:00,,,", '2025/01/01 00:00:01,"a ""b"", c",,', "2025/01/03 00:00:00,,5,", "",
    ]
    assert sorted(p.name for p in folder.iterdir() if not p.name.startswith(".")) == ["1_USER.csv", "2_USER.csv"]
    batch = read_export_batch_from_folder(spark, f"{folder}/", "s", LoadOptions(folder=f"{folder}/"))
    back = {(r["Time"], r["Item"], r["Value"]) for r in batch.collect() if r["Value"] is not None}
    assert back == {(t, item, value) for t, item, value, _ in data if value is not None}


def test_no_readings_no_files(spark, tmp_path):
    assert day_file_lines(rows(spark, [])).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_lines_match_reference(spark, data_root, scale):
    assert_same(export_day_files(spark, f"{data_root}/{scale}"), duck(f"{data_root}/{scale}"), EXPORT_DAY_FILES_SQL)
