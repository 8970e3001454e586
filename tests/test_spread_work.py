"""Large inputs are dealt out over many tasks. All files and readings here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglake.operators import store as st
from loglake.plans import exports
from loglake.plans.day_files import write_day_files
from loglake.plans.ingest import ingest_new_files, merge_into_store, read_export_batch, withdraw_source_file
from loglake.schema import FILES_SCHEMA, STORE_SCHEMA
from loglake.sources.exports import spread
from loglake.streaming.ingest_stream import file_batch

T = dt.datetime


def listing(spark, texts):
    return spark.createDataFrame([(f"/landing/inbox/{name}", T(2025, 1, 1), len(text), text) for name, text in texts.items()], FILES_SCHEMA)


def test_files_of_one_row_group_go_to_many_tasks(spark, tmp_path):
    path = str(tmp_path / "files")
    texts = {f"{i:03d}_USER.csv": (",1\n,a\n,-\n" + f"2025/01/01 00:00:{i % 60:02d},{i},\n" * 400).encode() for i in range(200)}
    listing(spark, texts).coalesce(1).write.option("compression", "none").parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        files = spark.read.parquet(path)
        assert files.rdd.getNumPartitions() >= 8
        tasks = spread(files).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(tasks) > 8 and sum(row["count"] for row in tasks) == 200


def test_tasks_grow_with_the_bytes_of_files(spark):
    files = spark.createDataFrame([(f"/landing/inbox/{i}_USER.csv", None, 8 << 20, b"") for i in range(40)], FILES_SCHEMA)
    assert spread(files.coalesce(1)).rdd.getNumPartitions() == 40


def test_a_batch_moves_lines_and_not_readings(spark):
    rows = read_export_batch(listing(spark, {"1_USER.csv": b",1\n,a\n,-\n2025/01/01 00:00:00,5,\n2025/1/1 0:0:0,6,\n"}), "s")
    assert "hashpartitioning(Time#" not in rows._jdf.queryExecution().executedPlan().toString()
    assert [tuple(row) for row in rows.collect()] == [(T(2025, 1, 1), "1<|>a<|>-", "5", "1_USER.csv", "s", 2025, 1)]


def test_a_micro_batch_moves_lines_and_not_readings(spark):
    body, kept = b",1\n,a\n,-\n2025/01/01 00:00:00,%d,\n", []
    rows, faults = file_batch(listing(spark, {"1_USER.csv": body % 5, "2_USER.csv": body % 6, "3_USER.csv": body % 7 + b"no time,1,\n"}), "s", keep=kept)
    assert "hashpartitioning(Time#" not in rows._jdf.queryExecution().executedPlan().toString()
    assert [row["Value"] for row in rows.collect()] == ["6"] and [row["reason"] for row in faults.collect()] == ["time"]
    for table in kept:
        table.unpersist()


def test_a_folder_may_be_named_with_its_scheme(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "1_USER.csv").write_text(",1\n,a\n,-\n2025/01/01 00:00:00,5,\n")
    assert ingest_new_files(spark, f"file://{tmp_path}/inbox", f"file://{tmp_path}/store")["months"] == ["year=2025/month=1"]


def test_conflicts_are_found_without_multiplying_readings(spark):
    head = b",1,2\n,a,b\n,-,-\n"
    files = listing(spark, {
        "1_USER.csv": head + b"2025/01/01 00:00:00,5,6,\n,7,,\n", "2_USER.csv": head + b"2025/1/1 0:0:0,5,,\n,8,,\n", "3_USER.csv": head + b"2025/01/02 00:00:00,5,6,\n",
    })
    report = exports.cross_file_report(files)
    assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()
    a, b, day = "1<|>a<|>-", "2<|>b<|>-", T(2025, 1, 1)
    assert {tuple(row) for row in report.collect()} == {
        (day, a, 2, 1, "1_USER.csv", False), (day, b, 2, 2, "1_USER.csv", False), (None, a, 2, 2, "1_USER.csv", False), (None, b, 2, 1, "1_USER.csv", False),
    }


def test_a_withdrawal_deals_readings_out_once(spark, tmp_path, monkeypatch):
    store, plans = str(tmp_path / "store"), []
    old, new = (T(2025, 1, 1), "a", "1", "old.csv", "s1", 2025, 1), (T(2025, 1, 1), "a", "2", "new.csv", "s2", 2025, 1)
    st.write_store(spark.createDataFrame([old], STORE_SCHEMA), store)
    merge_into_store(spark, spark.createDataFrame([new], STORE_SCHEMA), store, "s2")
    write = st.write_months
    monkeypatch.setattr(st, "write_months", lambda rows, *rest: (plans.append(rows._jdf.queryExecution().executedPlan().toString()), write(rows, *rest)))
    withdraw_source_file(spark, store, "new.csv", run=1)
    assert plans[0].count("Exchange ") == 1
    assert [tuple(row) for row in st.read_store(spark, store).collect()] == [old]


def test_day_files_get_their_names_from_the_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(st, "move_path", None)  # moving each file from one place would take hours for many
    readings = spark.createDataFrame([(T(2025, 1, 1), "1<|>a<|>-", str(i), f"{i}/x_USER.csv", "s", 2025, 1) for i in range(50)], STORE_SCHEMA)
    write_day_files(readings, str(tmp_path / "days"))
    assert {path.name: path.read_text() for path in (tmp_path / "days").iterdir()} == {
        f"{i}%2Fx_USER.csv": f",1,\n,a,\n,-,\n2025/01/01 00:00:00,{i},\n" for i in range(50)
    }
    with pytest.raises(OSError, match="already holds"):
        write_day_files(readings, str(tmp_path / "days"))
