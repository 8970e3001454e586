"""The partitioned store: upsert rules, month-scoped rewrites, restarts and failures."""

import datetime as dt
import io
import os
import random
import shutil
import zipfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types

from loglake.operators import store as st
from loglake.operators.normalize import sorted_with_position
from loglake.plans.ingest import (
    LoadOptions, ingest, ingest_new_files, merge_into_store, read_export_batch, stage_merge, withdraw_source_file,
)
from loglake.plans.store_reports import history_of, item_month_stats, read_monthly_stats, refresh_monthly_stats
from loglake.schema import STORE_SCHEMA
from loglake.sources.files import list_files

T = dt.datetime
T_SCHEMA = types.StructType([*STORE_SCHEMA, types.StructField("turn", types.IntegerType())])


def rows(spark, data):
    return spark.createDataFrame(data, STORE_SCHEMA)


def snapshot(folder):
    out = {}
    for root, _, files in os.walk(folder):
        if "/_runs" in root:
            continue
        for f in files:
            p = os.path.join(root, f)
            out[os.path.relpath(p, folder)] = os.stat(p).st_mtime_ns
    return out


def as_set(df):
    return {tuple(r) for r in df.collect()}


STORE_ROWS = [
    (T(2024, 1, 1, 0, 0, 1), "a", "1.0", "f1.csv", "2024-02-01T00:00:00", 2024, 1),
    (T(2024, 1, 1, 0, 0, 2), "a", "2.0", "f1.csv", "2024-02-01T00:00:00", 2024, 1),
    (T(2024, 1, 1, 0, 0, 3), "a", "3.0", "f1.csv", "2024-02-01T00:00:00", 2024, 1),
    (T(2024, 2, 1, 0, 0, 1), "a", "4.0", "f2.csv", "2024-03-01T00:00:00", 2024, 2),
    (None, "a", "5.0", "f2.csv", "2024-03-01T00:00:00", None, None),
]


@pytest.fixture
def store(spark, tmp_path):
    path = str(tmp_path / "store")
    st.write_store(rows(spark, STORE_ROWS), path)
    return path


def test_upsert_rules(spark, store):
    batch = rows(spark, [
        (T(2024, 1, 1, 0, 0, 1), "a", "9.0", "g.csv", "2024-06-01T00:00:00", 2024, 1),   # changed
        (T(2024, 1, 1, 0, 0, 2), "a", None, "g.csv", "2024-06-01T00:00:00", 2024, 1),    # nulled
        (T(2024, 1, 1, 0, 0, 9), "a", "7.0", "g.csv", "2024-06-01T00:00:00", 2024, 1),   # inserted
        (None, "a", "6.0", "g.csv", "2024-06-01T00:00:00", None, None),                  # null-time key replaced
    ])
    merge_into_store(spark, batch, store, "run-1")
    got = as_set(st.read_store(spark, store))
    assert (T(2024, 1, 1, 0, 0, 1), "a", "9.0", "g.csv", "2024-06-01T00:00:00", 2024, 1) in got
    assert (T(2024, 1, 1, 0, 0, 2), "a", None, "g.csv", "2024-06-01T00:00:00", 2024, 1) in got
    assert (T(2024, 1, 1, 0, 0, 3), "a", "3.0", "f1.csv", "2024-02-01T00:00:00", 2024, 1) in got
    assert (T(2024, 1, 1, 0, 0, 9), "a", "7.0", "g.csv", "2024-06-01T00:00:00", 2024, 1) in got
    assert (None, "a", "6.0", "g.csv", "2024-06-01T00:00:00", None, None) in got
    assert len(got) == 6


def test_stamp_order_is_textual_and_batch_wins_ties(spark, store):
    batch = rows(spark, [
        (T(2024, 1, 1, 0, 0, 1), "a", "old", "g.csv", "2024-01-15T00:00:00", 2024, 1),       # older stamp loses
        (T(2024, 1, 1, 0, 0, 2), "a", "tie", "g.csv", "2024-02-01T00:00:00", 2024, 1),       # equal stamp wins
        (T(2024, 1, 1, 0, 0, 3), "a", "frac", "g.csv", "2024-02-01T00:00:00.5", 2024, 1),    # longer text sorts after
    ])
    merge_into_store(spark, batch, store, "run-2")
    got = {(r["Time"], r["Value"]) for r in st.read_store(spark, store).collect()}
    assert (T(2024, 1, 1, 0, 0, 1), "1.0") in got
    assert (T(2024, 1, 1, 0, 0, 2), "tie") in got
    assert (T(2024, 1, 1, 0, 0, 3), "frac") in got


def test_only_touched_months_are_rewritten(spark, store):
    before = snapshot(store)
    batch = rows(spark, [(T(2024, 2, 1, 0, 0, 1), "a", "8.0", "g.csv", "2024-06-01T00:00:00", 2024, 2)])
    months = merge_into_store(spark, batch, store, "run-3")
    assert months == ["year=2024/month=2"]
    after = snapshot(store)
    jan = {k: v for k, v in before.items() if k.startswith("year=2024/month=1/")}
    assert jan and all(after.get(k) == v for k, v in jan.items())
    nulls = {k: v for k, v in before.items() if "HIVE_DEFAULT" in k}
    assert nulls and all(after.get(k) == v for k, v in nulls.items())
    written = {os.path.dirname(k).split("/", 2)[2] for k in after if k.startswith("_months/") and k.endswith(".parquet")}
    assert written == {"year=2024/month=2"}


def test_interrupted_run_is_done_again_by_a_restart(spark, store):
    batch = rows(spark, [
        (T(2024, 1, 1, 0, 0, 1), "a", "x", "g.csv", "2024-06-01T00:00:00", 2024, 1),
        (T(2024, 2, 1, 0, 0, 1), "a", "y", "g.csv", "2024-06-01T00:00:00", 2024, 2),
        (T(2024, 3, 1, 0, 0, 1), "a", "z", "g.csv", "2024-06-01T00:00:00", 2024, 3),
    ])
    before = as_set(st.read_store(spark, store))
    assert stage_merge(spark, batch, store)  # the first run stops when all its months are written
    assert as_set(st.read_store(spark, store)) == before
    other = (T(2024, 2, 1, 0, 0, 30), "b", "5.0", "h.csv", "2024-07-01T00:00:00", 2024, 2)
    merge_into_store(spark, rows(spark, [other]), store, "run-5")
    assert len(merge_into_store(spark, batch, store, "run-4")) == 3
    wanted = {r for r in before if r[:2] not in {(b["Time"], b["Item"]) for b in batch.collect()}} | as_set(batch) | {other}
    assert as_set(st.read_store(spark, store)) == wanted


def test_readers_see_the_store_before_or_after_a_run(spark, store):
    """Readers that start at each step of two runs and read on after them."""
    def batch(value):
        return rows(spark, [(T(2024, m, 1, 0, 0, 1), "a", value, "g.csv", "2024-06-01T00:00:00", 2024, m) for m in (1, 2, 3)])

    states, readers = [as_set(st.read_store(spark, store))], [(0, st.read_store(spark, store))]
    for value in ("x", "y"):
        run = stage_merge(spark, batch(value), store)
        readers.append((len(states) - 1, st.read_store(spark, store)))
        st.commit(spark, store, run, "s", [])
        states.append(as_set(st.read_store(spark, store)))
        readers.append((len(states) - 1, st.read_store(spark, store)))
    assert [as_set(reader) for _, reader in readers] == [states[i] for i, _ in readers]
    assert [as_set(st.read_store(spark, store, run=i)) for i in range(3)] == states and len(set(map(frozenset, states))) == 3
    old = st.unused_folders(spark, store)
    assert all(os.path.isdir(folder) for folder in old) and {folder[len(store) + 1 :].split("/")[0] for folder in old} == {"year=2024", "_months", "_versions"}
    for folder in old:
        shutil.rmtree(folder)
    assert as_set(st.read_store(spark, store)) == states[-1]


def test_two_writers_do_not_replace_each_other(spark, store, monkeypatch):
    batch = rows(spark, [(T(2024, 1, 1), "b", "1", "g.csv", "s", 2024, 1)])
    before = st.state_of(spark, store)
    merge_into_store(spark, batch, store, "s")
    monkeypatch.setattr(st, "last_number", lambda *_: before.number)
    with pytest.raises(OSError, match="another run"):
        merge_into_store(spark, batch, store, "s")


def test_withdrawal_equals_a_history_without_the_file(spark, tmp_path):
    """Three batches with repeated keys, then files taken back from the first two, against batches that never held them."""
    draw = random.Random(4)

    def deliver(run):
        found = [(draw.randrange(12), draw.choice("ab"), draw.choice(["f.csv", "g.csv", None]), draw.choice(["s1", "s2"])) for _ in range(30)]
        return [
            (T(2024, 1 + t % 3, 1) if t else None, item, f"{run}-{i}", file, stamp, 2024 if t else None, 1 + t % 3 if t else None, i)
            for i, (t, item, file, stamp) in enumerate(found)
        ]

    def merge(data, path):
        batch = spark.createDataFrame(data, T_SCHEMA)
        turn = F.row_number().over(Window.partitionBy("Time", "Item").orderBy("turn"))
        merge_into_store(spark, batch.withColumn("turn", turn), path, "s")

    batches = [deliver(run) for run in range(3)]
    got, want = str(tmp_path / "got"), str(tmp_path / "want")
    for path in (got, want):
        st.write_store(rows(spark, [(T(2024, 1, 1), "a", "old", "f.csv", "s1", 2024, 1), (T(2024, 2, 1), "a", "old", "f.csv", "s3", 2024, 2)]), path)
    for data in batches:
        merge(data, got)
    withdraw_source_file(spark, got, "f.csv", run=1)
    withdraw_source_file(spark, got, "g.csv", run=2)
    assert withdraw_source_file(spark, got, "never.csv", run=1) == []
    for data, file in zip(batches, ["f.csv", "g.csv", "-"]):
        merge([row for row in data if row[3] != file], want)
    assert as_set(st.read_store(spark, got)) == as_set(st.read_store(spark, want))


def test_statistics_follow_the_store(spark, store, tmp_path):
    table = str(tmp_path / "statistics")
    assert len(refresh_monthly_stats(spark, store, table)) == 3
    assert refresh_monthly_stats(spark, store, table) == []
    merge_into_store(spark, rows(spark, [(T(2024, 2, 2), "b", "7", "g.csv", "s", 2024, 2)]), store, "s")
    merge_into_store(spark, rows(spark, [(T(2024, 4, 2), "b", "x", "g.csv", "s", 2024, 4)]), store, "s")
    assert refresh_monthly_stats(spark, store, table) == ["year=2024/month=2", "year=2024/month=4"]
    assert as_set(read_monthly_stats(spark, table)) == as_set(item_month_stats(st.read_store(spark, store)))


def test_channel_history_skips_parts_without_the_channel(spark, tmp_path):
    path = str(tmp_path / "store")
    data = [(T(2024, m, 1, 0, i // 60, i % 60), f"{m}-{i % 5}", "1", "f", "s", 2024, m) for m in (1, 2, 3) for i in range(900)]
    st.write_store(rows(spark, data), path)
    found = history_of(st.read_store(spark, path), ["2-1", "2-1", "none"])
    assert len(found.collect()) == 180
    plan = found._jdf.queryExecution().executedPlan()
    scans = plan.collectLeaves()
    read = sum(scans.apply(i).metrics().apply("numOutputRows").value() for i in range(scans.size()))
    assert 180 <= read <= 900  # the other months' rows were never read


def test_empty_batch_leaves_store_alone(spark, store):
    before = snapshot(store)
    assert merge_into_store(spark, rows(spark, []), store, "run-5") == []
    assert snapshot(store) == before
    assert st.state_of(spark, store).number == 0


def test_compaction_keeps_rows(spark, tmp_path):
    path = str(tmp_path / "many")
    df = rows(spark, [(T(2024, 1 + i % 3, 1 + i % 20, 0, 0, i % 60), f"i{i % 7}", str(i), "f", "2024-05-01T00:00:00", 2024, 1 + i % 3) for i in range(300)]).dropDuplicates(["Time", "Item"])
    st.write_partitioned(st.layout_for_write(df), path, max_records_per_file=10)
    before = as_set(st.read_store(spark, path))
    n_before = len(st.read_store(spark, path).inputFiles())
    assert len(st.compact(spark, path)) == 3
    assert as_set(st.read_store(spark, path)) == before
    after = snapshot(path)
    assert len(st.read_store(spark, path).inputFiles()) <= 3 < n_before
    # A compact store is left alone.
    assert st.compact(spark, path) == []
    assert snapshot(path) == after


def test_positions_are_a_dense_ranking(spark):
    df = rows(spark, [(T(2024, 1, 1, 0, 0, s), f"i{s % 3}", None, "f", "s", 2024, 1) for s in range(50)] + [(None, "z", None, "f", "s", None, None)])
    pos = sorted_with_position(df.repartition(5)).orderBy("position").collect()
    assert [r["position"] for r in pos] == list(range(1, 52))
    assert pos[0]["Time"] is None
    assert all(pos[i]["Time"] < pos[i + 1]["Time"] for i in range(1, 50))


# ------------------------------------------------------------------ whole job over a real folder

# Channel names and values below are made up for the test.
USER_UTF8 = "﻿Time,1001,1002,,1007\n,身長,体重,,視力\n,cm,kg,-,\n2025/03/22 13:00:01,1.5,60,,0.8\n2025/3/22 13:0:2,1.6,,,0.9\n\n"
USER_SJIS = ",1001,1002,\r\n,身長,体重,\r\n,cm,kg,-\r\n2025/03/22 13:00:01,9.9,99,,\r\n2025/03/22 13:00:03,1.7,61,,\r\n"
CP932 = ",1001\r\n,身長①\r\n,cm\r\n2025/03/22 13:00:04,2.0,\r\n"


def write_inbox(folder):
    os.makedirs(folder + "/old", exist_ok=True)
    with open(folder + "/20250322_USER.csv", "w", encoding="utf-8", newline="") as f:
        f.write(USER_UTF8)
    with open(folder + "/20250323_USER.csv", "wb") as f:
        f.write(USER_SJIS.encode("shift_jis"))
    with open(folder + "/20250324_USER.csv", "wb") as f:
        f.write(CP932.encode("cp932"))
    with open(folder + "/20250325_USER.csv", "wb") as f:
        f.write(b",\x81 ,1\r\n,a,b\r\n,-,-\r\n2025/03/25 00:00:00,1,2\r\n")  # undecodable header bytes
    with open(folder + "/20250322_Cond.csv", "w") as f:
        f.write(",9\n,x\n,u\n2025/03/22 13:00:01,5,\n")
    with open(folder + "/old/20250318_USER.csv", "w") as f:
        f.write(",1\n,a\n,-\n2025/02/30 00:00:00,1,\n")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("USER/a.csv", ",1001\n,身長\n,cm\n2025/03/22 13:00:01,7.7,\n2025/03/22 13:00:05,8.8,\n")
        z.writestr("b.csv", ",1\n,a\n,-\n2025/03/22 13:00:01,1,\n")
        z.writestr("USER.txt", "not a csv")
        z.writestr("inner_USER.zip", b"PK")
    with open(folder + "/L0_202503.zip", "wb") as f:
        f.write(buf.getvalue())


def test_ingest_folder(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    write_inbox(inbox)
    store = str(tmp_path / "store")
    result = ingest(spark, inbox, store, run_at="2025-04-01T00:00:00.000000")
    got = {(r["Time"], r["Item"]): (r["Value"], r["source_file"]) for r in st.read_store(spark, store).collect()}

    def t(s):
        return T(2025, 3, 22, 13, 0, s)

    # UTF-8 file first (path order), unpadded time is the same key, last column dropped.
    assert got[(t(1), "1001<|>身長<|>cm")] == ("1.5", "20250322_USER.csv")
    assert got[(t(2), "1001<|>身長<|>cm")] == ("1.6", "20250322_USER.csv")
    assert got[(t(2), "1002<|>体重<|>kg")] == (None, "20250322_USER.csv")
    assert (t(1), "1007<|>視力<|>") not in got
    assert got[(t(1), "<|><|>-")] == (None, "20250322_USER.csv")
    # Shift-JIS with CRLF; the member of the archive loses to loose files but adds its own keys.
    assert got[(t(3), "1001<|>身長<|>cm")] == ("1.7", "20250323_USER.csv")
    assert got[(t(5), "1001<|>身長<|>cm")] == ("8.8", "a.csv")
    assert got[(T(2025, 3, 22, 13, 0, 4), "1001<|>身長①<|>cm")] == ("2.0", "20250324_USER.csv")
    assert not any(k[1].startswith("9<|>") or k[1].startswith("1<|>a") for k in got)
    assert result["months"] == ["year=2025/month=3"]
    summary = {r["metric"]: r["count"] for r in result["summary"].collect()}
    assert summary["files_skipped"] == 1
    assert summary["csv_files_matched"] == 4
    assert summary["members_matched"] == 1
    assert summary["archive_csv_members"] == 2


def test_malformed_time_fails_and_store_is_unchanged(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    write_inbox(inbox)
    store = str(tmp_path / "store")
    ingest(spark, inbox, store, run_at="2025-04-01T00:00:00.000000")
    before = snapshot(store)
    with open(inbox + "/20250326_USER.csv", "w") as f:
        f.write(",1\n,a\n,-\n2025/02/30 00:00:00,1,\n")
    with pytest.raises(Exception, match="malformed time"):
        ingest(spark, inbox, store, run_at="2025-04-02T00:00:00.000000")
    assert snapshot(store) == before


def test_recursive_option_reads_subfolders(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    write_inbox(inbox)
    files = list_files(spark, inbox)
    with pytest.raises(Exception, match="malformed time"):
        read_export_batch(files, "s", LoadOptions(folder=inbox, recursive=True)).collect()


def test_key_collision_is_reported_and_fails_the_load(spark, tmp_path):
    from loglake.plans.exports import build_header_keys
    from loglake.operators.headers import key_collisions

    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    # Header made up for the test: units a, a, a_1 under one id and name.
    with open(inbox + "/20250401_L1_USER.csv", "w") as f:
        f.write(",7,7,7,\n,x,x,x,\n,a,a,a_1,\n2025/04/01 00:00:00,1,2,3,\n")
    files = list_files(spark, inbox)
    opts = LoadOptions(folder=inbox)
    rows = [tuple(r) for r in key_collisions(build_header_keys(files, opts)).collect()]
    assert rows == [(inbox + "/20250401_L1_USER.csv", None, "7<|>x<|>a_1", [2, 3])]
    with pytest.raises(Exception, match="header keys collide.*20250401_L1_USER.csv"):
        read_export_batch(files, "s", opts).collect()


def test_command_line_entry(spark, tmp_path):
    from loglake.cli import main

    inbox = str(tmp_path / "inbox")
    write_inbox(inbox)
    store = str(tmp_path / "store")
    out = main(["--input", inbox, "--store", store, "--run-at", "2025-04-01T00:00:00.000000"])
    assert out["months"] == ["year=2025/month=3"]
    assert out["summary"]["rows_kept"] == st.read_store(spark, store).count()


def test_store_keeps_text_values(spark, tmp_path):
    with pytest.raises(ValueError, match="source text"):
        ingest(spark, str(tmp_path), str(tmp_path / "store"), options=LoadOptions(folder=str(tmp_path), value_type="double"))


def test_each_file_of_a_folder_is_loaded_once(spark, tmp_path):
    inbox, store = str(tmp_path / "inbox"), str(tmp_path / "store")
    write_inbox(inbox)
    first = ingest_new_files(spark, inbox, store, "2025-04-01T00:00:00")
    assert first["months"] == ["year=2025/month=3"]
    for name in os.listdir(inbox):  # a malformed time, made up for the test: opening one of the files again would fail
        if name.endswith("USER.csv"):
            with open(f"{inbox}/{name}", "w") as f:
                f.write(",1\n,a\n,-\n2025/02/30 00:00:00,1,\n")
    before = as_set(st.read_store(spark, store))
    assert ingest_new_files(spark, inbox, store, "2025-04-02T00:00:00")["months"] == []
    assert st.state_of(spark, store).number == 1
    for name, second in (("_x_USER.csv", 1), (".y_USER.csv", 2), ("z [1]{a}_USER.csv", 3)):
        with open(f"{inbox}/{name}", "w") as f:
            f.write(f",1\n,a\n,-\n2025/05/01 00:00:0{second},{second},\n")
    assert ingest_new_files(spark, inbox, store, "2025-04-03T00:00:00")["months"] == ["year=2025/month=5"]
    new = as_set(st.read_store(spark, store)) - before
    assert {(r[0].second, r[2], r[3]) for r in new} == {(1, "1", "_x_USER.csv"), (2, "2", ".y_USER.csv"), (3, "3", "z [1]{a}_USER.csv")}


def test_a_small_merge_writes_few_files(spark, tmp_path):
    path = str(tmp_path / "small")
    kept = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        month = [(T(2024, 1, 1 + i % 28, i // 3600, i // 60 % 60, i % 60), f"i{i}", "1", "f", "2024-05-01T00:00:00", 2024, 1) for i in range(5000)]
        merge_into_store(spark, rows(spark, month), path, "run")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", kept)
    assert len(st.read_store(spark, path).inputFiles()) <= 4
