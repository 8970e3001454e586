"""Approximate and iterative store reports against exact answers; day-segmented scans on crafted series."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from loglake.plans import batch_reports as br
from loglake.plans import store_reports as sr
from loglake.schema import STORE_SCHEMA

NUM = re.compile(r"^[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?$")


def store_rows(d):
    return pq.read_table(f"{d}/store_readings.parquet").to_pylist()


def numbers_by_item(d):
    out = defaultdict(list)
    for r in store_rows(d):
        v = r["Value"]
        if v is not None and NUM.match(v):
            out[r["Item"]].append(float(v))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantile_ranks(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    exact = numbers_by_item(d)
    got = {r["Item"]: r for r in sr.approx_value_quantiles(spark, d).collect()}
    assert set(got) == set(exact)
    for item, xs in exact.items():
        xs = sorted(xs)
        n = len(xs)
        assert got[item]["n"] == n
        tol = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[item][col]
            assert v in xs
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            target = math.ceil(q * n)
            assert min(abs(rk - target) for rk in ranks) <= tol


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_per_month(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    items, files, rows = defaultdict(set), defaultdict(set), Counter()
    for r in store_rows(d):
        k = (r["year"], r["month"])
        items[k].add(r["Item"])
        files[k].add(r["source_file"])
        rows[k] += 1
    got = {(r["year"], r["month"]): r for r in sr.approx_distinct_items_per_month(spark, d).collect()}
    assert set(got) == set(rows)
    for k, r in got.items():
        assert r["rows"] == rows[k]
        for est, exact in ((r["items"], len(items[k])), (r["files"], len(files[k]))):
            if exact <= 100:
                assert est == exact
            else:
                assert abs(est - exact) <= 0.05 * exact


def test_heavy_channels(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = Counter(r["Item"] for r in pq.read_table(f"{d}/batch_readings.parquet").to_pylist())
    n = sum(rows.values())
    got = {r["Item"]: r["est_rows"] for r in br.approx_heavy_channels(spark, d).collect()}
    assert {i for i, c in rows.items() if c > 0.01 * n} <= set(got)
    assert all(rows[i] >= 0.009 * n and abs(c - rows[i]) <= 0.001 * n for i, c in got.items())


def test_sample_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    per_item = Counter(r["Item"] for r in store_rows(d))
    s1 = sr.sample_readings_per_item(spark, d).collect()
    s2 = sr.sample_readings_per_item(spark, d).collect()
    assert sorted(map(tuple, s1), key=repr) == sorted(map(tuple, s2), key=repr)
    keys = [(r["Time"], r["Item"]) for r in s1]
    assert len(keys) == len(set(keys))
    k = Counter(r["Item"] for r in s1)
    f = 0.01
    for item, n in per_item.items():
        assert k[item] >= 1
        assert abs(k[item] - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def clip(xs, k=3.0):
    kept = np.array(xs)
    it = 0
    while True:
        it += 1
        m, s = kept.mean(), kept.std()
        keep = np.abs(kept - m) <= k * s
        if keep.all():
            return len(xs), len(kept), it, m, s
        kept = kept[keep]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sigma_clip(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    got = {r["Item"]: r for r in sr.sigma_clip_outliers(spark, d).collect()}
    for item, xs in numbers_by_item(d).items():
        n, kept, it, m, s = clip(xs)
        r = got[item]
        assert (r["n_total"], r["n_kept"], r["iterations"]) == (n, kept, it)
        assert r["n_removed"] == n - kept
        assert math.isclose(r["mean_value"], m, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r["sd_value"], s, rel_tol=1e-6, abs_tol=1e-9)


def test_sigma_clip_removes_planted_outliers(spark):
    # Values made up for the test: a tight cluster and two far points.
    rows = [(dt.datetime(2024, 1, 1, 0, 0, i), "c", str(10 + (i % 5) * 0.1), "f", "s", 2024, 1) for i in range(40)]
    rows += [(dt.datetime(2024, 1, 2), "c", "1000", "f", "s", 2024, 1), (dt.datetime(2024, 1, 3), "c", "-900", "f", "s", 2024, 1)]
    r = sr.sigma_clip(spark.createDataFrame(rows, STORE_SCHEMA)).first()
    assert r["n_removed"] == 2 and r["iterations"] >= 2


def series(spark):
    # A made-up channel 'a' spanning several days with nulls, and a second channel 'b'.
    T = dt.datetime
    data = [
        (T(2024, 1, 1, 23, 59, 58), "a", "1"),
        (T(2024, 1, 1, 23, 59, 59), "a", None),
        (T(2024, 1, 2, 0, 0, 0), "a", None),
        (T(2024, 1, 4, 12, 0, 0), "a", None),
        (T(2024, 1, 4, 12, 0, 1), "a", "2"),
        (T(2024, 1, 5, 0, 0, 0), "a", None),
        (T(2024, 1, 1, 0, 0, 0), "b", None),
        (T(2024, 1, 3, 0, 0, 0), "b", "x"),
    ]
    return spark.createDataFrame(data, "Time timestamp_ntz, Item string, Value string"), data


def test_stuck_runs_cross_days(spark):
    T = dt.datetime
    rows = [(T(2024, 1, d, 23, 0, 0), "a", "5", "f", "s", 2024, 1) for d in range(1, 8)]
    rows += [(T(2024, 1, 8, 1, 0, 0), "a", None, "f", "s", 2024, 1), (T(2024, 1, 9, 1, 0, 0), "a", "5", "f", "s", 2024, 1)]
    got = [tuple(r) for r in sr.stuck_runs(spark.createDataFrame(rows, STORE_SCHEMA), 5).collect()]
    assert got == [("a", T(2024, 1, 1, 23), T(2024, 1, 7, 23), "5", 7)]


def test_sigma_clip_with_infinite_values_keeps_every_channel(spark):
    # Values made up for the test: an overflowing number next to ordinary ones.
    rows = [(dt.datetime(2024, 1, 1, 0, 0, i), "c", v, "f", "s", 2024, 1) for i, v in enumerate(["1", "2", "1e999", "3"])]
    rows += [(dt.datetime(2024, 1, 1, 0, 0, 9), "d", "5", "f", "s", 2024, 1)]
    got = {r["Item"]: r for r in sr.sigma_clip(spark.createDataFrame(rows, STORE_SCHEMA)).collect()}
    assert set(got) == {"c", "d"}
    assert got["c"]["n_total"] == 4 and got["d"]["n_kept"] == 1
