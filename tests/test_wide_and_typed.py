"""The wide table, channels with several names, and numeric batches, against plain-Python answers."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from loglake.plans import exports, merge_reports, store_reports
from tests import brute_exports as brute
from tests.test_reports import NUM, store_rows

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_wide_table_holds_every_reading(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    want = defaultdict(dict)
    for r in store_rows(d):
        if r["Time"] is not None:
            want[r["Time"]].setdefault(r["Item"], set()).add(r["Value"])
    got = store_reports.pivot_to_wide(spark, d).collect()
    assert len(got) == len(want)
    for r in got:
        cells = want[r["Time"]]
        assert set(r["readings"]) == set(cells)
        assert all(value in cells[item] for item, value in r["readings"].items())


@pytest.mark.parametrize("scale", SCALES)
def test_channels_with_several_names_or_units(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    batch = pq.read_table(f"{d}/batch_readings.parquet", columns=["Item"]).to_pylist()
    channels = defaultdict(set)
    for item in {r["Item"] for r in [*store_rows(d), *batch]}:
        channel, name, unit = item.split("<|>", 2)
        if channel:
            channels[channel].add((name, unit))
    want = {
        (channel, tuple(sorted({n for n, _ in pairs})), tuple(sorted({u for _, u in pairs})), len(pairs))
        for channel, pairs in channels.items()
        if len(pairs) > 1
    }
    got = merge_reports.channel_unit_conflicts(spark, d).collect()
    assert {(r["channel_id"], tuple(r["names"]), tuple(r["units"]), r["items"]) for r in got} == want
    assert len(got) == len(want)


@pytest.mark.parametrize("scale", SCALES)
def test_batch_with_numeric_values(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    want = {}
    for time, item, value, *rest in brute.batch(d, exports.RUN_AT):
        want[time, item] = (float(value) if value is not None and NUM.match(value) else None, *rest)
    got = exports.ingest_double_values(spark, d).collect()
    assert len(got) == len(want)
    for time, item, value, *rest in got:
        number, *others = want[time, item]
        assert rest == others
        assert value == number and (value is None or math.copysign(1, value) == math.copysign(1, number))
