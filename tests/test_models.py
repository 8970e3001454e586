"""Per-channel models on series built by the tests, with known answers."""

import datetime as dt
import math
import random

from loglake.plans import store_reports as sr
from loglake.schema import STORE_SCHEMA

T0 = dt.datetime(2024, 5, 1)


def frame(spark, rows):
    return spark.createDataFrame(
        [(t, item, v, "f.csv", "2024-07-01T00:00:00", t.year if t else None, t.month if t else None) for t, item, v in rows],
        STORE_SCHEMA,
    )


def test_anomaly_scores_flag_planted_outliers(spark):
    rng = random.Random(1)
    # Readings made up for the test: noise around 50, two planted spikes, a null and a status text.
    rows = [(T0 + dt.timedelta(minutes=i), "p", f"{50 + rng.gauss(0, 1):.3f}") for i in range(500)]
    rows += [(T0 + dt.timedelta(days=1), "p", "80"), (T0 + dt.timedelta(days=2), "p", "5"), (T0 + dt.timedelta(days=3), "p", None)]
    rows += [(T0 + dt.timedelta(days=4), "p", "ERR")]
    got = {r["Time"]: r for r in sr.anomaly_scores(frame(spark, rows)).collect()}
    assert len(got) == 502
    assert got[T0 + dt.timedelta(days=1)]["is_anomaly"] and got[T0 + dt.timedelta(days=2)]["is_anomaly"]
    normal = [r for t, r in got.items() if t < T0 + dt.timedelta(days=1)]
    assert sum(r["is_anomaly"] for r in normal) <= 5
    assert abs(normal[0]["median"] - 50) < 0.2


def test_forecast_beats_the_flat_mean_on_held_out_day(spark):
    rng = random.Random(2)

    def level(h):
        return 20 + 10 * math.sin(2 * math.pi * h / 24)

    history = [
        (T0 + dt.timedelta(hours=h, minutes=m), "t", f"{level((h % 24)) + rng.gauss(0, 0.3):.3f}")
        for h in range(24 * 21)
        for m in (0, 20, 40)
    ]
    out = sr.hourly_forecast(frame(spark, history)).collect()
    assert len(out) == 24
    day = T0 + dt.timedelta(days=21)
    assert {r["hour"] for r in out} == {day + dt.timedelta(hours=h) for h in range(24)}
    err = sum(abs(r["forecast"] - level(r["hour"].hour)) for r in out) / 24
    flat = sum(abs(20 - level(h)) for h in range(24)) / 24
    assert err < 0.2 * flat


def test_profile_clusters_group_same_daily_shapes(spark):
    rows = []
    for item, scale, offset, shape in [("a1", 1, 0, 0), ("a2", 3, 100, 0), ("a3", 0.5, -5, 0), ("b1", 1, 0, 12), ("b2", 2, 40, 12), ("b3", 9, 1, 12)]:
        for d in range(5):
            for h in range(24):
                v = offset + scale * math.cos(2 * math.pi * (h - shape) / 24)
                rows.append((T0 + dt.timedelta(days=d, hours=h), item, f"{v:.4f}"))
    got = {r["Item"]: r["cluster"] for r in sr.profile_clusters(frame(spark, rows), k=2).collect()}
    assert got["a1"] == got["a2"] == got["a3"]
    assert got["b1"] == got["b2"] == got["b3"]
    assert got["a1"] != got["b1"]


def test_level_shift_is_found_on_its_day(spark):
    rng = random.Random(3)
    rows = []
    for d in range(60):
        base = 10 if d < 30 else 14
        for h in range(0, 24, 2):
            rows.append((T0 + dt.timedelta(days=d, hours=h), "s", f"{base + rng.gauss(0, 0.5):.3f}"))
    got = sr.level_shifts(frame(spark, rows)).collect()
    assert len(got) == 1
    assert abs((got[0]["day"] - (T0 + dt.timedelta(days=30)).date()).days) <= 1
    assert got[0]["mean_after"] - got[0]["mean_before"] > 3
