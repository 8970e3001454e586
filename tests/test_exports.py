"""Export-file plans against a plain-Python reading of the same files."""

from collections import Counter

import pytest

from loglake.plans import exports
from loglake.plans.ingest import LoadOptions, read_export_batch
from loglake.sources.tables import read_table
from tests import brute_exports as brute

RUN_AT = exports.RUN_AT
SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_export_to_readings(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    got = Counter(tuple(r) for r in exports.export_to_readings(spark, d).collect())
    want = Counter(
        (r["path"], r["member"], r["line_no"], r["Time"], r["Item"], r["Value"], r["source_file"], r["created_at"])
        for r in brute.readings(d, RUN_AT)
    )
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("keep", ["first", "last"])
def test_read_export_batch(spark, data_root, scale, keep):
    d = f"{data_root}/{scale}"
    files = read_table(spark, d, "export_files")
    got = Counter(tuple(r) for r in read_export_batch(files, RUN_AT, LoadOptions(keep=keep)).collect())
    assert got == Counter(brute.batch(d, RUN_AT, keep))


@pytest.mark.parametrize("scale", SCALES)
def test_drop_last_if_unnamed(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    got = Counter(tuple(r) for r in exports.ingest_drop_last_if_unnamed(spark, d).collect())
    assert got == Counter(brute.batch(d, RUN_AT, "first", "if_unnamed"))


@pytest.mark.parametrize("scale", SCALES)
def test_encodings_and_rejects(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    want = {(s[1], s[2]): s[5] for s in brute.sources(d)}
    got = {(r["path"], r["member"]): r["encoding"] for r in exports.encoding_detection(spark, d).collect()}
    assert got == want
    rejected = {(r["path"], r["member"]) for r in exports.rejected_files(spark, d).collect()}
    assert rejected == {k for k, v in want.items() if v is None}


@pytest.mark.parametrize("scale", SCALES)
def test_header_keys(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    want = set()
    for s in brute.sources(d):
        if s[5] is None:
            continue
        keys, _, _ = brute.header_keys(s[6])
        want |= {(s[1], s[2], p + 1, k) for p, k in enumerate(keys)}
    got = {(r["path"], r["member"], r["position"], r["key"]) for r in exports.header_keys(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_manifest_counts_agree_with_readings(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    per_file = Counter((r["path"], r["member"]) for r in brute.readings(d, RUN_AT))
    for r in exports.export_file_manifest(spark, d).collect():
        if r["status"] == "loaded":
            assert r["readings"] == per_file.get((r["path"], r["member"]), 0)
    summary = {r["metric"]: r["count"] for r in exports.run_summary(spark, d).collect()}
    assert summary["rows_read"] == sum(per_file.values())
    assert summary["rows_kept"] == len(brute.batch(d, RUN_AT))
