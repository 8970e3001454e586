"""Export-file reports against plain-Python answers over the same listing."""

import datetime as dt
import io
import re
import zipfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from loglake.plans import exports
from tests import brute_exports as brute

SCALES = ["sf0.001", "sf0.01", "odd"]
DAY = re.compile(r"^(\d{8})_([^_/]+)_USER\.csv$")


def listing(d):
    return pq.read_table(f"{d}/export_files.parquet").to_pylist()


def in_folder(path, folder, recursive=False):
    return path.startswith(folder) and len(path) > len(folder) and (recursive or "/" not in path[len(folder):])


def date8(s):
    try:
        return dt.date(int(s[:4]), int(s[4:6]), int(s[6:8]))
    except ValueError:
        return None


def zip_entries(content):
    try:
        return zipfile.ZipFile(io.BytesIO(content)).infolist()
    except zipfile.BadZipFile:
        return None


@pytest.mark.parametrize("scale", SCALES)
def test_discovery(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    rows = listing(d)
    def sel(p):
        return p.rsplit("/", 1)[-1].endswith(".csv") and "USER" in p.rsplit("/", 1)[-1]

    want = {(r["path"], r["path"].rsplit("/", 1)[-1], r["length"]) for r in rows if in_folder(r["path"], brute.FOLDER) and sel(r["path"])}
    assert {tuple(r) for r in exports.csv_discovery(spark, d).collect()} == want
    want_r = {
        (r["path"], r["path"].rsplit("/", 1)[-1], r["path"][len(brute.FOLDER):].count("/"), r["length"])
        for r in rows if in_folder(r["path"], brute.FOLDER, True) and sel(r["path"])
    }
    assert {tuple(r) for r in exports.recursive_csv_discovery(spark, d).collect()} == want_r


@pytest.mark.parametrize("scale", SCALES)
def test_archives(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    members, inventory, deep = set(), set(), set()
    for r in listing(d):
        name = r["path"].rsplit("/", 1)[-1]
        if not name.endswith(".zip"):
            continue
        infos = zip_entries(r["content"])
        counts = (len(infos or []), sum(1 for i in infos or [] if i.filename.endswith(".csv")))
        if in_folder(r["path"], "/landing/", True):
            deep.add((r["path"],) + counts)
        if not in_folder(r["path"], brute.FOLDER):
            continue
        inventory.add((r["path"],) + counts)
        for no, i in enumerate(infos or [], start=1):
            if i.filename.endswith(".csv") and "USER" in i.filename:
                members.add((r["path"], i.filename, no, i.filename.rsplit("/", 1)[-1], i.file_size))
    assert {tuple(r) for r in exports.archive_member_scan(spark, d).collect()} == members
    assert {tuple(r) for r in exports.archive_inventory(spark, d).collect()} == inventory
    assert {tuple(r) for r in exports.recursive_archive_inventory(spark, d).collect()} == deep


@pytest.mark.parametrize("scale", SCALES)
def test_missing_and_late_days(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    days = defaultdict(set)
    late = set()
    for r in listing(d):
        path, name = r["path"], r["path"].rsplit("/", 1)[-1]
        if not in_folder(path, brute.FOLDER):
            continue
        names = [name]
        if name.endswith(".zip"):
            names = [i.filename.rsplit("/", 1)[-1] for i in zip_entries(r["content"]) or []]
        for n in names:
            m = DAY.match(n)
            if m and date8(m.group(1)):
                days[m.group(2)].add(date8(m.group(1)))
        m = re.match(r"^(\d{8})_", name)
        if m and date8(m.group(1)):
            landed = r["modification_time"].astimezone(dt.timezone.utc).date()
            lag = (landed - date8(m.group(1))).days
            if lag > 7:
                late.add((path, date8(m.group(1)), landed, lag))
    missing = set()
    for logger, ds in days.items():
        lo, hi = min(ds), max(ds)
        day = lo + dt.timedelta(days=1)
        while day < hi:
            if day not in ds:
                missing.add((logger, day))
            day += dt.timedelta(days=1)
    assert {tuple(r) for r in exports.missing_export_days(spark, d).collect()} == missing
    assert {tuple(r) for r in exports.late_file_arrivals(spark, d).collect()} == late


@pytest.mark.parametrize("scale", SCALES)
def test_malformed_times(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    want = set()
    for r in listing(d):
        path, name = r["path"], r["path"].rsplit("/", 1)[-1]
        if not in_folder(path, "/landing/", True):
            continue
        units = []
        if name.endswith(".csv"):
            units = [(None, r["content"])]
        elif name.endswith(".zip"):
            zf = None
            try:
                zf = zipfile.ZipFile(io.BytesIO(r["content"]))
            except zipfile.BadZipFile:
                pass
            units = [(i.filename, zf.read(i)) for i in (zf.infolist() if zf else []) if i.filename.endswith(".csv")]
        for member, content in units:
            enc, text = brute.decode(content)
            if enc is None:
                continue
            _, _, lines = brute.header_keys(text)
            for i, ln in enumerate(lines):
                if i >= 3 and ln != "":
                    t = brute.cells(ln)[0]
                    if t != "" and brute.parse_time(t) == "bad":
                        want.add((path, member, i + 1, t))
    assert {tuple(r) for r in exports.malformed_time_report(spark, d).collect()} == want


@pytest.mark.parametrize("scale", SCALES)
def test_cross_file_conflicts(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    rows = brute.readings(d, exports.RUN_AT)
    by_key = defaultdict(list)
    for r in rows:
        by_key[(brute.parse_time(r["Time"]), r["Item"])].append(r)
    want = set()
    for k, rs in by_key.items():
        files = {(r["path"], r["member"]) for r in rs}
        if len(files) < 2:
            continue
        first = min(rs, key=lambda r: (0 if r["origin"] == "loose" else 1, r["path"], r["member_no"] or 0, r["line_no"]))
        origins = {r["origin"] for r in rs}
        want.add(k + (len(files), len({r["Value"] for r in rs}), first["source_file"], origins == {"loose", "member"}))
    assert {tuple(r) for r in exports.cross_file_conflicts(spark, d).collect()} == want


@pytest.mark.parametrize("scale", SCALES)
def test_value_types(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    groups = defaultdict(list)
    for r in brute.readings(d, exports.RUN_AT):
        groups[(r["path"], r["member"], r["Item"])].append(r["Value"])
    want = set()
    for k, vs in groups.items():
        nn = [v for v in vs if v is not None]
        if not nn:
            t = "empty"
        elif all(re.match(r"^-?\d+$", v) and -(2**63) <= int(v) < 2**63 for v in nn):
            t = "integer"
        elif all(re.match(r"^[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?$", v) for v in nn):
            t = "double"
        else:
            t = "string"
        want.add(k + (t, len(nn)))
    assert {tuple(r) for r in exports.value_type_inference(spark, d).collect()} == want


@pytest.mark.parametrize("scale", SCALES)
def test_layout_changes(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    per_logger = defaultdict(list)
    for s in brute.sources(d):
        origin, path, member, _, name, enc, text = s
        m = DAY.match(name)
        if origin != "loose" or enc is None or not m:
            continue
        keys, _, _ = brute.header_keys(text)
        per_logger[m.group(2)].append((m.group(1), path, set(keys)))
    want = set()
    for logger, files in per_logger.items():
        files.sort()
        for (_, prev_path, prev), (_, path, cur) in zip(files, files[1:]):
            if cur != prev:
                want.add((logger, path, prev_path, tuple(sorted(cur - prev)), tuple(sorted(prev - cur))))
    got = {(r[0], r[1], r[2], tuple(r[3]), tuple(r[4])) for r in exports.header_layout_changes(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("table", ["export_files", "export_arrivals"])
def test_first_faults(spark, data_root, table):
    d = f"{data_root}/sf0.01"
    found = exports.preflight(spark.read.parquet(f"{d}/{table}.parquet")).select("path", "member", "reason", "first_line")
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, brute.faults(d, table)))
