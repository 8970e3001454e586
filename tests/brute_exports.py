"""A plain-Python reading of export files, written from the rules alone, to check the Spark plans."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import zipfile

import pyarrow.parquet as pq

FOLDER = "/landing/inbox/"
PATTERNS = ("USER",)
SEP = "<|>"
TIME_RE = re.compile(r"^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$")


def decode(data: bytes):
    for name, codec in (("utf8", "utf-8"), ("shift-jis", "shift_jis"), ("cp932", "cp932")):
        try:
            return name, data.decode(codec)
        except UnicodeDecodeError:
            pass
    return None, None


def parse_time(text):
    if text is None:
        return None
    m = TIME_RE.match(text)
    if not m:
        return "bad"
    y, mo, d, h, mi, s = map(int, m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return "bad"


def sources(data_dir: str, table: str = "export_files"):
    """(origin, path, member, member_no, source_file, encoding, text) for every selected file."""
    t = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    out = []
    for row in t:
        path = row["path"]
        if not path.startswith(FOLDER) or "/" in path[len(FOLDER):]:
            continue
        name = path.rsplit("/", 1)[-1]
        if name.endswith(".csv") and any(p in name for p in PATTERNS):
            enc, text = decode(row["content"])
            out.append(("loose", path, None, None, name, enc, text))
        elif name.endswith(".zip"):
            try:
                zf = zipfile.ZipFile(io.BytesIO(row["content"]))
            except zipfile.BadZipFile:
                out.append(("unread", path, None, None, name, None, None))
                continue
            for no, info in enumerate(zf.infolist(), start=1):
                if info.filename.endswith(".csv") and any(p in info.filename for p in PATTERNS):
                    enc, text = decode(zf.read(info))
                    out.append(("member", path, info.filename, no, info.filename.rsplit("/", 1)[-1], enc, text))
    return out


def header_keys(text: str):
    if text.startswith("\ufeff"):
        text = text[1:]
    lines = re.split(r"\r?\n", text)
    if len(lines) < 3:
        return [], 0, lines
    rows = [lines[i].strip().split(",") for i in range(3)]
    n = min(len(r) for r in rows)
    keys, seen = [], {SEP + "Time" + SEP: 1}
    for p in range(1, n):
        base = SEP.join([rows[0][p], rows[1][p], rows[2][p]])
        k = seen.get(base, 0)
        keys.append(base if k == 0 else f"{base}_{k}")
        seen[base] = k + 1
    return keys, n, lines


def cells(line: str):
    return next(csv.reader([line]))


def faults(data_dir: str, table: str):
    """(path, member, reason, line) of each file that a load would refuse, with its first fault."""
    out = set()
    for origin, path, member, _, _, enc, text in sources(data_dir, table):
        if enc is None:
            out.add((path, member, "archive" if origin == "unread" else "encoding", None))
            continue
        keys, _, lines = header_keys(text)
        if len(set(keys)) < len(keys):
            out.add((path, member, "header", None))
            continue
        body = [(i, cells(ln)) for i, ln in enumerate(lines, 1) if i > 3 and ln != ""]
        for i, c in body:
            wide = len(c) > len(body[0][1])
            if wide or parse_time(c[0] or None) == "bad":
                out.add((path, member, "width" if wide else "time", i))
                break
    return out


def readings(data_dir: str, run_at: str, drop_last: str = "always"):
    out = []
    for origin, path, member, member_no, source_file, enc, text in sources(data_dir):
        if enc is None:
            continue
        keys, n, lines = header_keys(text)
        body = [(i + 1, ln) for i, ln in enumerate(lines) if i >= 3 and ln != ""]
        if not body:
            continue
        width = len(cells(body[0][1]))
        hdr = [lines[i].strip().split(",") for i in range(2)]
        last = width - 2
        if drop_last == "if_unnamed":
            p = width - 1
            if p < n and not (hdr[0][p] == "" and hdr[1][p] == ""):
                last = p
        for line_no, ln in body:
            c = cells(ln)
            assert len(c) <= width, f"long line in {path}"
            c = c + [""] * (width - len(c))
            for p in range(1, last + 1):
                item = keys[p - 1] if p < n else f"column_{p + 1}"
                out.append(
                    dict(origin=origin, path=path, member=member, member_no=member_no, line_no=line_no,
                         Time=c[0] or None, Item=item, Value=c[p] or None, source_file=source_file, created_at=run_at)
                )
    return out


def batch(data_dir: str, run_at: str, keep: str = "first", drop_last: str = "always"):
    rows = readings(data_dir, run_at, drop_last)
    for r in rows:
        t = parse_time(r["Time"])
        assert t != "bad", r
        r["Time"] = t
    rows.sort(key=lambda r: (0 if r["origin"] == "loose" else 1, r["path"], r["member_no"] or 0, r["line_no"]),
              reverse=(keep == "last"))
    best = {}
    for r in rows:
        best.setdefault((r["Time"], r["Item"]), r)
    return [
        (r["Time"], r["Item"], r["Value"], r["source_file"], r["created_at"],
         r["Time"].year if r["Time"] else None, r["Time"].month if r["Time"] else None)
        for r in best.values()
    ]
