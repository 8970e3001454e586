"""Physical plans: pruning, pushdown, shared shuffles and what crosses into Python."""

import contextlib
import io
from loglake.operators.normalize import normalize_batch
from loglake.plans import store_reports as sr
from loglake.plans.ingest import read_export_batch
from loglake.sources.tables import read_table


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_batch_dedup_limits_before_the_shuffle(spark, data_root):
    files = read_table(spark, f"{data_root}/sf0.001", "export_files")
    p = plan(read_export_batch(files, "s"))
    assert p.count("WindowGroupLimit") >= 2
    assert "PushedFilters: [IsNotNull(path), StringStartsWith(path,/landing/inbox/)]" in p


def test_only_undecodable_bytes_reach_python(spark, data_root):
    files = read_table(spark, f"{data_root}/sf0.001", "export_files")
    p = plan(read_export_batch(files, "s"))
    udf_lines = [ln for ln in p.splitlines() if "fallback(" in ln]
    assert udf_lines and all("CASE WHEN NOT" in ln and "isValid" in ln for ln in udf_lines)
    # The decoder runs once per row, not again under a filter.
    assert len([ln for ln in p.splitlines() if ln.startswith("(") and "ArrowEvalPython" in ln]) == 1


def test_store_report_reads_only_needed_columns(spark, data_root):
    p = plan(sr.monthly_item_stats(spark, f"{data_root}/sf0.001"))
    schema = [ln for ln in p.splitlines() if ln.startswith("ReadSchema")][0]
    assert "source_file" not in schema and "created_at" not in schema and "Time" not in schema


def test_channel_scans_window_by_channel_and_day(spark, data_root):
    d = f"{data_root}/sf0.001"
    for df in (sr.forward_fill_readings(spark, d), sr.reading_gaps(spark, d), sr.stuck_value_runs(spark, d)):
        windows = [ln for ln in plan(df).splitlines() if ln.startswith("Arguments:") and "windowspecdefinition(" in ln]
        assert windows
        for ln in windows:
            # "Arguments: [functions], [partition keys], [order keys]"
            partition_keys, order_keys = ln.rsplit("], [", 2)[-2:]
            # Readings are windowed per (Item, day); a window per Item alone runs over the
            # one-row-per-day summary, ordered by day.
            assert "_seg" in partition_keys or order_keys.startswith("_seg")
