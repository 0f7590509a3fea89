"""Checks, merges and histograms on small exports made up for these tests."""

from __future__ import annotations

import datetime as dt

from claimflow.operators.profile import histogram
from claimflow.session import work_path
from claimflow.sources.exports import VersionedTable, validate_export

EXPORT = "claim_ref string, client_code string, qualified_on string, amount_requested string, justified int, family string"


def test_repeated_and_failing_rows_are_quarantined_once(spark):
    good, bad = ("A", "123456789", "2025-01-02", "12,50", 1, "x"), ("B", "12", None, "12,50", 1, "x")
    once = ("C", "123456789", "2025-01-02", "7", 0, "x")
    out = work_path(spark, "quarantine", fresh=True)
    report = validate_export(spark.createDataFrame([good, bad, good, good, once, bad], EXPORT), "t", out).collect()
    assert {r.rows for r in report} == {6}
    assert {r.check_name: r.failing for r in report if r.failing} == {
        "client_code_invalid": 2, "qualified_on_invalid": 2, "duplicate_row": 3}
    rows = {r.claim_ref: (r.failed_checks, r.times_seen) for r in spark.read.parquet(out).collect()}
    assert rows == {"A": (["duplicate_row"], 3), "B": (["client_code_invalid", "qualified_on_invalid", "duplicate_row"], 2)}


def test_an_empty_export_has_no_failures(spark):
    report = validate_export(spark.createDataFrame([], EXPORT), "t").collect()
    assert len(report) == 7 and {(r.failing, r.rows) for r in report} == {(0, 0)}


def test_stored_rows_stay_on_equal_times(spark):
    day, later = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    schema = "claim_ref string, exported_at timestamp, side string"
    table = VersionedTable(spark, work_path(spark, "merge", fresh=True))
    table.create(spark.createDataFrame([(f"K{i}", day, "stored") for i in range(500)] + [("none", None, "stored")], schema))
    updates = [(f"K{i}", later if i % 5 == 0 else day, "new") for i in range(500)] + [("none", None, "new"), ("more", day, "new")]
    for _ in range(2):
        table.merge(spark.createDataFrame(updates, schema))
        rows = {r.claim_ref: r.side for r in table.read().collect()}
        assert rows == {f"K{i}": "stored" if i % 5 else "new" for i in range(500)} | {"none": "stored", "more": "new"}


def test_a_label_without_positive_amounts_has_empty_bins(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 3.0), (1, 5.0), (0, 0.0), (0, -2.0), (None, None)], "label int, amount double")
    rows = histogram(df, "amount", 4).collect()
    assert [(r.label, r.bin, r["count"]) for r in rows] == [
        *[("0", b, 0) for b in range(1, 5)], ("1", 1, 1), ("1", 2, 0), ("1", 3, 1), ("1", 4, 1), *[("none", b, 0) for b in range(1, 5)]]
    assert {(r.lower, r.upper) for r in rows if r.bin == 4} == {(4.0, 5.0)}
