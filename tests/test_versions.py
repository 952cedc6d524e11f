"""Latest-version reduction and status merging, including a very hot key."""

from __future__ import annotations

import datetime as dt

from lendscope.operators.versions import latest_by_key, latest_status, merge_latest


def test_latest_version_with_hot_key_and_redeliveries(spark):
    t0 = dt.datetime(2025, 1, 1)
    # Key 1 holds a third of the rows: many re-deliveries of three versions.
    rows = [(1, t0 + dt.timedelta(days=v % 3), f"v{v % 3}") for v in range(300)]
    rows += [(k, t0, "only") for k in range(2, 602)]
    df = spark.createDataFrame(rows, "k long, at timestamp, payload string").repartition(7)
    got = {r.k: (r.at, r.payload) for r in latest_by_key(df, ["k"], ["at"]).collect()}
    assert len(got) == 601
    assert got[1] == (t0 + dt.timedelta(days=2), "v2")


def test_older_update_changes_nothing(spark):
    t0 = dt.datetime(2025, 1, 1)
    stored = spark.createDataFrame([(1, t0 + dt.timedelta(days=5), "new")], "k long, at timestamp, payload string")
    late = spark.createDataFrame([(1, t0, "old"), (2, t0, "fresh")], "k long, at timestamp, payload string")
    got = {r.k: r.payload for r in merge_latest(stored, late, ["k"], ["at"]).collect()}
    assert got == {1: "new", 2: "fresh"}


def test_status_ignores_resent_reports_and_case(spark):
    t0 = dt.datetime(2025, 1, 1)
    reports = [
        (10, 1, " Current\t", t0, t0, "servicer_a"),
        (11, 1, "DEFAULT ", t0 + dt.timedelta(days=3), t0 + dt.timedelta(days=40), "collections"),
        (11, 1, "DEFAULT ", t0 + dt.timedelta(days=3), t0 + dt.timedelta(days=40), "collections"),
        (12, 1, "repaid", t0 + dt.timedelta(days=2), t0 + dt.timedelta(days=50), "manual"),
    ]
    df = spark.createDataFrame(
        reports, "event_id long, loan_id long, status_text string, reported_at timestamp, received_at timestamp, source string"
    )
    row = latest_status(df).first()
    assert (row.status, row.reports) == ("default", 3)
