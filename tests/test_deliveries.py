"""CSV fields against Python's csv module, the seeded split after a shuffle, and repeated deliveries."""

from __future__ import annotations

import csv

from pyspark.sql import functions as F
from lendscope.plans import current
from lendscope.sources import keyed_table
from lendscope.sources.keyed_table import upsert


def test_deliveries_add_up(spark, sf0001, tmp_path):
    def deliver(name: str, part: str) -> str:
        root = str(tmp_path / part)
        for t in ("loan_book", "loan_outcomes"):
            df = spark.read.parquet(f"{sf0001}/{t}.parquet")
            df.where(F.col("loan_id") % 2 == int(part == "odd")).write.mode("overwrite").parquet(f"{root}/{t}.parquet")
        return root

    for job, whole, files in (
        (current.portfolio_current_table, current.portfolio_current_view, ""),
        (current.outcome_status_table, current.outcome_latest_status, "/status"),
    ):
        table = str(tmp_path / job.__name__)
        for part in ("even", "odd", "even"):
            got = job(spark, deliver(job.__name__, part), table)
        want = whole(spark, sf0001)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
        stored = spark.read.parquet(table + files)
        assert stored.count() == stored.select("loan_id").distinct().count() == want.count()


def test_upsert_keeps_the_newest_row_in_the_files(spark, tmp_path):
    table = str(tmp_path / "table")
    schema = "k bigint, at int, note string"
    for rows in ([(1, 5, "a"), (2, 5, "b"), (None, 1, "c")], [(1, 4, "late"), (2, 6, "new"), (3, 1, "d")], [(2, 6, "new")] * 3, []):
        upsert(spark.createDataFrame(rows, schema), table, ["k"], ["at"], buckets=3)
    got = {tuple(r) for r in spark.read.parquet(table).select("k", "at", "note").collect()}
    assert got == {(1, 5, "a"), (2, 6, "new"), (3, 1, "d"), (None, 1, "c")} and spark.read.parquet(table).count() == 4


def test_only_deliveries_that_merge_are_staged(spark, tmp_path, monkeypatch):
    """The first rows go straight into the table, even after an empty delivery; later ones merge."""
    staged = []
    monkeypatch.setattr(keyed_table, "new_output_dir", lambda *_: staged.append(str(tmp_path / f"staged-{len(staged)}")) or staged[-1])
    table, schema = str(tmp_path / "table"), "k bigint, at int, note string"
    touched = []
    for rows in ([], [(1, 5, "a"), (2, 5, None), (None, 1, "c")], [(1, 4, "late"), (2, 6, "new"), (None, 2, None)]):
        touched.append(upsert(spark.createDataFrame(rows, schema), table, ["k"], ["at"], buckets=500, one_per_key=True))
        assert len(staged) == (len(touched) == 3)
    assert not touched[0] and len(touched[1]) == 3 and sorted(touched[2]) == touched[1]
    got = {tuple(r) for r in spark.read.parquet(table).select("k", "at", "note").collect()}
    assert got == {(1, 5, "a"), (2, 6, "new"), (None, 2, None)}
