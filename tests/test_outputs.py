"""Files that jobs write beside their results: typed uploads, row counts and the batch template."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendscope.plans import explorer, profiling
from lendscope.sources.csv_sink import read_csv


def test_filters_report_kept_and_total_rows(spark, sf0001, tmp_path):
    total = spark.read.parquet(f"{sf0001}/loan_book.parquet").count()
    for name, job in (("filter", explorer.filtered_portfolio), ("export", explorer.portfolio_explorer_export)):
        kept = job(spark, sf0001, str(tmp_path / name)).count()
        counts = spark.read.option("header", True).csv(str(tmp_path / name / "row_counts")).collect()
        assert [r.asDict() for r in counts] == [{"kept_rows": str(kept), "total_rows": str(total)}]
        assert 0 < kept < total


def test_batch_template_holds_the_typical_applicant(spark, sf0001, tmp_path):
    typical = profiling.input_defaults(spark, sf0001, str(tmp_path)).first().asDict()
    template = spark.read.option("header", True).csv(str(tmp_path / "batch_template")).collect()
    assert [{k: str(v) for k, v in typical.items()}] == [r.asDict() for r in template]


def test_cleaned_export_stays_small_when_a_long_note_fills_the_gaps(spark, tmp_path):
    # Made-up notes: two long ones that start alike, the larger one as frequent as the smaller.
    start = "called about the next instalment, " * 100
    notes = [start + "b", start + "a", start + "b", start + "a", "short"] + [None] * 2000
    rows = spark.createDataFrame(list(enumerate(notes)), "id int, note string").withColumn("kind", F.lit("x"))
    cleaned = explorer.explorer_export(rows, {"kind": ["x"]}, str(tmp_path))
    assert cleaned.where(F.col("note") == start + "a").count() == 2002
    exported = read_csv(spark, f"{tmp_path}/cleaned", cleaned.schema)
    assert exported.exceptAll(cleaned).isEmpty() and exported.count() == len(notes)
    assert sum(f.stat().st_size for f in (tmp_path / "cleaned").iterdir()) < 200_000
