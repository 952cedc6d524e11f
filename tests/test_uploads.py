"""Landing-zone CSV files: parsing, typing, validation, labels, conformance, export."""

from __future__ import annotations

import pytest


def lines_df(spark, files):
    rows = [(path, i, line) for path, text in files.items() for i, line in enumerate(text, start=1)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


# Made-up landing files for the tests.
FILES = {
    "landing/d1/a.csv": ["x,y,loan_status", '1,"a ""q"", b",good', "2,NA,bad", "", "3,c,good", "4"],
    "landing/d1/b.csv": ["x,loan_status", "1,1", "2,2,9"],
    "landing/d2/readme.txt": ["notes"],
    "landing/d2/c.csv": ["loan_status"],
    "landing/d3/credit_risk_dataset.csv": ["flag,loan_status", "True,false", "FALSE,true", "true,true"],
    "landing/d3/d.csv": ["v,loan_status", "1.5,Bad", "2e3,Good", ",Bad"],
}


def test_csv_sink_round_trips_awkward_text(spark, tmp_path):
    from lendscope.sources.csv_sink import round_trip

    # Made-up notes covering quotes, commas, tabs, line breaks, non-ASCII, empty and null.
    rows = [
        (1, 'said "call back", then left', 1.5),
        (2, " leading and trailing\t", float("nan")),
        (3, "two\nlines", None),
        (4, "revisión manual 通过", 0.1 + 0.2),
        (5, "", 2.0),
        (6, None, 3.0),
    ]
    df = spark.createDataFrame(rows, "id long, note string, x double")
    back = {r.id: (r.note, r.x) for r in round_trip(df, str(tmp_path / "out")).collect()}
    for i, note, x in rows:
        want_x = None if x is None or x != x else x
        assert back[i] == (note, want_x)
