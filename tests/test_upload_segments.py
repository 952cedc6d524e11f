"""Clusters of many uploaded files at once: each file's result is a k-means solution of that file alone."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from lendscope.plans import upload_segments

SCHEMA = "file_path string, line_no bigint, line string"


def file_of(path, header, rows):
    return [(path, i + 1, line) for i, line in enumerate([header, *rows])]


def standard(columns):
    """Values filled with their median and standardised by population deviation."""
    out = []
    for column in columns:
        known = [v for v in column if v is not None]
        filled = np.array([np.median(known) if v is None and known else v or 0 for v in column], float)
        out.append((filled - filled.mean()) / (filled.std() or 1))
    return np.stack(out, axis=1)


def test_each_file_is_clustered_on_its_own(spark, tmp_path):
    rng = random.Random(3)
    usual = [(round(rng.random(), 2), rng.choice([20, 21, 90]) * 1000, rng.choice([None, 7.5, 11.0]), rng.randrange(2)) for _ in range(80)]
    other = [(rng.randrange(9), rng.choice([1, 50]), rng.randrange(2)) for _ in range(40)]
    lines = file_of("d/a.csv", "loan_percent_income,person_income,loan_int_rate,note,loan_status",
                    [f"{a},{b},{'' if c is None else c},x,{y}" for a, b, c, y in usual])
    lines += file_of("d/b.csv", "points,loan_status,person_income", [f"{a},{y},{b}" for a, b, y in other])
    lines += file_of("d/few.csv", "person_income,loan_status", [f"{i},{i % 2}" for i in range(9)])
    lines += file_of("d/short.csv", "points,person_income,loan_status", ["1,2,0", "2,3,1", "4,5,1"])
    lines += file_of("d/same.csv", "points,person_income,loan_status", [f"1,2,{i % 2}" for i in range(6)])
    lines += file_of("d/batch.csv", "person_income,points", ["1,2", "2,3"])
    got = upload_segments.segment_files(spark.createDataFrame(lines, SCHEMA), str(tmp_path)).collect()
    clusters = {path: sorted((r for r in got if r.file_path == path), key=lambda r: r.cluster) for path in {r.file_path for r in got}}
    assert set(clusters) == {"d/a.csv", "d/b.csv", "d/same.csv"}
    assert clusters["d/a.csv"][0].features == ["loan_percent_income", "person_income", "loan_int_rate"]
    assert clusters["d/b.csv"][0].features == ["points", "person_income"]
    assert [(r.size, r.center) for r in clusters["d/same.csv"]] == [(6, [0.0, 0.0])]
    for path, rows in (("d/a.csv", standard(list(zip(*usual))[:3])), ("d/b.csv", standard(list(zip(*other))[:2]))):
        centres = np.array([r.center for r in clusters[path]])
        nearest = ((rows[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        assert [r.size for r in clusters[path]] == np.bincount(nearest).tolist() and len(centres) == 3
        assert np.allclose([rows[nearest == j].mean(axis=0) for j in range(3)], centres, atol=1e-6)
        assert [list(c) for c in centres] == sorted(list(c) for c in centres)
    reasons = {r.file_path: r.reason for r in spark.read.option("header", True).csv(f"{tmp_path}/not_clustered").collect()}
    assert reasons == {"d/few.csv": "too_few_features", "d/short.csv": "too_few_rows", "d/batch.csv": "missing_target"}
    layouts = [p for p in (tmp_path / "segmented").iterdir()]
    exported = [spark.read.option("header", True).csv(str(p)) for p in layouts]
    counts = {}
    for table in exported:
        assert table.columns[-2] == "borrower_cluster"
        counts |= {(r[0], int(r[1])): r[2] for r in table.groupBy("file_path", "borrower_cluster").count().collect()}
    assert counts == {(r.file_path, r.cluster): r["size"] for r in got}
