"""Encoding of columns with very many levels, against counts made in Python."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendscope.operators import levels


def test_slots_follow_the_order_of_levels(spark):
    rows = [(i, f"z{i % 700:04}", None if i % 3 else "b") for i in range(2000)] + [(2000, None, None), (2001, "a.b", "")]
    df = spark.createDataFrame(rows, "id int, `post.code` string, kind string")
    index = levels.level_index(df, ["post.code", "kind"])
    want = {("post.code", v, i) for i, v in enumerate(sorted({r[1] for r in rows if r[1] is not None}))}
    want |= {("kind", v, i) for i, v in enumerate(sorted({r[2] for r in rows if r[2] is not None}))}
    assert {tuple(r) for r in index.collect()} == want
    new = spark.createDataFrame([(1, "z0003", "b"), (2, "unseen", ""), (3, None, None)], df.schema)
    got = {r["id"]: r["features"] for r in levels.encode_levels(new, index, ["post.code", "kind"]).collect()}
    assert [(v.size, v.indices.tolist(), v.values.tolist()) for _, v in sorted(got.items())] == [
        (703, [4, 702], [1.0, 1.0]), (703, [701], [1.0]), (703, [], []),
    ]


def test_a_table_without_levels(spark):
    df = spark.createDataFrame([(None,)], "kind string")
    index = levels.level_index(df, ["kind"])
    assert index.isEmpty()
    assert levels.encode_levels(df, index, ["kind"]).first()["features"].size == 0


def test_many_levels_encode_through_a_join(spark):
    df = spark.range(300_000).select(F.format_string("e%07d", "id").alias("employer"), "id")
    index = levels.level_index(df, ["employer"])
    wrong = levels.with_slots(df, index, {"employer": "slot"}).where("slot IS NULL OR slot != id")
    assert wrong.isEmpty() and levels.level_totals(index) == {"employer": 300_000}
