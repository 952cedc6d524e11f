"""Removal of passages that repeat earlier text, line by line.

Each document is a sequence of line hashes. From every line, the fewest lines down
and up that hold at least ``min_words`` words form a run, and every run is hashed
whole. The smallest line hash of a run is its fingerprint; runs whose fingerprint
occurs once are set aside, and the others are compared by their whole hash. A run
that occurred earlier (in a document with a smaller id, or higher up in the same
document) is deleted; overlapping runs add up to the full repeated passage. A run that
overlaps its own first occurrence stays, so the first copy of a passage that repeats
itself remains whole.

Only whole lines count: a passage whose whole lines hold fewer than ``min_words``
words stays, even if words of a partly equal first or last line would complete it.

Everything is counted per fingerprint or run and looked up again, so common lines
never form pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lendscope.llm.storage import stored

_KEY = ["__doc", "__text_hash"]


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.withColumns({"__doc": F.col(f"`{id_col}`"), "__text_hash": F.xxhash64(F.col(f"`{text_col}`"))})


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line with words: its number, hash and number of words."""
    line = F.explode(F.filter(
        F.transform(F.split(F.col(f"`{text_col}`"), "\n"), lambda x, i: F.struct(
            i.alias("line"), F.xxhash64(F.trim(x)).alias("hash"), F.regexp_count(x, F.lit(r"\S+")).alias("words"),
        )),
        lambda x: x["words"] > 0,
    ))
    return _keyed(docs, id_col, text_col).select(*_KEY, line.alias("x")).select(*_KEY, "x.*").distinct()


def _run(window: WindowSpec) -> Column:
    """Fingerprint, content hash and extent of the lines in ``window``."""
    return F.struct(
        F.min("hash").over(window).alias("fingerprint"),
        F.xxhash64(F.collect_list("hash").over(window)).alias("content"),
        F.min("line").over(window).alias("first_line"),
        F.max("line").over(window).alias("last_line"),
    )


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """First and last line of each later repeated run: ``__doc`` (id), ``__text_hash``, ``first_line``, ``last_line``.

    Runs hold at least ``min_words`` words. Overlapping runs are listed singly.
    """
    in_order = Window.partitionBy(*_KEY).orderBy("line")
    lines = _lines(docs, id_col, text_col).withColumn("end", F.sum("words").over(in_order)).withColumn(
        "start", F.col("end") - F.col("words")
    )
    whole = Window.partitionBy(*_KEY)
    reach = min_words - 1
    down = Window.partitionBy(*_KEY).orderBy("start").rangeBetween(0, reach)
    up = Window.partitionBy(*_KEY).orderBy("end").rangeBetween(-reach, 0)
    runs = stored(
        lines.withColumn("total", F.max("end").over(whole))
        .select(*_KEY, F.array(
            F.when(F.col("total") - F.col("start") >= min_words, _run(down)),
            F.when(F.col("end") >= min_words, _run(up)),
        ).alias("runs"))
        .select(*_KEY, F.explode(F.array_distinct(F.array_compact("runs"))).alias("run"))
        .select(*_KEY, "run.*").distinct(),
        "runs",
    )
    # Both small sides are stored, so that the joins read plain tables and a frequent line or run can be split.
    shared = stored(runs.groupBy("fingerprint").count().where("count > 1").select("fingerprint"), "shared-fingerprints")
    matched = runs.join(shared, "fingerprint")
    place = F.struct("__doc", "__text_hash", "first_line", "last_line")
    firsts = stored(
        matched.groupBy("content").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "first-runs",
    )
    first = F.col("first")
    same_text = F.col("__doc").eqNullSafe(first["__doc"]) & F.col("__text_hash").eqNullSafe(first["__text_hash"])
    later = (place > first) & (~same_text | (F.col("first_line") > first["last_line"]))
    return matched.join(firsts, "content").where(later).select(*_KEY, "first_line", "last_line")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` with later repeated runs of lines taken out of their texts; all rows and columns stay.

    Shorter repeats stay, as do NULL and empty texts. Rows that repeat both id and
    text count as one document and are treated alike. A text that repeats earlier
    text throughout becomes empty.
    """
    deleted = repeated_runs(docs, id_col, text_col, min_words).groupBy(*_KEY).agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("first_line", "last_line")))).alias("__deleted")
    ).withColumnsRenamed({"__doc": "__in", "__text_hash": "__in_hash"})
    # The lines travel through the join as an array, so each can be picked by its number afterwards.
    source = _keyed(docs, id_col, text_col).withColumn(text_col, F.split(F.col(f"`{text_col}`"), "\n"))
    lines = F.col(f"`{text_col}`")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__deleted"))
    text = F.when(F.col("__deleted").isNull(), F.array_join(lines, "\n")).otherwise(
        F.array_join(F.transform(kept, lambda i: lines[i]), "\n")
    )
    same = F.col("__doc").eqNullSafe(F.col("__in")) & (F.col("__text_hash") == F.col("__in_hash"))
    return source.join(deleted.hint("shuffle_hash"), same, "left").withColumn(text_col, text).select(
        *(F.col(f"`{c}`") for c in docs.columns)
    )
