"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

Each block of vectors holds one sorted list per dimension. An anchor reads all lists
from the end that its own sign makes best, scores every vector it meets there in full,
and adds up the last values read: no vector further down can score more than this
threshold. It stops once the threshold lies below the last score that it still needs.

Anchors and vectors are dealt into blocks of bounded size, and every block of anchors
meets every block of vectors once, so neither side has to fit into one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.storage import stored

_FIRST_STEP = 32
_EXACT = 2**52
_LONG = 2**63


class SortedLists:
    """The vectors of a block with their order in each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0).T
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def search(self, anchor: np.ndarray, allowed: np.ndarray, least: list, most: list, k: int) -> tuple[list, int]:
        """For each window from ``least`` to ``most`` its ``k`` best ``(ids, scores)``, and how many vectors were scored.

        Only vectors marked in ``allowed`` count; ties go to smaller ids.
        """
        best = [(self.ids[:0], self.vectors[:0].sum(axis=1)) for _ in least]
        dims = np.flatnonzero(anchor != 0)
        rows, signs = len(self.ids), anchor[dims] > 0
        unseen = allowed.copy()
        depth, step, scored = 0, _FIRST_STEP, 0
        while depth < rows:
            end = min(depth + step, rows) if len(dims) else rows
            met = np.zeros(rows, bool)
            met[self.order[dims[signs], rows - end:rows - depth]] = True
            met[self.order[dims[~signs], depth:end]] = True
            fresh = np.flatnonzero(met & unseen if len(dims) else unseen)
            unseen[fresh] = False
            scores = self.vectors[fresh] @ anchor
            scored += len(fresh)
            last = np.where(signs, self.values[dims, rows - end], self.values[dims, end - 1])
            threshold = last @ anchor[dims]
            open_windows = False
            for i, (low, high) in enumerate(zip(least, most)):
                inside = (scores >= low) & (scores <= high)
                best[i] = _best(
                    np.concatenate([best[i][0], self.ids[fresh[inside]]]), np.concatenate([best[i][1], scores[inside]]), k
                )
                needed = best[i][1][-1] if len(best[i][1]) == k else low
                open_windows |= bool(threshold >= needed)
            if not open_windows:
                break
            depth, step = end, step * 2
        return best, scored


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        reached = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[reached], scores[reached]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.to_list(), dtype=float).reshape(len(vectors), -1)


def _exact(anchors: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both sides in a type that adds their products up without rounding."""
    if np.abs(anchors).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, vectors.shape[1]) < _EXACT:
        return anchors, vectors
    return tuple(np.array([[int(x) for x in row] for row in side], object).reshape(side.shape) for side in (anchors, vectors))


def _longs(scores: np.ndarray) -> list[int]:
    return [max(-_LONG, min(_LONG - 1, int(s))) for s in scores]


def _positives(k: int):
    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            vectors, others = _exact(_matrix(anchors["vector"]), _matrix(rows["vector"]))
            lists = SortedLists(rows["id"].to_numpy(), others)
            for anchor, vector in zip(anchors["id"], vectors):
                ((ids, scores),), _ = lists.search(vector, lists.ids != anchor, [-np.inf], [np.inf], k)
                found += [(anchor, i, s) for i, s in zip(ids, _longs(scores))]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])

    return search


def _negatives(k: int, least_percent: int):
    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            vectors, others = _exact(_matrix(anchors["vector"]), _matrix(rows["vector"]))
            lists, labels = SortedLists(rows["id"].to_numpy(), others), rows["label"].to_numpy()
            for anchor, label, vector, positives in zip(anchors["id"], anchors["label"], vectors, anchors["positives"]):
                most = [p["positive_score"] for p in positives]
                least = [-(-least_percent * score // 100) for score in most]  # rounded up, as scores are whole
                best, _ = lists.search(vector, (labels != label) & (lists.ids != anchor), least, most, k)
                for positive, (ids, scores) in zip(positives, best):
                    found += [(anchor, positive["positive_id"], i, positive["positive_score"], s) for i, s in zip(ids, _longs(scores))]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    return search


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: int = 256,
    block_rows: int = 16_384, anchor_rows: int = 65_536,
) -> DataFrame:
    """The best vectors of other labels that score close to, but not above, each positive of an anchor.

    Components become whole numbers, ``floor(scale * x)``, and scores are inner products
    of these, cut to 64 bits. An anchor's positives are its best rows of the same label;
    a negative scores at least ``least_percent`` percent of its positive and at most as
    much. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; ties go to smaller ids, and fewer rows give fewer matches.

    Rows with a NULL id, label, vector or component, or a component that is not finite,
    take no part. Only vectors of equal length are compared. Of several anchors with one
    id the smallest row counts; other repeated rows are matches of their own. An empty
    table gives no rows.
    """
    column = F.col(f"`{vector_col}`")
    ready = vectors.select(
        F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{label_col}`").cast("bigint").alias("label"),
        column.alias("raw"), is_anchor.alias("asks"),
    ).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("raw").isNotNull()
        & F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    ).select(
        "id", "label", "asks", F.size("raw").alias("length"),
        F.transform("raw", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
    )
    total, asking = ready.agg(F.count("*"), F.count_if("asks")).first()
    blocks, anchor_blocks = total // block_rows + 1, asking // anchor_rows + 1

    def every(name: str, count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    def one_of(name: str, count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(name)

    first = F.min(F.struct("label", "length", "vector")).alias("first")
    anchors = ready.where("asks").groupBy("id").agg(first).select("id", "first.*")
    rows = ready.select("id", "label", "length", "vector", one_of("block", blocks), every("asked", anchor_blocks))
    keys = ["length", "label", "asked", "block"]
    partial = anchors.select("*", one_of("asked", anchor_blocks), every("block", blocks)).groupBy(*keys).cogroup(
        rows.groupBy(*keys)
    ).applyInPandas(_positives(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    matched = best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    asked = stored(anchors.join(matched, "id"), "anchors")

    keys.remove("label")
    partial = asked.select("*", one_of("asked", anchor_blocks), every("block", blocks)).groupBy(*keys).cogroup(
        rows.groupBy(*keys)
    ).applyInPandas(
        _negatives(negatives, least_percent),
        "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint",
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
