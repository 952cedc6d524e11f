"""k-means on many tables at once: each group of rows gets clusters of its own.

Rows carry a group key and the same number of feature columns; groups with fewer
features leave the last columns NULL. Every step is one pass over the rows of all
groups: statistics, seeding and each round are aggregates keyed by group, with partial
sums taken before the shuffle, so many small groups cost as little as one large one and
a group with a third of all rows spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.operators.segments import z_name
from lendscope.sources.tables import stored


def standardize_groups(rows: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """``rows`` plus ``__z0``.. : each feature median-filled and standardised within its group.

    A feature without any value in its group is filled with 0; a zero deviation is taken as 1.
    """
    values = [F.col(f"`{c}`") for c in features]
    facts = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.struct(
            F.coalesce(F.percentile(v, F.lit(0.5)), F.lit(0.0)).alias("fill"), F.count(v).alias("known"),
            F.coalesce(F.avg(v), F.lit(0.0)).alias("mean"), F.coalesce(F.var_pop(v), F.lit(0.0)).alias("variance"),
        ).alias(f"f{i}") for i, v in enumerate(values)],
    )
    scales = []
    for i in range(len(values)):
        f = {name: F.col(f"f{i}.{name}") for name in ("fill", "known", "mean", "variance")}
        share = f["known"] / F.col("n")
        mean = share * f["mean"] + (1 - share) * f["fill"]
        variance = share * (f["variance"] + (f["mean"] - mean) ** 2) + (1 - share) * (f["fill"] - mean) ** 2
        scales.append(F.struct(
            f["fill"].alias("fill"), mean.alias("mean"), F.when(variance > 0, F.sqrt(variance)).otherwise(1.0).alias("scale")
        ).alias(f"s{i}"))
    joined = rows.join(facts.select(key, *scales), key)
    standard = [
        ((F.coalesce(v, F.col(f"s{i}.fill")) - F.col(f"s{i}.mean")) / F.col(f"s{i}.scale")).alias(z_name(i))
        for i, v in enumerate(values)
    ]
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns], *standard)


def _distances(d: int, k: int) -> list[Column]:
    """Squared distance to each centre of the row's group, NULL where the group has fewer centres."""
    centres = F.col("centres")
    return [
        sum(((F.col(z_name(i)) - F.get(F.get(centres, F.lit(j)), F.lit(i))) ** 2 for i in range(d)), F.lit(0.0)) for j in range(k)
    ]


def assign_groups(rows: DataFrame, centres: DataFrame, key: str, d: int, k: int) -> DataFrame:
    """``rows`` with ``cluster``, the nearest centre of their group; ties go to the lower number."""
    joined = rows.join(centres, key)
    nearest = F.least(*_distances(d, k))
    cluster = F.coalesce(*[F.when(distance == nearest, F.lit(j)) for j, distance in enumerate(_distances(d, k))])
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns], cluster.alias("cluster"))


def _seeds(rows: DataFrame, key: str, row_key: Column, d: int, k: int, seed: int) -> DataFrame:
    """Up to ``k`` rows of each group that lie apart: each next one is drawn by its distance to those before.

    The draw follows a hash of the row's key. Groups with fewer distinct rows get fewer centres.
    """
    point = F.array(*[F.col(z_name(i)) for i in range(d)])

    def drawn(step: int) -> Column:
        return -F.log((F.pmod(F.xxhash64(F.lit(seed), F.lit(step), row_key), F.lit(2**40)) + 1) / float(2**40 + 1))

    chosen = stored(rows.groupBy(key).agg(F.array(F.min_by(point, F.struct(drawn(0), point))).alias("centres")), "centres")
    for step in range(1, k):
        apart = F.least(*_distances(d, step)) if step > 1 else _distances(d, 1)[0]
        far = rows.join(chosen, key).where(apart > 0).groupBy(key).agg(F.min_by(point, F.struct(drawn(step) / apart, point)).alias("next"))
        grown = F.when(F.col("next").isNotNull(), F.concat("centres", F.array("next"))).otherwise(F.col("centres"))
        chosen = stored(chosen.join(far, key, "left").select(key, grown.alias("centres")), "centres")
    return chosen


def kmeans_groups(
    rows: DataFrame, key: str, row_key: Column, d: int, k: int, seed: int = 42, max_rounds: int = 300, tol: float = 1e-9,
) -> DataFrame:
    """Centres of every group that rows are nearest to: ``key, centres``, in ascending order of their coordinates.

    One round moves the centres of all groups that have not settled. It ends when each
    centre is the mean of the rows nearest to it, up to ``tol``.
    """
    rows = rows.select(key, row_key.alias("row_key"), *[z_name(i) for i in range(d)])
    moving, settled = _seeds(rows, key, F.col("row_key"), d, k, seed), None
    for _ in range(max_rounds):
        members = assign_groups(rows, moving, key, d, k)
        means = members.groupBy(key, "cluster").agg(F.array(*[F.avg(z_name(i)) for i in range(d)]).alias("mean"))
        found = means.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("cluster", "mean"))).alias("means"))
        # A centre that no row is nearest to stays where it is.
        moved = F.transform("centres", lambda c, j: F.coalesce(F.try_element_at("means", j), c))
        shift = F.array_max(F.transform(F.arrays_zip(F.col("centres").alias("a"), F.col("new").alias("b")), lambda p: F.array_max(
            F.zip_with(p["a"], p["b"], lambda x, y: F.abs(x - y))
        )))
        used = F.filter("new", lambda c, j: F.map_contains_key("means", j))
        step = stored(moving.join(found, key).withColumn("new", moved).select(
            key, F.col("new").alias("centres"), used.alias("used"), shift.alias("shift")
        ), "centres")
        done = step.where(F.col("shift") <= tol).select(key, F.col("used").alias("centres"))
        settled = done if settled is None else settled.unionByName(done)
        moving = step.where(F.col("shift") > tol).select(key, "centres")
        if moving.isEmpty():
            break
    return settled.unionByName(moving).select(key, F.array_sort("centres").alias("centres"))
