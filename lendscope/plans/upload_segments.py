"""Borrower segments of every uploaded portfolio file, each clustered on its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope import portfolio as P
from lendscope.operators import grouped_segments as groups
from lendscope.operators.segments import z_name
from lendscope.plans import uploads
from lendscope.sources import landing
from lendscope.sources.csv_sink import write_csv
from lendscope.sources.tables import new_output_dir, stored

CLUSTERS = 3
#: Features taken from files that lack the usual ones.
FEATURES_OTHERWISE = 3


def clustering_features(types: DataFrame, preferred: Sequence[str] = P.CLUSTER_FEATURES, target: str = P.TARGET) -> DataFrame:
    """Numeric columns to cluster each file by: ``file_path, chosen`` with position and name.

    Those of ``preferred`` that the file has, or its first three numeric columns if
    that leaves fewer than two.
    """
    numeric = types.where(F.col("inferred_type").isin("bigint", "double") & (F.col("column_name") != target))
    columns = F.array_sort(F.collect_list(F.struct("position", "column_name")))

    def named(name: str) -> Column:
        return F.get(F.filter("columns", lambda c: c["column_name"] == name), F.lit(0))

    usual = F.array_compact(F.array(*[named(name) for name in preferred]))
    chosen = F.when(F.size(usual) >= 2, usual).otherwise(F.slice("columns", 1, FEATURES_OTHERWISE))
    return numeric.groupBy("file_path").agg(columns.alias("columns")).select("file_path", chosen.alias("chosen"))


def segment_files(lines: DataFrame, out_dir: str, k: int = CLUSTERS) -> DataFrame:
    """Cluster the rows of each valid portfolio file; centres are standardised within the file.

    Files that cannot be clustered are listed with the reason under
    ``<out_dir>/not_clustered``; the rows of the others are written with their
    ``borrower_cluster`` under ``<out_dir>/segmented``. Returns one row per file and
    cluster: file_path, features, cluster, size, center.
    """
    files = uploads.file_shapes(lines)
    types = stored(landing.column_types(lines, files), "column-types")
    checks = uploads.target_checks(lines, files=files, types=types).select("file_path", "reason")
    judged = files.where("accepted").select("file_path", "data_rows").join(checks, "file_path").join(
        clustering_features(types), "file_path", "left"
    )
    few = F.coalesce(F.size("chosen"), F.lit(0)) < 2
    reason = F.coalesce("reason", F.when(few, F.lit("too_few_features")).when(F.col("data_rows") <= k, F.lit("too_few_rows")))
    judged = stored(judged.withColumn("reason", reason), "clustering-checks")
    write_csv(judged.where("reason is not null").select("file_path", "reason"), f"{out_dir}/not_clustered", single_file=True)

    ready = judged.where("reason is null").select("file_path", "chosen")
    d = max(len(P.CLUSTER_FEATURES), FEATURES_OTHERWISE)
    cells = landing.data_cells(lines, files).join(ready, "file_path")
    values = [
        F.get("fields", F.get("chosen", F.lit(i))["position"] - 1).try_cast("double").alias(f"x{i}") for i in range(d)
    ]
    rows = groups.standardize_groups(cells.select("file_path", "line_no", *values), "file_path", [f"x{i}" for i in range(d)])
    rows = stored(rows.select("file_path", "line_no", *[z_name(i) for i in range(d)]), "standardised")
    centres = groups.kmeans_groups(rows, "file_path", F.col("line_no"), d, k)
    members = stored(groups.assign_groups(rows, centres, "file_path", d, k).select("file_path", "line_no", "cluster"), "members")

    clustered = files.join(ready, "file_path", "left_semi")
    landing.write_typed_tables(
        lines, clustered, types.join(ready, "file_path", "left_semi"), f"{out_dir}/segmented",
        added=members.withColumnRenamed("cluster", "borrower_cluster"), as_csv=True,
    )
    sizes = members.groupBy("file_path", "cluster").agg(F.count(F.lit(1)).alias("size"))
    features = F.col("chosen.column_name")
    return sizes.join(centres, "file_path").join(ready, "file_path").select(
        "file_path", features.alias("features"), F.col("cluster").cast("int").alias("cluster"), "size",
        F.slice(F.get("centres", F.col("cluster")), F.lit(1), F.size(features)).alias("center"),
    )


def upload_segmentation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Borrower segments of every valid uploaded portfolio file."""
    return segment_files(uploads.upload_lines(spark, root), out_dir or new_output_dir(spark, "upload-segments"))
