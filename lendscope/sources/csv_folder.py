"""Reader for folders of CSV files on shared storage.

The lines of all files are read in one go, however many headers they have, and parsed by
Spark's CSV parser. Types are then inferred file by file, by the same rules as for uploaded
lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.sources import landing
from lendscope.sources.tables import stored

_PATH = "_metadata.file_path"


@dataclass
class CsvFolder:
    """``files`` has one row per file with its shape; ``cells`` one row per data line with its ``fields``.

    Files with a line that holds more fields than the header are not accepted, and
    their lines are left out.
    """

    files: DataFrame
    cells: DataFrame

    def column_types(self) -> DataFrame:
        """Inferred type and null counts of every column of every accepted file."""
        return landing.cell_types(self.cells, self.files)

    def table(self, file_path: str) -> DataFrame:
        """One accepted file as a table with its inferred types."""
        columns = self.column_types().where(F.col("file_path") == file_path).orderBy("position").collect()
        names = landing.table_columns([c["column_name"] for c in columns])
        values = [
            landing.typed_column(F.get("fields", F.lit(i)), c["inferred_type"]).alias(name)
            for i, (name, c) in enumerate(zip(names, columns))
        ]
        return self.cells.where(F.col("file_path") == file_path).select(*values)


def folder_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Lines of every file below ``folder`` whose name fits ``pattern``, written once.

    ``place`` grows along a file's first block, where ``opens`` is true, and no two lines share one.
    """
    text = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(folder)
    return stored(text.select(
        F.col(_PATH).alias("file_path"), "value", F.monotonically_increasing_id().alias("place"),
        (F.col("_metadata.file_block_start") == 0).alias("opens"),
    ), "csv-lines")


def parsed_line(line: Column, width: int) -> Column:
    """``fields`` of a line below a header with ``width`` names, and whether it holds more: ``too_long``."""
    names = [f"c{i}" for i in range(width)]
    row = F.from_csv(line, ", ".join(f"{n} string" for n in [*names, "odd_line"]), {
        "quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "odd_line", "maxCharsPerColumn": "-1",
    })
    # The parsed row is bound to a name, so that each line is parsed once and not once for each field.
    return F.get(F.transform(F.array(row), lambda r: F.struct(
        F.array(*[landing.known_value(r[n]) for n in names]).alias("fields"),
        F.coalesce(F.size(landing.raw_fields(r["odd_line"])) > width, F.lit(False)).alias("too_long"),
    )), F.lit(0))


def read_folder(spark: SparkSession, folder: str, pattern: str = "*.csv") -> CsvFolder:
    """Read all CSV files below ``folder``; quoted fields may hold commas and quotes but no line breaks.

    Empty files have no header and are left out.
    """
    lines = folder_lines(spark, folder, pattern)
    first = lines.where("opens").groupBy("file_path").agg(F.min("place").alias("place"))
    header = landing.header_fields(F.col("value"))
    shapes = stored(lines.join(first, ["file_path", "place"]).select(
        "file_path", F.col("place").alias("first"), header.alias("header"), F.size(header).alias("columns")
    ), "csv-headers")
    line = F.lit(None)
    for (width,) in shapes.select("columns").distinct().collect():  # headers differ more than their widths do
        line = F.when(F.col("columns") == width, parsed_line(F.col("value"), width)).otherwise(line)
    data = lines.join(shapes, "file_path").where((F.col("place") != F.col("first")) & F.col("value").rlike(r"[^\x00-\x20]"))
    if shapes.isEmpty():
        line = parsed_line(F.col("value"), 1)
    rows = stored(data.select("file_path", "header", line.alias("line")).select("file_path", "header", "line.*"), "csv-cells")
    found = rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"), F.max("too_long").alias("too_long"))
    accepted = ~F.coalesce("too_long", F.lit(False))
    files = stored(shapes.join(found, "file_path", "left").select(
        "file_path", "header", "columns", accepted.alias("accepted"),
        F.when(accepted, F.coalesce("lines", F.lit(0))).cast("bigint").alias("data_rows"),
    ), "csv-files")
    cells = rows.join(files.where("accepted").select("file_path"), "file_path", "left_semi")
    return CsvFolder(files, cells.select("file_path", "header", "fields"))
