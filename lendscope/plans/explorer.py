"""Portfolio explorer: filter by categorical levels, fill gaps, export CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators.cleaning import clean_median_mode, write_filtered
from lendscope.sources.csv_sink import write_csv
from lendscope.sources.tables import new_output_dir, read_table

# The explorer's example selection: renters and owners borrowing for medical
# bills or education, compared as exact text.
EXPLORER_SELECTION = {
    "person_home_ownership": ("RENT", "OWN"),
    "loan_intent": ("MEDICAL", "EDUCATION"),
}


def filter_rows(df: DataFrame, selection: dict, out_dir: str) -> DataFrame:
    """Write the selected rows, and how many of all rows they are, under ``out_dir``; return the rows."""
    kept, n_kept, n_total = write_filtered(df, selection, f"{out_dir}/kept")
    report = df.sparkSession.createDataFrame([(n_kept, n_total)], "kept_rows bigint, total_rows bigint")
    write_csv(report, f"{out_dir}/row_counts", single_file=True)
    return kept


def filtered_portfolio(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Portfolio rows matching the explorer selection, unchanged; kept and total rows are written alongside."""
    return filter_rows(read_table(spark, root, "loan_book"), EXPLORER_SELECTION, out_dir or new_output_dir(spark, "filter"))


CATEGORY_FILTER_SQL = """
SELECT * FROM loan_book
WHERE person_home_ownership IN ('RENT', 'OWN') AND loan_intent IN ('MEDICAL', 'EDUCATION')
"""


def clean_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Every missing cell filled from whole-portfolio medians and modes."""
    return clean_median_mode(read_table(spark, root, "loan_book"))


def _clean_sql(source: str) -> str:
    num = ("person_emp_length", "loan_int_rate")
    cols = []
    for c in (
        "loan_id", "branch_code", "application_ts", "ingested_at", "person_age", "person_income",
        "person_home_ownership", "person_emp_length", "loan_intent", "loan_grade", "loan_amnt",
        "loan_int_rate", "loan_percent_income", "cb_person_default_on_file",
        "cb_person_cred_hist_length", "loan_status", "application_note",
    ):
        if c in num:
            v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
            cols.append(f"coalesce({v}, (SELECT median({v}) FROM {source})) AS {c}")
        elif c == "loan_status":
            cols.append(
                f"coalesce(CAST({c} AS DOUBLE), (SELECT median(CAST({c} AS DOUBLE)) FROM {source}))"
                f" AS {c}"
            )
        elif c in ("person_home_ownership", "loan_intent", "loan_grade",
                   "cb_person_default_on_file", "application_note", "branch_code"):
            cols.append(
                f"coalesce({c}, (SELECT {c} FROM {source} WHERE {c} IS NOT NULL GROUP BY {c} "
                f"ORDER BY count(*) DESC, {c} LIMIT 1), 'Unknown') AS {c}"
            )
        else:
            cols.append(c)
    return f"SELECT {', '.join(cols)} FROM {source}"


CLEAN_MEDIAN_MODE_SQL = _clean_sql("loan_book")

PORTFOLIO_EXPLORER_EXPORT_SQL = (
    f"WITH kept AS ({CATEGORY_FILTER_SQL}) " + _clean_sql("kept")
)


def explorer_export(df: DataFrame, selection: dict, out_dir: str) -> DataFrame:
    """Filter, fill from the kept rows, and export both tables as CSV; returns the cleaned rows.

    The kept and total row counts are written to ``<out_dir>/row_counts``.
    """
    kept = filter_rows(df, selection, out_dir)
    cleaned = clean_median_mode(kept)
    write_csv(kept, f"{out_dir}/filtered")
    # Missing notes are filled with one text of up to several KB, which takes no room when compressed.
    write_csv(cleaned, f"{out_dir}/cleaned", compression="gzip")
    return cleaned


def portfolio_explorer_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Explorer job: filter, fill from the kept rows, export filtered and cleaned CSV."""
    out = out_dir or new_output_dir(spark, "explorer")
    book = read_table(spark, root, "loan_book")
    return explorer_export(book, dict(EXPLORER_SELECTION), out)

