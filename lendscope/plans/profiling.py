"""Portfolio profiling jobs over the ``loan_book`` table.

Each job takes a session and the folder holding the tables and returns a
DataFrame. Where a plain SQL statement states the same result, it sits beside
the job as a constant (``*_SQL``, DuckDB dialect, tables as views) and the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope import portfolio as P
from lendscope.operators import profile, schema
from lendscope.operators.target import encode_target, labeled_rows, target_value_counts
from lendscope.sources.csv_sink import read_csv, write_csv
from lendscope.sources.tables import new_output_dir, read_table


def loan_book(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loan_book")


def column_roles(spark: SparkSession, root: str) -> DataFrame:
    """Identifier, numeric and categorical roles of the portfolio's columns."""
    return schema.column_roles(spark, loan_book(spark, root), P.TARGET, P.ID_COLUMNS)


COLUMN_ROLES_SQL = """
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE WHEN column_name IN ('loan_id', 'branch_code', 'application_ts', 'ingested_at',
                                 'application_note') THEN 'id'
            WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT',
                               'DOUBLE') OR data_type LIKE 'DECIMAL%' THEN 'numeric'
            ELSE 'categorical' END AS role
FROM information_schema.columns
WHERE table_name = 'loan_book' AND column_name <> 'loan_status'
"""


def encode_target_report(spark: SparkSession, root: str) -> DataFrame:
    """0/1 mapping of the target and rows per target value, over labeled rows."""
    rows = labeled_rows(loan_book(spark, root), P.TARGET)
    _, mapping = encode_target(rows, P.TARGET)
    return target_value_counts(rows, P.TARGET, mapping)


ENCODE_TARGET_SQL = """
SELECT CAST(loan_status AS VARCHAR) AS target_value,
       CAST(CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS INTEGER) AS label,
       count(*) AS rows
FROM loan_book WHERE loan_status IS NOT NULL GROUP BY loan_status
"""


def labeled_loans(spark: SparkSession, root: str) -> DataFrame:
    """Loan records whose outcome is known (key columns and target shown)."""
    rows = labeled_rows(loan_book(spark, root), P.TARGET)
    return rows.select("loan_id", "ingested_at", P.TARGET)


LABELED_ROWS_SQL = """
SELECT loan_id, ingested_at, loan_status FROM loan_book WHERE loan_status IS NOT NULL
"""


def portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, predictors, missing cells and the class that means default."""
    return profile.portfolio_summary(spark, loan_book(spark, root), P.TARGET, P.PREDICTORS)


_NULL_CELLS = " + ".join(
    [
        f"count(*) FILTER (WHERE {c} IS NULL)"
        for c in (
            "loan_id", "branch_code", "application_ts", "ingested_at", "person_age",
            "person_income", "person_home_ownership", "loan_intent", "loan_grade", "loan_amnt",
            "cb_person_default_on_file", "cb_person_cred_hist_length", "loan_status",
            "application_note",
        )
    ]
    + [
        f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c}))"
        for c in ("person_emp_length", "loan_int_rate", "loan_percent_income")
    ]
)

PORTFOLIO_SUMMARY_SQL = f"""
SELECT count(*) AS rows, CAST(11 AS INTEGER) AS predictors,
       CAST({_NULL_CELLS} AS BIGINT) AS missing_cells,
       CASE WHEN count(*) FILTER (WHERE loan_status = 1) > 0 THEN '1'
            ELSE CAST(max(loan_status) AS VARCHAR) END AS positive_label
FROM loan_book
"""


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share per target value, unknown targets as their own class."""
    return profile.class_distribution(loan_book(spark, root), P.TARGET)


CLASS_DISTRIBUTION_SQL = """
SELECT loan_status, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM loan_book GROUP BY loan_status
"""


def missing_by_column(spark: SparkSession, root: str) -> DataFrame:
    """Columns with missing values, most missing first."""
    return profile.missing_by_column(loan_book(spark, root))


_MISSING_UNION = "\nUNION ALL ".join(
    [
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing FROM loan_book"
        for c in (
            "loan_id", "branch_code", "application_ts", "ingested_at", "person_age",
            "person_income", "person_home_ownership", "loan_intent", "loan_grade", "loan_amnt",
            "cb_person_default_on_file", "cb_person_cred_hist_length", "loan_status",
            "application_note",
        )
    ]
    + [
        f"SELECT '{c}', count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) FROM loan_book"
        for c in ("person_emp_length", "loan_int_rate", "loan_percent_income")
    ]
)

MISSING_BY_COLUMN_SQL = f"""
WITH m AS ({_MISSING_UNION})
SELECT column_name, missing,
       CAST(row_number() OVER (ORDER BY missing DESC, column_name) AS INTEGER) AS rank
FROM m WHERE missing > 0
"""


def histogram_by_class(spark: SparkSession, root: str) -> DataFrame:
    """20 equal-width bins of the interest rate per target class."""
    return profile.histogram_by_class(loan_book(spark, root), "loan_int_rate", P.TARGET, 20)


HISTOGRAM_BY_CLASS_SQL = """
WITH v AS (
  SELECT loan_status, CASE WHEN isnan(loan_int_rate) THEN NULL ELSE loan_int_rate END AS x
  FROM loan_book
), r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w FROM v),
b AS (
  SELECT loan_status,
         CAST(CASE WHEN hi = lo THEN 1
                   ELSE least(20, CAST(floor((x - lo) / w) AS BIGINT) + 1) END AS INTEGER) AS bin,
         lo, w
  FROM v, r WHERE x IS NOT NULL
)
SELECT loan_status, bin, lo + (bin - 1) * w AS bin_start, lo + bin * w AS bin_end,
       count(*) AS rows
FROM b GROUP BY loan_status, bin, lo, w
"""


def box_stats_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Income quartiles, whiskers and outliers per target class."""
    return profile.box_stats_by_class(loan_book(spark, root), "person_income", P.TARGET)


BOX_STATS_BY_CLASS_SQL = """
WITH v AS (SELECT loan_status, CAST(person_income AS DOUBLE) AS x FROM loan_book),
q AS (
  SELECT loan_status, count(*) AS rows,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY loan_status
), f AS (
  SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q
)
SELECT f.loan_status, f.rows, f.q1, f.median, f.q3, f.iqr,
       min(v.x) FILTER (WHERE v.x >= f.lo_f) AS lower_whisker,
       max(v.x) FILTER (WHERE v.x <= f.hi_f) AS upper_whisker,
       count(v.x) FILTER (WHERE v.x < f.lo_f OR v.x > f.hi_f) AS outliers
FROM f JOIN v ON v.loan_status IS NOT DISTINCT FROM f.loan_status
GROUP BY f.loan_status, f.rows, f.q1, f.median, f.q3, f.iqr
"""


def approx_box_stats_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Income quartiles per target class from bounded sketches."""
    return profile.approx_box_stats_by_class(loan_book(spark, root), "person_income", P.TARGET)


def category_levels(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct levels of each categorical predictor."""
    return profile.category_levels(loan_book(spark, root), P.CATEGORICAL_PREDICTORS)


_LEVELS = """
SELECT 'person_home_ownership' AS column_name, person_home_ownership AS level FROM loan_book
UNION ALL SELECT 'loan_intent', loan_intent FROM loan_book
UNION ALL SELECT 'loan_grade', loan_grade FROM loan_book
UNION ALL SELECT 'cb_person_default_on_file', cb_person_default_on_file FROM loan_book
"""

CATEGORY_LEVELS_SQL = f"""
WITH l AS (SELECT DISTINCT column_name, level FROM ({_LEVELS}) WHERE level IS NOT NULL)
SELECT column_name, level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) AS INTEGER) AS position
FROM l
"""


def dummy_encode(spark: SparkSession, root: str) -> DataFrame:
    """Dummy feature names per categorical level, first level dropped, with counts."""
    return profile.dummy_columns(loan_book(spark, root), P.CATEGORICAL_PREDICTORS)


DUMMY_ENCODE_SQL = f"""
WITH l AS (
  SELECT column_name, level, count(*) AS rows FROM ({_LEVELS})
  WHERE level IS NOT NULL GROUP BY column_name, level
)
SELECT column_name, level, column_name || '_' || level AS feature,
       row_number() OVER (PARTITION BY column_name ORDER BY level) = 1 AS dropped, rows
FROM l
"""


def input_defaults(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The typical applicant: numeric medians and categorical modes.

    The row is written to ``<out_dir>/batch_template`` as a CSV file with a header,
    for users to fill in and upload.
    """
    typical = profile.input_defaults(loan_book(spark, root), P.PREDICTORS, P.NUMERIC_PREDICTORS)
    template = f"{out_dir or new_output_dir(spark, 'input-defaults')}/batch_template"
    write_csv(typical, template, single_file=True)
    return read_csv(spark, template, typical.schema)


def approx_input_defaults(spark: SparkSession, root: str) -> DataFrame:
    """The typical applicant from sketch medians, for very large portfolios."""
    return profile.input_defaults(
        loan_book(spark, root), P.PREDICTORS, P.NUMERIC_PREDICTORS, approx=True
    )


def _mode_sql(c: str) -> str:
    return (
        f"coalesce((SELECT {c} FROM loan_book WHERE {c} IS NOT NULL GROUP BY {c} "
        f"ORDER BY count(*) DESC, {c} LIMIT 1), 'Unknown')"
    )


def _median_sql(c: str) -> str:
    return (
        f"coalesce((SELECT median(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL "
        f"ELSE CAST({c} AS DOUBLE) END) FROM loan_book), 0.0)"
    )


INPUT_DEFAULTS_SQL = "SELECT " + ",\n       ".join(
    (_median_sql(c) if c in P.NUMERIC_PREDICTORS else _mode_sql(c)) + f" AS {c}"
    for c in P.PREDICTORS
)


def input_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Allowed range, default and step of each numeric predictor."""
    return profile.input_ranges(loan_book(spark, root), P.NUMERIC_PREDICTORS)


_RANGE_BASE = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {str(c not in ('person_emp_length', 'loan_int_rate',
        'loan_percent_income')).lower()} AS is_integer,
       min(x) AS mn, max(x) AS mx, median(x) AS med
FROM (SELECT CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS x
      FROM loan_book)"""
    for c in P.NUMERIC_PREDICTORS
)

INPUT_RANGES_SQL = f"""
WITH s AS ({_RANGE_BASE}),
b AS (
  SELECT column_name, is_integer, med,
         CASE WHEN mx = mn THEN mn - 1 ELSE mn - 0.25 * (mx - mn) END AS lo,
         CASE WHEN mx = mn THEN mx + 1 ELSE mx + 0.25 * (mx - mn) END AS hi,
         greatest((mx - mn) / 100.0, 0.01) AS st
  FROM s
)
SELECT column_name, is_integer,
       CASE WHEN is_integer THEN floor(lo) ELSE lo END::DOUBLE AS lower,
       CASE WHEN is_integer THEN ceil(hi) ELSE hi END::DOUBLE AS upper,
       coalesce(CASE WHEN is_integer THEN round_even(med, 0) ELSE med END, 0.0)::DOUBLE
         AS "default",
       CASE WHEN is_integer THEN greatest(1, round_even(st, 0)) ELSE st END::DOUBLE AS step
FROM b
"""


def approx_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct levels per text column, to refuse ID-like encodings."""
    text = ["branch_code", *P.CATEGORICAL_PREDICTORS, "application_note"]
    return profile.approx_level_counts(loan_book(spark, root), text)
