"""Which borrower attributes are most strongly related to default?

The flagship job: validate the outcome, keep labeled rows, fill gaps with
medians and modes, and rank every predictor and dummy level by the absolute
Pearson correlation of its values with default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope import portfolio as P
from lendscope.operators import correlation, schema
from lendscope.operators.target import encode_target, labeled_rows, validate_binary_target
from lendscope.sources.tables import read_table


def portfolio_correlations(df: DataFrame, target: str, predictors: list[str]) -> DataFrame:
    """(feature, correlation) of every predictor and dummy level, on labeled rows."""
    rows = labeled_rows(df, target)
    encoded, _ = encode_target(rows, target)
    numeric, categorical = schema.split_roles(df, predictors)
    return correlation.target_correlations(encoded, "label", numeric, categorical)


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation with default of every predictor and dummy level."""
    book = read_table(spark, root, "loan_book")
    return portfolio_correlations(book, P.TARGET, list(P.PREDICTORS))


def rank_attributes(df: DataFrame, target: str, predictors: list[str], top_n: int = 25) -> DataFrame:
    """Validate the target, then the ``top_n`` attributes by absolute correlation."""
    validate_binary_target(df, target, [c for c in df.columns if c not in predictors and c != target])
    return correlation.top_correlations(portfolio_correlations(df, target, predictors), top_n)


def attribute_default_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The 25 attributes most strongly related to default, sign kept, ranked from 1."""
    book = read_table(spark, root, "loan_book")
    return rank_attributes(book, P.TARGET, list(P.PREDICTORS), 25)


_NUMERIC_CORR = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS feature,
       covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) AS correlation
FROM (SELECT coalesce(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END,
                      (SELECT median(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL
                                     ELSE CAST({c} AS DOUBLE) END) FROM labeled)) AS x,
             CAST(loan_status AS DOUBLE) AS y FROM labeled)"""
    for c in P.NUMERIC_PREDICTORS
)

_FILLED_LEVELS = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, rid, y,
       coalesce({c}, (SELECT {c} FROM labeled WHERE {c} IS NOT NULL GROUP BY {c}
                      ORDER BY count(*) DESC, {c} LIMIT 1)) AS level
FROM labeled"""
    for c in P.CATEGORICAL_PREDICTORS
)

TARGET_CORRELATIONS_SQL = f"""
WITH labeled AS (
  SELECT *, row_number() OVER () AS rid, CAST(loan_status AS DOUBLE) AS y
  FROM loan_book WHERE loan_status IS NOT NULL
), cells AS ({_FILLED_LEVELS}),
levels AS (
  SELECT column_name, level,
         row_number() OVER (PARTITION BY column_name ORDER BY level) AS pos
  FROM (SELECT DISTINCT column_name, level FROM cells)
), dummies AS (
  SELECT l.column_name || '_' || l.level AS feature,
         CASE WHEN c.level = l.level THEN 1.0 ELSE 0.0 END AS x, c.y
  FROM levels l JOIN cells c ON c.column_name = l.column_name
  WHERE l.pos > 1
), level_corr AS (
  SELECT feature, covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) AS correlation
  FROM dummies GROUP BY feature
), all_corr AS (
  {_NUMERIC_CORR}
  UNION ALL SELECT feature, correlation FROM level_corr
)
SELECT feature, correlation FROM all_corr
WHERE correlation IS NOT NULL AND NOT isnan(correlation)
"""

ATTRIBUTE_DEFAULT_RANKING_SQL = f"""
WITH c AS ({TARGET_CORRELATIONS_SQL})
SELECT feature, correlation,
       CAST(row_number() OVER (ORDER BY round(abs(correlation), 12) DESC, feature) AS INTEGER)
         AS rank
FROM c QUALIFY rank <= 25
"""
