"""Model training jobs: split, preprocessing, logistic and forest models.

Training follows one flow: validate the outcome, keep labeled rows, split them
with exact class quotas, learn preprocessing on the training rows only, fit
both classifiers on cached feature vectors, score the held-out rows once, and
derive every metric from the per-score count table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope import portfolio as P
from lendscope.functions.columns import as_double, col
from lendscope.operators import evaluation as ev
from lendscope.operators import features as fx
from lendscope.operators import models as md
from lendscope.operators import levels, stats
from lendscope.operators.split import TEST, TRAIN, split_counts, stratified_split
from lendscope.operators.target import encode_target, labeled_rows, validate_binary_target
from lendscope.operators.versions import latest_by_key, latest_status
from lendscope.sources.csv_sink import write_csv
from lendscope.sources.tables import ensure_checkpoint_dir, new_output_dir, read_table, remove_output, stored

SPLIT_KEY = [P.LOAN_KEY, P.LOAN_VERSION]
METRIC_COLUMNS = "model string, train_rows bigint, test_rows bigint, test_positives bigint, " \
    "accuracy double, precision double, recall double, f1 double, roc_auc double"


def book(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loan_book")


def training_rows(
    df: DataFrame, target: str = P.TARGET, predictors: Sequence[str] = P.PREDICTORS, keep: Sequence[str] = (),
) -> DataFrame:
    """Predictors, ``keep`` and a 0/1 ``label`` of the rows whose target is known.

    Fails with a ``TargetError`` that names the reason if the target is unusable.
    """
    reserved = {"label", "split", "weight"} & {*predictors, *keep}
    if reserved:
        raise ValueError(f"rename these columns before training: {sorted(reserved)}")
    validate_binary_target(df, target, [c for c in df.columns if c not in predictors])
    encoded, _ = encode_target(labeled_rows(df, target), target)
    return encoded.select(*(col(c) for c in dict.fromkeys([*keep, *predictors])), "label")


def split_portfolio(
    df: DataFrame, test_size: float = 0.2, seed: int = 42, target: str = P.TARGET,
    predictors: Sequence[str] = P.PREDICTORS, key: Sequence[str] = SPLIT_KEY,
) -> DataFrame:
    """Training columns of the labeled rows with their seeded ``split``; ``key`` identifies a row."""
    return stratified_split(training_rows(df, target, predictors, key), "label", key, test_size, seed)


def stratified_split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per split and label of the seeded stratified split (test_size 0.2, seed 42)."""
    return split_counts(split_portfolio(book(spark, root)), "label")


STRATIFIED_SPLIT_SQL = """
WITH l AS (SELECT CAST(loan_status AS INTEGER) AS label FROM loan_book WHERE loan_status IS NOT NULL),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS p FROM l),
q AS (SELECT n, p, CAST(ceil(0.2 * n) AS BIGINT) AS t FROM c),
qq AS (SELECT n, p, t, CAST(floor(t * p / n + 0.5) AS BIGINT) AS tp FROM q)
SELECT 'test' AS split, 1 AS label, tp AS rows FROM qq
UNION ALL SELECT 'test', 0, t - tp FROM qq
UNION ALL SELECT 'train', 1, p - tp FROM qq
UNION ALL SELECT 'train', 0, n - p - (t - tp) FROM qq
"""


# --- preprocessing views over applicant batches --------------------------------------------


def applicants(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "applicant_batches")


def impute_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Numeric predictors of each applicant, nulls filled with portfolio medians."""
    fit = book(spark, root)
    med = stats.medians(fit, P.NUMERIC_PREDICTORS)
    app = applicants(spark, root)
    cols = [
        F.coalesce(as_double(app, c), F.lit(float(m))).alias(c)
        for c, m in med.items() if m is not None
    ]
    return app.select("applicant_row_id", *cols)


def _median_sql(c: str) -> str:
    return (f"(SELECT median(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END)"
            " FROM loan_book)")


def _filled_sql(c: str) -> str:
    return (f"coalesce(CASE WHEN isnan(CAST(a.{c} AS DOUBLE)) THEN NULL ELSE CAST(a.{c} AS DOUBLE) END,"
            f" {_median_sql(c)})")


IMPUTE_NUMERIC_SQL = "SELECT applicant_row_id, " + ", ".join(
    f"{_filled_sql(c)} AS {c}" for c in P.NUMERIC_PREDICTORS
) + " FROM applicant_batches a"


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Numeric predictors of each applicant, filled and standardised with portfolio statistics."""
    fit = book(spark, root)
    med = stats.medians(fit, P.NUMERIC_PREDICTORS)
    keep = [c for c in P.NUMERIC_PREDICTORS if med[c] is not None]
    moments = stats.filled_moments(fit, keep, med)
    app = applicants(spark, root)
    cols = []
    for c in keep:
        m, s = moments[c]
        filled = F.coalesce(as_double(app, c), F.lit(float(med[c])))
        cols.append(((filled - F.lit(m)) / F.lit(s)).alias(c))
    return app.select("applicant_row_id", *cols)


def _fit_filled_sql(c: str) -> str:
    v = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
    return f"coalesce({v}, {_median_sql(c)})"


STANDARDIZE_SQL = "WITH m AS (SELECT " + ", ".join(
    f"avg({_fit_filled_sql(c)}) AS m_{c}, "
    f"CASE WHEN stddev_pop({_fit_filled_sql(c)}) > 0 THEN stddev_pop({_fit_filled_sql(c)}) ELSE 1 END AS s_{c}"
    for c in P.NUMERIC_PREDICTORS
) + " FROM loan_book) SELECT applicant_row_id, " + ", ".join(
    f"({_filled_sql(c)} - m_{c}) / s_{c} AS {c}" for c in P.NUMERIC_PREDICTORS
) + " FROM applicant_batches a, m"


def impute_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Categorical predictors of each applicant, nulls filled with portfolio modes."""
    mod = stats.modes(book(spark, root), P.CATEGORICAL_PREDICTORS)
    app = applicants(spark, root)
    cols = [F.coalesce(col(c), F.lit(m)).alias(c) for c, m in mod.items() if m is not None]
    return app.select("applicant_row_id", *cols)


def _mode_sql(c: str) -> str:
    return (f"(SELECT {c} FROM loan_book WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} LIMIT 1)")


IMPUTE_CATEGORICAL_SQL = "SELECT applicant_row_id, " + ", ".join(
    f"coalesce(a.{c}, {_mode_sql(c)}) AS {c}" for c in P.CATEGORICAL_PREDICTORS
) + " FROM applicant_batches a"


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """Slot of each applicant's (filled) level among the portfolio's levels; NULL if unseen."""
    index = levels.level_index(book(spark, root), P.CATEGORICAL_PREDICTORS)
    totals = levels.level_totals(index)
    slots = {c: f"slot_{i}" for i, c in enumerate(P.CATEGORICAL_PREDICTORS) if c in totals}
    placed = levels.with_slots(impute_categorical(spark, root), index, slots)
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(name).cast("int").alias("slot"), F.lit(totals[c]).cast("int").alias("slots")
        ) for c, name in slots.items()
    ])
    return placed.select("applicant_row_id", F.explode(cells).alias("c")).select(
        "applicant_row_id", "c.column_name", "c.slot", "c.slots"
    )


ONE_HOT_ENCODE_SQL = """
WITH lv AS (
  SELECT column_name, level,
         row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS slot,
         count(*) OVER (PARTITION BY column_name) AS slots
  FROM (SELECT DISTINCT column_name, level FROM (
    SELECT 'person_home_ownership' AS column_name, person_home_ownership AS level FROM loan_book
    UNION ALL SELECT 'loan_intent', loan_intent FROM loan_book
    UNION ALL SELECT 'loan_grade', loan_grade FROM loan_book
    UNION ALL SELECT 'cb_person_default_on_file', cb_person_default_on_file FROM loan_book)
    WHERE level IS NOT NULL)
), filled AS (
""" + "\nUNION ALL ".join(
    f"SELECT applicant_row_id, '{c}' AS column_name, coalesce(a.{c}, {_mode_sql(c)}) AS v "
    "FROM applicant_batches a"
    for c in P.CATEGORICAL_PREDICTORS
) + """
)
SELECT f.applicant_row_id, f.column_name, CAST(lv.slot AS INTEGER) AS slot,
       CAST((SELECT max(slots) FROM lv l2 WHERE l2.column_name = f.column_name) AS INTEGER) AS slots
FROM filled f LEFT JOIN lv ON lv.column_name = f.column_name AND lv.level = f.v
"""


def fit_portfolio_preprocessing(df: DataFrame) -> fx.Preprocessing:
    return fx.fit_preprocessing(df, P.PREDICTORS)


def feature_vectors(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Model feature vector of every applicant, preprocessing fitted on the portfolio.

    The fitted preprocessing is saved so a later job applies it unchanged.
    """
    prep = fit_portfolio_preprocessing(book(spark, root))
    from pyspark.ml import PipelineModel

    PipelineModel(stages=list(prep.stages)).write().overwrite().save(
        f"{out_dir or new_output_dir(spark, 'preprocessing')}/pipeline"
    )
    vec = prep.transform(applicants(spark, root))
    return vec.select("applicant_row_id", vector_to_array(F.col(fx.FEATURES)).alias("features"))


def feature_names(spark: SparkSession, root: str) -> DataFrame:
    """Name of every slot of the fitted feature vector."""
    names = fit_portfolio_preprocessing(book(spark, root)).names()
    return spark.createDataFrame(list(enumerate(names)), "slot int, feature string")


FEATURE_NAMES_SQL = """
WITH lv AS (
  SELECT DISTINCT column_name, level, ord FROM (
    SELECT 1 AS ord, 'person_home_ownership' AS column_name, person_home_ownership AS level FROM loan_book
    UNION ALL SELECT 2, 'loan_intent', loan_intent FROM loan_book
    UNION ALL SELECT 3, 'loan_grade', loan_grade FROM loan_book
    UNION ALL SELECT 4, 'cb_person_default_on_file', cb_person_default_on_file FROM loan_book)
  WHERE level IS NOT NULL
), names AS (
  SELECT * FROM (VALUES (0, 'person_age'), (1, 'person_income'), (2, 'person_emp_length'),
                        (3, 'loan_amnt'), (4, 'loan_int_rate'), (5, 'loan_percent_income'),
                        (6, 'cb_person_cred_hist_length')) v(k, feature)
  UNION ALL
  SELECT 6 + row_number() OVER (ORDER BY ord, level), column_name || '_' || level FROM lv
)
SELECT CAST(k AS INTEGER) AS slot, feature FROM names
"""


def class_weight_table(train: DataFrame, label: str = "label") -> DataFrame:
    """Balanced class weights n / (2 * rows) per label of the training rows."""
    counts = train.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    n = F.sum("rows").over(Window.partitionBy(F.lit(0)))
    return counts.select("label", "rows", (n / (2.0 * F.col("rows"))).alias("weight"))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights of the labeled portfolio rows."""
    rows = labeled_rows(book(spark, root), P.TARGET)
    return class_weight_table(rows.withColumn("label", F.col(P.TARGET)))


CLASS_WEIGHTS_SQL = """
SELECT CAST(loan_status AS INTEGER) AS label, count(*) AS rows,
       sum(count(*)) OVER () / (2.0 * count(*)) AS weight
FROM loan_book WHERE loan_status IS NOT NULL GROUP BY loan_status
"""


def with_class_weights(train: DataFrame, label: str = "label", weight: str = "weight") -> DataFrame:
    """Training rows with their balanced class weight (learned from these rows only)."""
    counts = {int(r[0]): int(r[1]) for r in train.groupBy(label).count().collect()}
    n = sum(counts.values())
    expr = F.lit(None).cast("double")
    for k, m in counts.items():
        expr = F.when(F.col(label) == k, F.lit(n / (2.0 * m))).otherwise(expr)
    return train.withColumn(weight, expr)


# --- model fitting --------------------------------------------------------------------------


def fit_portfolio_logistic(df: DataFrame) -> md.FittedModel:
    """Logistic model fitted on every labeled portfolio row."""
    rows = training_rows(df).persist(StorageLevel.MEMORY_AND_DISK)
    prep = fit_portfolio_preprocessing(rows)
    model = md.fit_logistic(rows, prep)
    rows.unpersist()
    return model


def fit_portfolio_forest(df: DataFrame, trees: int = md.FOREST_TREES) -> md.FittedModel:
    rows = training_rows(df).persist(StorageLevel.MEMORY_AND_DISK)
    ensure_checkpoint_dir(df.sparkSession)
    prep = fit_portfolio_preprocessing(rows)
    model = md.fit_forest(rows, prep, trees=trees)
    rows.unpersist()
    return model


def logistic_regression(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Coefficients of the L2 logistic default model fitted on all labeled rows; model saved."""
    model = fit_portfolio_logistic(book(spark, root))
    model.save(out_dir or new_output_dir(spark, "logistic"))
    return spark.createDataFrame(md.coefficients(model), "feature string, coefficient double")


def random_forest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Random forest default model on all labeled rows; one row per tree (depth, nodes); saved."""
    model = fit_portfolio_forest(book(spark, root))
    model.save(out_dir or new_output_dir(spark, "forest"))
    trees = [t for forest in model.forests for t in forest.trees]
    rows = [(i, int(t.depth), int(t.numNodes)) for i, t in enumerate(trees)]
    return spark.createDataFrame(rows, "tree int, depth int, nodes int")


def top_importances(spark: SparkSession, pairs: list[tuple[str, float]], top_n: int = 20) -> DataFrame:
    """Top features by importance, ties by name, ranked from 1."""
    ordered = sorted(pairs, key=lambda kv: (-kv[1], kv[0]))[:top_n]
    return spark.createDataFrame(
        [(f, float(v), i) for i, (f, v) in enumerate(ordered, start=1)],
        "feature string, importance double, rank int",
    )


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 features of the logistic model by absolute coefficient."""
    return top_importances(spark, md.importances(fit_portfolio_logistic(book(spark, root))))


def forest_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 features of the random forest by impurity-based importance."""
    return top_importances(spark, md.importances(fit_portfolio_forest(book(spark, root))))


# --- the benchmark job ----------------------------------------------------------------------


@dataclass
class TrainingResult:
    """Fitted models, their held-out metrics and where everything was written.

    ``held_out`` keeps the score and label of every held-out row per model.
    """

    models: dict[str, md.FittedModel]
    metrics: DataFrame
    model_paths: dict[str, str]
    out_dir: str
    held_out: DataFrame

    def metrics_at(self, thresholds: Sequence[float]) -> DataFrame:
        """Held-out metrics per model at other decision thresholds, without scoring again."""
        counts = ev.score_counts(self.held_out, ["model"])
        auc = ev.roc_auc(counts, ["model"])
        return ev.threshold_sweep(counts, ["model"], thresholds).join(auc, "model").select(
            "model", "threshold", (F.col("positives") + F.col("negatives")).alias("test_rows"),
            F.col("positives").alias("test_positives"), "tp", "fp", "tn", "fn",
            "accuracy", "precision", "recall", "f1", "roc_auc",
        )

    def best_model(self) -> tuple[str, float]:
        """Highest held-out AUC; ties go to the logistic model."""
        rows = self.metrics.select("model", "roc_auc").collect()
        order = {md.LOGISTIC: 0, md.FOREST: 1}
        best = min(rows, key=lambda r: (-(r["roc_auc"] if r["roc_auc"] is not None else -1.0),
                                        order.get(r["model"], 9)))
        return best["model"], best["roc_auc"]


def train_and_compare(
    df: DataFrame, out_dir: str, test_size: float = 0.2, seed: int = 42, balanced: bool = False,
    trees: int = md.FOREST_TREES, max_depth: int = md.FOREST_MAX_DEPTH, target: str = P.TARGET,
    predictors: Sequence[str] = P.PREDICTORS, key: Sequence[str] = SPLIT_KEY,
) -> TrainingResult:
    """Validate, split, fit both models on training rows only, evaluate on held-out rows.

    Works on any table with a two-class ``target``; the defaults describe the loan
    portfolio. Writes each fitted model, the scored held-out rows, the ROC curve and
    confusion matrix per model, and the leaderboard (best AUC first) under ``out_dir``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Written once to shared storage: this freezes the split, so a lost executor
    # never changes which rows are held out.
    split = split_portfolio(df, test_size, seed, target, predictors, key)
    split_dir = new_output_dir(spark, "split-rows")
    rows = md.write_evenly(
        split.select("split", "label", *(col(c) for c in predictors)), labeled_rows(df, target).count(), split_dir
    )
    train = rows.where(F.col("split") == TRAIN)
    test = rows.where(F.col("split") == TEST)
    if balanced:
        train = with_class_weights(train)
    weight = "weight" if balanced else None
    prep = fx.fit_preprocessing(train, predictors)
    frame = md.feature_frame(train, prep, weight_col=weight, spread=False)
    fitted = {
        md.LOGISTIC: md.fit_logistic(train, prep, weight_col=weight, frame=frame),
        md.FOREST: md.fit_forest(train, prep, weight_col=weight, trees=trees, max_depth=max_depth, seed=seed, frame=frame),
    }
    frame[0].unpersist()
    scored = None
    paths = {}
    for name, model in fitted.items():
        paths[name] = model.save(f"{out_dir}/models/{name.lower().replace(' ', '_')}")
        s = md.default_probability(model, test.drop("split")).select(
            F.lit(name).alias("model"), "label", F.col("default_probability").alias("score")
        )
        scored = s if scored is None else scored.unionByName(s)
    scored.write.parquet(f"{out_dir}/held_out")
    held_out = spark.read.parquet(f"{out_dir}/held_out")
    counts = ev.score_counts(held_out, ["model"]).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = rows.agg(
        F.count_if(F.col("split") == TRAIN).alias("train_rows"),
        F.count_if(F.col("split") == TEST).alias("test_rows"),
        F.count_if((F.col("split") == TEST) & (F.col("label") == 1)).alias("test_positives"),
    ).first()
    remove_output(spark, split_dir)
    metrics = ev.threshold_metrics(counts, ["model"], 0.5).select(
        "model",
        F.lit(sizes["train_rows"]).cast("long").alias("train_rows"),
        F.lit(sizes["test_rows"]).cast("long").alias("test_rows"),
        F.lit(sizes["test_positives"]).cast("long").alias("test_positives"),
        "accuracy", "precision", "recall", "f1", "roc_auc",
    )
    metrics = spark.createDataFrame(metrics.collect(), METRIC_COLUMNS)
    write_csv(ev.roc_curve(counts, ["model"]), f"{out_dir}/roc_curve")
    write_csv(ev.confusion_matrix(counts, ["model"], 0.5), f"{out_dir}/confusion_matrix", single_file=True)
    write_csv(metrics.orderBy(F.col("roc_auc").desc_nulls_last(), "model"), f"{out_dir}/leaderboard",
              single_file=True)
    counts.unpersist()
    return TrainingResult(fitted, metrics, paths, out_dir, held_out)


def train_models(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Benchmark: logistic and forest fitted on training rows, compared on held-out rows."""
    out = out_dir or new_output_dir(spark, "training")
    return train_and_compare(book(spark, root), out).metrics


def class_weighted_training(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Benchmark with balanced class weights learned from the training rows."""
    out = out_dir or new_output_dir(spark, "weighted-training")
    return train_and_compare(book(spark, root), out, balanced=True).metrics


def outcome_model_training(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Train on what servicers report: which loans ended in default and which were repaid.

    One row per model and decision threshold from 0.10 to 0.90, all read from the
    held-out scores of one training run.
    """
    predictors = [*P.PREDICTORS, "branch_code"]
    loans = latest_by_key(
        book(spark, root).select(P.LOAN_KEY, P.LOAN_VERSION, *predictors), [P.LOAN_KEY], [P.LOAN_VERSION]
    )
    final = latest_status(read_table(spark, root, "loan_outcomes")).where(F.col("status").isin("default", "repaid"))
    ended = stored(loans.join(final.select(P.LOAN_KEY, "status"), P.LOAN_KEY), "ended-loans")
    result = train_and_compare(
        ended, out_dir or new_output_dir(spark, "outcome-training"),
        target="status", predictors=predictors, key=[P.LOAN_KEY],
    )
    return result.metrics_at(ev.threshold_grid(0.10, 0.90, 0.01))


def model_save_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Save both models, load them in a fresh session, score applicants with each copy."""
    out = out_dir or new_output_dir(spark, "save-load")
    result = train_and_compare(book(spark, root), out)
    fresh = spark.newSession()
    app = applicants(spark, root)
    parts = []
    for name, model in result.models.items():
        loaded = md.FittedModel.load(fresh, result.model_paths[name])
        both = md.default_probability(loaded, md.default_probability(model, app, "score_saved"), "score_loaded")
        parts.append(both.select(F.lit(name).alias("model"), "applicant_row_id", "score_saved", "score_loaded"))
    return parts[0].unionByName(parts[1])
