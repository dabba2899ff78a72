"""Training, evaluating and explaining the heart-disease random forest.

``train_risk_model`` writes everything later jobs read: the processed table,
the stratified and standardized split, the scaler and one ``PipelineModel``
that turns raw patient-shaped records into predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens import presets
from cardiolens.operators import metrics
from cardiolens.operators.forest import class_probability, feature_importances, forest_classifier, stable_layout
from cardiolens.operators import split as splitting
from cardiolens.operators.stages import ClassIndex, ClassIndexModel, FeatureVector, PopulationScaler, PopulationScalerModel
from cardiolens.operators.validate import require_columns
from cardiolens.plans import preprocessing as prep
from cardiolens.plans import workspace as ws
from cardiolens.plans.sql_parts import processed_sql
from cardiolens.sources.reports import write_report

RISK_FOREST_DEPTH = 10
PREPARED_COLUMNS = ["record_id", "split"] + presets.FEATURE_ORDER + [presets.LABEL]


def paths(spark: SparkSession, source: str) -> dict:
    root = ws.workspace(spark, source, "patients")
    names = ["prepared", "scaler", "risk_model", "scored_test", "evaluation", "confusion", "roc_curve", "roc_auc",
             "importances", "train_metrics", "features", "target", "train_features", "train_target", "test_features", "test_target",
             "tuned_model", "tuning", "tuned_metrics", "permutation_importances"]
    return {n: f"{root}/{n}" for n in names}


# --- split and scaling --------------------------------------------------------

def stratified_split_sizes(spark: SparkSession, source: str, test_size: float = presets.TEST_SIZE) -> DataFrame:
    """Exact per-class train and test sizes for the processed records."""
    return splitting.split_sizes(prep.processed_patients(spark, source), presets.LABEL, test_size)


def stratified_split(spark: SparkSession, source: str, test_size: float = presets.TEST_SIZE,
                     seed: int = presets.DEFAULT_SEED) -> DataFrame:
    """Train or test for every processed record, seeded by record key."""
    processed = prep.processed_patients(spark, source)
    return splitting.stratified_split(processed, presets.LABEL, "record_id", test_size, seed).select(
        "record_id", presets.LABEL, "split")


def prepare_training_split(spark: SparkSession, source: str, test_size: float = presets.TEST_SIZE,
                           seed: int = presets.DEFAULT_SEED) -> DataFrame:
    """Stratified split plus standardization with train-only statistics; writes
    the scaler, the prepared table (partitioned by split), and from it the
    features and the target of each side as tables of their own."""
    p = paths(spark, source)
    processed = prep.processed_patients(spark, source)
    require_columns(processed, [presets.LABEL] + presets.SCALED_COLUMNS)
    split = splitting.stratified_split(processed, presets.LABEL, "record_id", test_size, seed)
    scaler = PopulationScaler(inputCols=presets.SCALED_COLUMNS).fit(split.where(F.col("split") == "train"))
    scaler.write().overwrite().save(p["scaler"])
    ws.commit(spark, p["scaler"])
    prepared = scaler.transform(split).select(*PREPARED_COLUMNS)
    prepared = ws.write_table(prepared, p["prepared"], partition_by=["split"]).select(*PREPARED_COLUMNS)
    for side in ("train", "test"):
        rows = prepared.where(F.col("split") == side)
        ws.write_table(rows.select("record_id", *presets.FEATURE_ORDER), p[f"{side}_features"])
        ws.write_table(rows.select("record_id", presets.LABEL), p[f"{side}_target"])
    return prepared


def split_features_target(spark: SparkSession, source: str) -> DataFrame:
    """Write the feature table (record_id and the 13 features in training
    order) and the target table; return their join on record_id."""
    p = paths(spark, source)
    processed = prep.processed_patients(spark, source)
    features = ws.write_table(processed.select("record_id", *presets.FEATURE_ORDER), p["features"])
    target = ws.write_table(processed.select("record_id", presets.LABEL), p["target"])
    return features.join(target, "record_id").select("record_id", *presets.FEATURE_ORDER, presets.LABEL)


# --- the model ----------------------------------------------------------------

def _forest_tail(model: PipelineModel) -> PipelineModel:
    """The stages that score standardized feature rows: class index onward."""
    stages = model.stages
    start = next(i for i, s in enumerate(stages) if isinstance(s, ClassIndexModel))
    return PipelineModel(stages=stages[start:])


def load_risk_model(spark: SparkSession, source: str) -> PipelineModel:
    """The saved risk model; fails clearly when it was never trained."""
    path = paths(spark, source)["risk_model"]
    if not ws.committed(spark, path):
        raise FileNotFoundError(f"no saved risk model at {path}; run train_risk_model on these tables first")
    return PipelineModel.load(path)


def saved_test_rows(spark: SparkSession, source: str) -> DataFrame:
    prepared = ws.read_committed(spark, paths(spark, source)["prepared"], "prepared train/test table")
    return prepared.where(F.col("split") == "test")


def ensure_risk_model(spark: SparkSession, source: str) -> None:
    """Train the risk model for these tables unless one is already saved."""
    p = paths(spark, source)
    if not (ws.committed(spark, p["risk_model"]) and ws.committed(spark, p["prepared"])):
        train_risk_model(spark, source)


def score_prepared(model: PipelineModel, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Class-1 probability and predicted class of standardized feature rows, next to the ``keep`` columns."""
    tail = _forest_tail(model)
    index = tail.stages[0]
    classes = index.classes()
    positive = classes.index(1.0) if 1.0 in classes else len(classes) - 1
    scored = tail.transform(rows)
    return scored.select(
        "record_id", presets.LABEL, *keep or [],
        index.to_class(F.col("prediction")).alias("predicted"),
        class_probability(F.col("probability"), positive).alias("probability"),
    )


def score_processed(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Class-1 ``probability`` of processed, not yet standardized, patient rows, next to the ``keep`` columns."""
    scaler = next(s for s in model.stages if isinstance(s, PopulationScalerModel))
    tail = _forest_tail(model)
    classes = tail.stages[0].classes()
    positive = classes.index(1.0) if 1.0 in classes else len(classes) - 1
    scored = tail.transform(scaler.transform(rows.select(*keep, *presets.FEATURE_ORDER)))
    return scored.select(*keep, class_probability(F.col("probability"), positive).alias("probability"))


def _evaluate(spark: SparkSession, source: str, model: PipelineModel, test: DataFrame) -> dict:
    """Score the test rows once (written), then derive every metric from them."""
    p = paths(spark, source)
    scored = ws.write_table(score_prepared(model, test), p["scored_test"])
    confusion = ws.write_table(metrics.confusion_matrix(scored, presets.LABEL, "predicted"), p["confusion"])
    report = metrics.classification_report(confusion)
    write_report(report, p["evaluation"])
    ranked = metrics.ranked_scores(scored, presets.LABEL, "probability")
    curve = ws.write_table(metrics.curve_from_ranked(ranked), p["roc_curve"])
    auc = ws.write_table(metrics.auc_from_ranked(ranked), p["roc_auc"])
    return {"scored": scored, "confusion": confusion, "report": report, "curve": curve, "auc": auc}


def fit_forest(rows: DataFrame, num_trees: int, max_depth: int, seed: int) -> PipelineModel:
    """Class index, feature vector and forest, fitted on standardized rows in a stable layout."""
    return Pipeline(stages=[
        ClassIndex(inputCols=[presets.LABEL], outputCol="label"),
        FeatureVector(inputCols=presets.FEATURE_ORDER, outputCol="features"),
        forest_classifier(num_trees, seed, max_depth=max_depth, features_per_split=presets.FEATURES_PER_SPLIT),
    ]).fit(rows)


def with_preparation(spark: SparkSession, source: str, fitted: PipelineModel) -> PipelineModel:
    """One model from raw records to predictions: saved preprocessor, saved scaler and fitted forest."""
    scaler = PopulationScalerModel.load(paths(spark, source)["scaler"])
    return PipelineModel(stages=[*prep.saved_preprocessor(spark, source).stages, scaler, *fitted.stages])


def train_risk_model(spark: SparkSession, source: str, num_trees: int = presets.RISK_FOREST_TREES,
                     seed: int = presets.DEFAULT_SEED, max_depth: int = RISK_FOREST_DEPTH) -> DataFrame:
    """Train the forest end to end from raw patient records and report its
    hold-out quality: train_rows, test_rows, accuracy, roc_auc, majority_share."""
    p = paths(spark, source)
    prepared = prepare_training_split(spark, source)
    train = prepared.where(F.col("split") == "train")
    test = prepared.where(F.col("split") == "test")
    n_train = train.count()
    fitted = fit_forest(stable_layout(train, "record_id", n_train), num_trees, max_depth, seed)
    model = with_preparation(spark, source, fitted)
    model.write().overwrite().save(p["risk_model"])
    ws.commit(spark, p["risk_model"])
    results = _evaluate(spark, source, model, test)
    explain_risk_model(spark, source)
    cm = results["confusion"]
    summary = cm.agg(
        F.sum("count").alias("n"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count"))).alias("hit"))
    majority = cm.groupBy("actual").agg(F.sum("count").alias("c")).agg(F.max("c").alias("m"))
    s = summary.collect()[0]
    m = majority.collect()[0]
    a = results["auc"].collect()[0]
    rows = [("train_rows", float(n_train)), ("test_rows", float(s["n"])),
            ("accuracy", float(s["hit"] or 0) / s["n"] if s["n"] else None),
            ("roc_auc", a["auc"]), ("majority_share", float(m["m"]) / s["n"] if s["n"] else None)]
    return ws.write_table(spark.createDataFrame(rows, "metric string, value double"), p["train_metrics"])


def evaluate_risk_model(spark: SparkSession, source: str) -> DataFrame:
    """Score the saved test split with the saved forest; write the report
    (CSV and text), confusion matrix, ROC curve and its area; return the report."""
    model = load_risk_model(spark, source)
    test = saved_test_rows(spark, source)
    return _evaluate(spark, source, model, test)["report"]


def saved_model_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Accuracy of the saved model on its saved test rows, and their number."""
    model = load_risk_model(spark, source)
    test = saved_test_rows(spark, source)
    scored = score_prepared(model, test)
    return metrics.accuracy(scored, presets.LABEL, "predicted").select(
        "accuracy", F.col("rows").alias("test_rows"))


def explain_risk_model(spark: SparkSession, source: str) -> DataFrame:
    """Impurity importances of the saved forest, named in training order and
    ranked; written sorted from most to least important."""
    model = load_risk_model(spark, source)
    forest = next(s for s in model.stages if isinstance(s, RandomForestClassificationModel))
    names = next(s for s in model.stages if isinstance(s, FeatureVector)).getOrDefault("inputCols")
    table = feature_importances(forest, names).orderBy("rank")
    return ws.write_table(table.coalesce(1), paths(spark, source)["importances"]).orderBy("rank")


# --- entry points that train on first use ------------------------------------

def evaluate_saved_risk_model(spark: SparkSession, source: str) -> DataFrame:
    """``evaluate_risk_model`` for these tables, training the model first if none is saved."""
    ensure_risk_model(spark, source)
    return evaluate_risk_model(spark, source)


def saved_risk_model_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """``saved_model_accuracy`` for these tables, training the model first if none is saved."""
    ensure_risk_model(spark, source)
    return saved_model_accuracy(spark, source)


def explain_saved_risk_model(spark: SparkSession, source: str) -> DataFrame:
    """``explain_risk_model`` for these tables, training the model first if none is saved."""
    ensure_risk_model(spark, source)
    return explain_risk_model(spark, source)


def split_sizes_sql(relation: str, label: str, label_type: str, test_size: float = presets.TEST_SIZE) -> str:
    """Reference SQL of exact stratified split sizes over ``relation``."""
    return f"""
WITH c AS (SELECT {label} AS class, count(*) AS total FROM ({relation}) GROUP BY 1),
n AS (SELECT sum(total) AS n, CAST(ceil({test_size!r}::DOUBLE * sum(total)) AS BIGINT) AS n_test FROM c),
b AS (SELECT class, total, n.n - n.n_test AS n_train, ((n.n - n.n_test) * total) // n.n AS base,
             ((n.n - n.n_test) * total) % n.n AS rem FROM c, n),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, class) AS rk, n_train - sum(base) OVER () AS missing FROM b)
SELECT CAST(class AS {label_type}) AS class, total,
       CAST(base + CASE WHEN rk <= missing THEN 1 ELSE 0 END AS BIGINT) AS train,
       CAST(total - base - CASE WHEN rk <= missing THEN 1 ELSE 0 END AS BIGINT) AS test
FROM r"""


STRATIFIED_SPLIT_SIZES_SQL = split_sizes_sql(processed_sql(), "heart_disease", "DOUBLE")


SPLIT_FEATURES_TARGET_SQL = f"""
SELECT record_id, {", ".join(presets.FEATURE_ORDER)}, heart_disease FROM ({processed_sql()})"""
