"""Evaluation metrics over any table of labels and predictions or scores.

All heavy work is aggregation; ordered running counts are computed over range
partitions, so no step orders the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.operators.materialize import materialized
from cardiolens.operators.stages import literal_array


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: rows, correct, accuracy (null when there are no rows)."""
    hit = (F.col(label) == F.col(prediction)).cast("long")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(hit), F.lit(0)).alias("correct")).withColumn(
        "accuracy", F.when(F.col("rows") > 0, F.col("correct") / F.col("rows"))
    )


def confusion_matrix(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Counts by (actual, predicted) over the sorted union of classes, zero cells included.

    Rows are counted in one aggregation, and only the list of classes reaches
    the driver; the grid of all cells is made by Spark and joined to the counts.
    """
    kind = df.schema[label].dataType
    counts = materialized(df.groupBy(F.col(label).cast(kind).alias("actual"), F.col(prediction).cast(kind).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")))
    found = counts.select("actual").union(counts.select("predicted")).distinct().collect()
    classes = literal_array(sorted(r[0] for r in found if r[0] is not None), kind)
    grid = df.sparkSession.range(1).select(F.explode(classes).alias("actual")).select("actual", F.explode(classes).alias("predicted"))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def classification_report(confusion: DataFrame, label_format=None) -> DataFrame:
    """Precision, recall, f1-score and support per class, then 'accuracy',
    'macro avg' and 'weighted avg' rows, from a confusion matrix table.

    A zero denominator gives 0. The accuracy row repeats the accuracy in its
    three score columns and holds the row count as support.
    """
    per_class = (
        confusion.select(F.explode(F.array(
            F.struct(F.col("actual").alias("cls"), F.col("count").alias("support"), F.lit(0).cast("long").alias("pred"),
                     F.when(F.col("actual") == F.col("predicted"), F.col("count")).otherwise(F.lit(0)).cast("long").alias("tp")),
            F.struct(F.col("predicted").alias("cls"), F.lit(0).cast("long").alias("support"), F.col("count").alias("pred"),
                     F.lit(0).cast("long").alias("tp")),
        )).alias("s"))
        .groupBy("s.cls").agg(F.sum("s.support").alias("support"), F.sum("s.pred").alias("pred"), F.sum("s.tp").alias("tp"))
    )
    zero = F.lit(0.0)
    precision = F.when(F.col("pred") > 0, F.col("tp") / F.col("pred")).otherwise(zero)
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(zero)
    scored = per_class.withColumns({"precision": precision, "recall": recall}).withColumn(
        "f1_score",
        F.when((F.col("precision") + F.col("recall")) > 0,
               F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(zero),
    )
    whole = F.col("cls").cast("double") == F.floor(F.col("cls").cast("double"))
    label_col = F.when(whole, F.col("cls").cast("long").cast("string")).otherwise(F.col("cls").cast("string"))
    label_col = label_col if label_format is None else label_format(F.col("cls"))
    class_rows = scored.select(
        label_col.alias("label"), "precision", "recall", "f1_score", F.col("support").cast("double").alias("support"),
        F.col("cls").cast("double").alias("_order"),
    )
    totals = scored.agg(
        F.sum("support").alias("n"), F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1_score").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1_score") * F.col("support")).alias("wf"),
    )
    n = F.col("n").cast("double")
    acc = F.when(F.col("n") > 0, F.col("tp") / n).otherwise(zero)
    weighted = lambda c: F.when(F.col("n") > 0, F.col(c) / n).otherwise(zero)
    summary = totals.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1_score"),
                 n.alias("support"), F.lit(1e300).alias("_order")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1_score"), n.alias("support"), F.lit(2e300).alias("_order")),
        F.struct(F.lit("weighted avg").alias("label"), weighted("wp").alias("precision"), weighted("wr").alias("recall"),
                 weighted("wf").alias("f1_score"), n.alias("support"), F.lit(3e300).alias("_order")),
    )).alias("r")).select("r.*")
    return class_rows.unionByName(summary).orderBy("_order").drop("_order")


def score_counts(df: DataFrame, label: str, score: str, positive=1, by: list[str] | None = None) -> DataFrame:
    """Positives and negatives per distinct score (rows with a null label or score dropped), for each group of ``by``."""
    is_pos = (F.col(label) == F.lit(positive)).cast("long")
    return (
        df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
        .groupBy(*by or [], F.col(score).cast("double").alias("score"))
        .agg(F.sum(is_pos).alias("pos"), F.sum(F.lit(1) - is_pos).alias("neg"))
    )


def _range_buckets(counts: DataFrame, by: list[str], scores_per_bucket: int) -> DataFrame:
    """Deal distinct scores to range partitions, from the highest score of the first group
    down, and store them with the number of their partition as ``bucket``."""
    parts = -(-counts.count() // scores_per_bucket)
    if parts < 2:
        return counts.withColumn("bucket", F.lit(0))
    ranged = counts.repartitionByRange(parts, *by, F.desc("score"))
    return materialized(ranged.withColumn("bucket", F.spark_partition_id()))


def running_counts_from_top(counts: DataFrame, by: list[str] | None = None, scores_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``tp`` and ``fp``: positives and negatives with score >= each
    distinct score of the group, plus ``next_pos``/``next_neg`` (counts at the next lower
    score, null at the lowest).

    Each range partition is ordered in its own task, and the totals of the
    partitions before it (one row per partition and group) give the offsets. However
    many scores there are, a task orders about ``scores_per_bucket`` of them.
    """
    by = by or []
    tagged = _range_buckets(counts, by, scores_per_bucket)
    earlier = Window.partitionBy(*by).orderBy("bucket")
    offsets = tagged.groupBy(*by, "bucket").agg(
        F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg"), F.max_by(F.struct("pos", "neg"), "score").alias("b_top"),
    ).select(
        *by, "bucket", (F.sum("b_pos").over(earlier) - F.col("b_pos")).alias("pos_above"),
        (F.sum("b_neg").over(earlier) - F.col("b_neg")).alias("neg_above"), F.lead("b_top").over(earlier).alias("lower_top"))
    w = Window.partitionBy(*by, "bucket").orderBy(F.desc("score"))
    within = tagged.select(
        *by, "score", "pos", "neg", "bucket",
        F.sum("pos").over(w).alias("cum_pos"), F.sum("neg").over(w).alias("cum_neg"),
        F.lead(F.struct("pos", "neg")).over(w).alias("next_in_bucket"),
    )
    joined = within.join(offsets, [*by, "bucket"])
    nxt = F.coalesce(F.col("next_in_bucket"), F.col("lower_top"))
    return joined.select(
        *by, "score", "pos", "neg",
        (F.col("cum_pos") + F.col("pos_above")).alias("tp"),
        (F.col("cum_neg") + F.col("neg_above")).alias("fp"),
        nxt["pos"].alias("next_pos"), nxt["neg"].alias("next_neg"),
    )


def ranked_scores(df: DataFrame, label: str, score: str, positive=1) -> DataFrame:
    """The running counts that both the curve and its area are read from, computed once."""
    return materialized(running_counts_from_top(materialized(score_counts(df, label, score, positive))))


def _totals(counts: DataFrame) -> tuple[int, int]:
    """All positives and negatives."""
    return tuple(counts.agg(F.coalesce(F.sum("pos"), F.lit(0)), F.coalesce(F.sum("neg"), F.lit(0))).first())


def roc_curve(df: DataFrame, label: str, score: str, positive=1, drop_intermediate: bool = True) -> DataFrame:
    """Receiver operating curve: one point per distinct score, descending."""
    return curve_from_ranked(ranked_scores(df, label, score, positive), drop_intermediate)


def curve_from_ranked(running: DataFrame, drop_intermediate: bool = True) -> DataFrame:
    """The curve's points from ``ranked_scores``.

    At threshold t, tp and fp count positives and negatives scoring >= t. An
    interior point is dropped when both second differences are zero, which
    is when its own counts equal those of the next lower score. A first point
    at +Infinity with rates 0, 0 is added. Rates are null for a missing class.
    """
    positives, negatives = _totals(running)
    top = (F.col("tp") == F.col("pos")) & (F.col("fp") == F.col("neg"))
    last = F.col("next_pos").isNull()
    same_as_next = (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
    keep = top | last | ~same_as_next if drop_intermediate else F.lit(True)
    points = running.where(keep).select(F.col("score").alias("threshold"), "tp", "fp")
    start = running.sparkSession.range(1).select(
        F.lit(float("inf")).alias("threshold"), F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"))
    both = positives > 0 and negatives > 0
    rate = lambda c, n: (F.col(c) / F.lit(n) if both else F.lit(None)).cast("double")
    return points.unionByName(start).select("threshold", rate("fp", negatives).alias("fpr"), rate("tp", positives).alias("tpr"))


def roc_auc(df: DataFrame, label: str, score: str, positive=1, by: list[str] | None = None) -> DataFrame:
    """One row: auc, positives, negatives. With ``by``, one row for each group of these columns, which hold no nulls."""
    return auc_from_ranked(running_counts_from_top(materialized(score_counts(df, label, score, positive, by)), by), by)


def auc_from_ranked(running: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The area from ``ranked_scores``: the chance that a random positive
    outscores a random negative, ties counting one half, which equals the
    trapezoid area under the curve. The pair count is summed exactly in decimal
    arithmetic; auc is null when a class is absent."""
    above = F.col("tp") - F.col("pos")
    pairs = F.col("neg").cast("decimal(38,0)") * (F.lit(2) * above + F.col("pos")).cast("decimal(38,0)")
    area = running.groupBy(*by or []).agg(
        F.sum(pairs).cast("double").alias("twice_pairs"), F.coalesce(F.sum("pos"), F.lit(0)).alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).alias("negatives"))
    return area.select(
        *by or [],
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("twice_pairs") / (F.lit(2.0) * F.col("positives") * F.col("negatives"))).alias("auc"),
        F.col("positives").cast("long"), F.col("negatives").cast("long"))


def binned_roc_auc(df: DataFrame, label: str, score: str, positive=1, digits: int = 4) -> DataFrame:
    """Approximate AUC for very large tables.

    Scores are rounded to ``digits`` decimals, and those below 0.1 to as many
    significant digits, so that the small scores of rare events stay apart. Rows
    are read once and the shuffle carries a few counts per task. The exact AUC is
    then taken over the rounded scores, equal ones counting one half. Positives
    and negatives stay exact.
    """
    value = F.col(score).cast("double")
    scale = F.pow(F.lit(10.0), digits - 1 - F.floor(F.log10(F.abs(value))))
    small = F.abs(value).between(1e-290, 0.1)
    cell = F.when(small, F.bround(value * scale) / scale).otherwise(F.bround(value, digits))
    return roc_auc(df.select(F.col(label).alias("label"), cell.alias("cell")), "label", "cell", positive)
