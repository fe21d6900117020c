"""Classification metrics of evaluation runs, all from one confusion table.

Accuracy and the F1 family come from ``groupBy(run, label, prediction)
.count()``: a partial aggregation whose output is at most classes^2 rows per
run, whatever the run sizes. ROC areas need an ordering by score; the exact
one aggregates by distinct score first and takes running sums in two levels
(score buckets, then scores inside a bucket), so no window ever holds a whole
run; the approximate one works on a fixed-width score histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom import preset
from riskloom.functions import round_half_even, safe_ratio


def confusion_matrix(
    scores: DataFrame, by: list[str] | None = None, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Rows per group, true class and predicted class; empty cells are absent."""
    by = by or ["run_id"]
    return scores.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )


def accuracy_from_confusion(confusion: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows, correct rows and their ratio per group."""
    by = by or ["run_id"]
    agg = confusion.groupBy(*by).agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0))).alias("n_correct"),
    )
    return agg.select(
        *by,
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_correct").cast("bigint").alias("n_correct"),
        safe_ratio(F.col("n_correct"), F.col("n_rows")).alias("accuracy"),
    )


def f1_from_confusion(confusion: DataFrame, by: list[str] | None = None) -> DataFrame:
    """tp, fp, fn, support and F1 per group and class taking part.

    A class takes part when it occurs as a label or as a prediction. Each
    confusion cell contributes to its label's row and its prediction's row.
    """
    by = by or ["run_id"]
    cells = confusion.select(
        *by,
        F.explode(
            F.array(
                F.struct(
                    F.col("label").alias("class"),
                    F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).alias("tp"),
                    F.lit(0).cast("bigint").alias("fp"),
                    F.when(F.col("label") != F.col("prediction"), F.col("n")).otherwise(0).alias("fn"),
                ),
                F.struct(
                    F.col("prediction").alias("class"),
                    F.lit(0).cast("bigint").alias("tp"),
                    F.when(F.col("label") != F.col("prediction"), F.col("n")).otherwise(0).alias("fp"),
                    F.lit(0).cast("bigint").alias("fn"),
                ),
            )
        ).alias("c"),
    ).select(*by, "c.*")
    per_class = cells.groupBy(*by, "class").agg(
        F.sum("tp").cast("bigint").alias("tp"),
        F.sum("fp").cast("bigint").alias("fp"),
        F.sum("fn").cast("bigint").alias("fn"),
    )
    f1 = F.coalesce(
        safe_ratio(F.lit(2) * F.col("tp"), F.lit(2) * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0)
    )
    return per_class.select(
        *by,
        F.col("class").cast("int").alias("class"),
        "tp",
        "fp",
        "fn",
        (F.col("tp") + F.col("fn")).alias("support"),
        f1.alias("f1"),
    )


def f1_summary(per_class: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per group: classes taking part, macro F1, weighted F1 and F1 of classes 0..2."""
    by = by or ["run_id"]
    return per_class.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("n_classes"),
        F.avg("f1").alias("f1_macro"),
        safe_ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("f1_weighted"),
        *[F.max(F.when(F.col("class") == k, F.col("f1"))).alias(f"f1_class{k}") for k in preset.CLASSES],
    )


def _class_scores(scores: DataFrame, by: list[str], probability: str, label: str, n_classes: int) -> DataFrame:
    """One row per input row and class: the class's score and whether the row is of that class."""
    return scores.select(
        *by,
        F.posexplode(F.slice(F.col(probability), 1, n_classes)).alias("k", "score"),
        F.col(label).alias("_label"),
    ).select(*by, F.col("k").cast("int").alias("k"), "score", (F.col("_label") == F.col("k")).alias("pos"))


def _auc_wide(areas: DataFrame, by: list[str], n_classes: int) -> DataFrame:
    """Pivot per-class areas to ``auc_class<k>`` columns and their macro mean."""
    wide = areas.groupBy(*by).agg(
        *[F.max(F.when(F.col("k") == k, F.col("auc"))).alias(f"auc_class{k}") for k in range(n_classes)],
        F.count(F.lit(1)).alias("_n"),
    )
    cls = [F.col(f"auc_class{k}") for k in range(n_classes)]
    any_null = F.exists(F.array(*cls), lambda x: x.isNull())
    macro = F.when(~any_null, sum(cls) / F.lit(float(n_classes)))
    return wide.select(*by, *cls, macro.alias("auc_macro"))


def _area(pairs: DataFrame, by: list[str]) -> DataFrame:
    """Area from rows of (pos count, neg count, neg count strictly below) per distinct score."""
    per_class = pairs.groupBy(*by, "k").agg(
        F.sum(F.col("p") * (F.col("neg_below") + F.col("q") / F.lit(2.0))).alias("u"),
        F.sum("p").alias("P"),
        F.sum("q").alias("N"),
    )
    return per_class.select(
        *by, "k", F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("u") / (F.col("P") * F.col("N"))).alias("auc")
    )


def auc_ovr(
    scores: DataFrame,
    by: list[str] | None = None,
    probability: str = "probability",
    label: str = "label",
    n_classes: int = 3,
    buckets: int = 1024,
) -> DataFrame:
    """Exact one-versus-rest ROC areas per group, tied scores counted half.

    Rows are first reduced to one row per group, class and distinct score
    with its positive and negative counts. Negatives below a score are the
    negatives of earlier buckets (a window over at most ``buckets + 1`` bucket
    totals per group and class) plus those of earlier scores in the same
    bucket (a window over one bucket only).
    """
    by = by or ["run_id"]
    keyed = _class_scores(scores, by, probability, label, n_classes)
    per_score = keyed.groupBy(*by, "k", "score").agg(
        F.count_if(F.col("pos")).alias("p"), F.count_if(~F.col("pos")).alias("q")
    )
    bucket = F.floor(F.col("score") * F.lit(float(buckets))).cast("long")
    per_score = per_score.withColumn("bucket", bucket)
    bucket_totals = per_score.groupBy(*by, "k", "bucket").agg(F.sum("q").alias("bq"))
    w_buckets = Window.partitionBy(*by, "k").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_offsets = bucket_totals.select(
        *by, "k", "bucket", F.coalesce(F.sum("bq").over(w_buckets), F.lit(0)).alias("q_before_bucket")
    )
    w_scores = Window.partitionBy(*by, "k", "bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    within = per_score.withColumn("q_before_score", F.coalesce(F.sum("q").over(w_scores), F.lit(0)))
    pairs = within.join(bucket_offsets, [*by, "k", "bucket"]).select(
        *by, "k", "p", "q", (F.col("q_before_bucket") + F.col("q_before_score")).alias("neg_below")
    )
    return _auc_wide(_area(pairs, by), by, n_classes)


def approx_auc_ovr(
    scores: DataFrame,
    by: list[str] | None = None,
    probability: str = "probability",
    label: str = "label",
    n_classes: int = 3,
    bins: int = 10000,
    tolerance: float = 0.005,
) -> DataFrame:
    """One-versus-rest ROC areas from a ``bins``-wide score histogram, within ``tolerance`` of the exact ones.

    Pairs in different bins are ordered exactly; pairs in one bin count half,
    so a class's error is at most half the share of positive-negative pairs
    that share a bin. That bound is computed with the histogram; the few
    groups whose bound exceeds ``tolerance`` (scores crowded into a bin) are
    computed exactly instead, so every value honours the tolerance. The
    histogram is one partial aggregation into at most ``bins + 1`` cells per
    group and class.
    """
    by = by or ["run_id"]
    keyed = _class_scores(scores, by, probability, label, n_classes)
    hist = keyed.groupBy(*by, "k", F.floor(F.col("score") * F.lit(float(bins))).cast("long").alias("bin")).agg(
        F.count_if(F.col("pos")).alias("p"), F.count_if(~F.col("pos")).alias("q")
    )
    w = Window.partitionBy(*by, "k").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    pairs = hist.select(*by, "k", "p", "q", F.coalesce(F.sum("q").over(w), F.lit(0)).alias("neg_below"))
    areas = _area(pairs, by).withColumn("auc", F.least(F.greatest(F.col("auc"), F.lit(0.0)), F.lit(1.0)))
    bound = hist.groupBy(*by, "k").agg(
        (F.lit(0.5) * safe_ratio(F.sum(F.col("p") * F.col("q")), F.sum("p") * F.sum("q"))).alias("bound")
    )
    loose = bound.where(F.col("bound") > F.lit(float(tolerance))).select(*by).distinct()
    approx = _auc_wide(areas, by, n_classes).join(loose, by, "left_anti")
    exact = auc_ovr(scores.join(loose, by, "left_semi"), by, probability, label, n_classes)
    return approx.unionByName(exact)


def metrics_report(scores: DataFrame, by: list[str] | None = None, places: int = 4) -> DataFrame:
    """The seven test metrics per group, each rounded to ``places``."""
    by = by or ["run_id"]
    confusion = confusion_matrix(scores, by)
    acc = accuracy_from_confusion(confusion, by)
    f1 = f1_summary(f1_from_confusion(confusion, by), by)
    auc = auc_ovr(scores, by)
    joined = acc.join(f1, by).join(auc, by, "left")

    def r(c: str):
        return round_half_even(F.col(c), places).alias(c)

    return joined.select(
        *by,
        "n_rows",
        r("accuracy"),
        r("f1_macro"),
        r("f1_weighted"),
        r("auc_macro"),
        r("f1_class0"),
        r("f1_class1"),
        r("f1_class2"),
    )
