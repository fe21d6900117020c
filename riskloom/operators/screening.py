"""Probability cutoffs for screening: catch a required share of the high-risk rows with few false alarms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import safe_ratio
from riskloom.operators.running import running_totals

SENSITIVITY_TARGET = 0.9


def screening_cutoffs(scores: DataFrame, target: float = SENSITIVITY_TARGET, high: int = 2) -> DataFrame:
    """Per ``run_id``, the largest score of class ``high`` at which at least ``target`` of that class's rows are flagged.

    Rows with a score of the cutoff or more are flagged, equal scores together. Returns the flagged rows, sensitivity,
    specificity and precision at the cutoff; a run without rows of the class has only its counts.
    Rows are first counted by score, then summed from the highest score down.
    """
    score = F.get("probability", high)
    positive = F.col("label") == high
    counts = scores.groupBy("run_id", score.alias("score")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(positive).alias("p")
    )
    runs = counts.groupBy("run_id").agg(F.sum("n").alias("n_rows"), F.sum("p").alias("n_positive"))
    # Running totals go up, so scores change their sign.
    flagged = running_totals(counts.withColumn("down", -F.col("score")), ["run_id"], "down", ["n", "p"], 1 / 256)
    enough = flagged.join(runs, "run_id").where(safe_ratio(F.col("upto_p"), F.col("n_positive")) >= F.lit(float(target)))
    best = enough.groupBy("run_id").agg(F.max_by(F.struct("score", "upto_n", "upto_p"), "score").alias("at"))
    hits, alarms = F.col("at.upto_p"), F.col("at.upto_n")
    others = F.col("n_rows") - F.col("n_positive")
    return runs.join(best, "run_id", "left").select(
        "run_id",
        "n_rows",
        "n_positive",
        F.col("at.score").alias("cutoff"),
        alarms.alias("n_flagged"),
        safe_ratio(hits, F.col("n_positive")).alias("sensitivity"),
        safe_ratio(others - (alarms - hits), others).alias("specificity"),
        safe_ratio(hits, alarms).alias("precision"),
    )
