"""Pipeline stages that make every family's fitted model one self-contained PipelineModel.

A saved model takes the nine raw features and returns ``p0``, ``p1``, ``p2``
and ``prediction``; scaling, when the family uses it, is a stage of the same
model, so training and scoring can never disagree on inputs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def double_literal(x: float) -> str:
    """An exact Spark SQL literal of a double."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def scaling_stage(means: dict[str, float], scales: dict[str, float], prefix: str = "z_") -> SQLTransformer:
    """Adds ``z_<f> = (f - mean) / scale`` for every feature, as a saved SQL stage."""
    cols = ", ".join(
        f"(CAST({f} AS DOUBLE) - {double_literal(means[f])}) / {double_literal(scales[f])} AS {prefix}{f}"
        for f in means
    )
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def argmax_stage(n_classes: int = 3) -> SQLTransformer:
    """Adds ``prediction``: the class with the largest probability, the lowest on ties."""
    arr = "array(" + ", ".join(f"p{k}" for k in range(n_classes)) + ")"
    return SQLTransformer(
        statement=f"SELECT *, CAST(array_position({arr}, array_max({arr})) - 1 AS INT) AS prediction FROM __THIS__"
    )


def with_probabilities(
    df: DataFrame, inputs: Sequence[str], classes: int, probabilities: Callable[[list[np.ndarray]], np.ndarray]
) -> DataFrame:
    """Adds ``p0 .. p<n-1>``, which a function of the input columns' values gives per row and class."""

    @F.arrow_udf("array<double>")
    def found(*columns: pa.Array) -> pa.Array:
        values = [c.to_numpy(zero_copy_only=False) for c in columns]
        rows = probabilities(values) if len(values[0]) else np.zeros((0, classes))
        return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), classes).cast(pa.list_(pa.float64()))

    scored = df.withColumn("_probabilities", found(*[F.col(c).cast("double") for c in inputs]))
    return scored.select(*df.columns, *[F.col("_probabilities")[k].alias(f"p{k}") for k in range(classes)])


class ClassProbabilities(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Turns an MLlib vector of class probabilities into ``p0 .. p<n-1>`` columns; missing classes get 0."""

    inputCols = Param(Params._dummy(), "inputCols", "the probability vector column", TypeConverters.toListString)
    numClasses = Param(Params._dummy(), "numClasses", "number of classes", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, numClasses=3):
        super().__init__()
        self._setDefault(numClasses=3)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        arr = vector_to_array(F.col(self.getOrDefault(self.inputCols)[0]))
        probs = [F.coalesce(F.get(arr, k), F.lit(0.0)) for k in range(self.getOrDefault(self.numClasses))]
        return df.select("*", *[p.alias(f"p{k}") for k, p in enumerate(probs)])


class GaussianNBScorer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Gaussian naive Bayes probabilities ``p0 .. p<n-1>`` from fitted class statistics.

    ``means`` and ``variances`` are flattened class-major (class, feature);
    a class with a null prior is absent and gets probability 0.
    """

    inputCols = Param(Params._dummy(), "inputCols", "feature columns", TypeConverters.toListString)
    priors = Param(Params._dummy(), "priors", "class priors, 0 when absent", TypeConverters.toListFloat)
    means = Param(Params._dummy(), "means", "class-major feature means", TypeConverters.toListFloat)
    variances = Param(Params._dummy(), "variances", "class-major smoothed variances", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, priors=None, means=None, variances=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        priors = self.getOrDefault(self.priors)
        means = self.getOrDefault(self.means)
        variances = self.getOrDefault(self.variances)
        nf = len(cols)
        scores = []
        for k, prior in enumerate(priors):
            if prior <= 0:
                scores.append(F.lit(None).cast("double"))
                continue
            s = F.lit(math.log(prior))
            for j, c in enumerate(cols):
                var = variances[k * nf + j]
                diff = F.col(c).cast("double") - F.lit(means[k * nf + j])
                s = s - F.lit(0.5) * (F.lit(math.log(2.0 * math.pi * var)) + diff * diff / F.lit(var))
            scores.append(s)
        top = F.greatest(*scores)
        exps = [F.coalesce(F.exp(s - top), F.lit(0.0)) for s in scores]
        total = sum(exps)
        return df.select("*", *[(e / total).alias(f"p{k}") for k, e in enumerate(exps)])
