"""Calibrate a linear model's margin to the probability that a post is positive, using manual labels.

A margin ranks posts but does not indicate how often a prediction is correct. Isotonic regression fits the
non-decreasing curve from margin to positive rate with the least squared error, assuming nothing else about its shape.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, avg, coalesce, col, count, get, lit, when

from moodstream.execution import cached
from moodstream.functions.lookups import constant_array
from moodstream.models import linear
from moodstream.models.learners import TWO_CLASSES
from moodstream.models.linear import LinearModel
from moodstream.sources import artefacts


@dataclass(frozen=True)
class Calibration:
    """A piecewise linear curve with knots at ascending ``margins``, constant outside their range."""

    margins: tuple[float, ...] = ()
    probabilities: tuple[float, ...] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, margin_col: str = "margin", label_col: str = "hand"
    ) -> Calibration:
        """Fit on all rows labelled 0 or 1. If there are none, the curve has no knots.

        Rows are first aggregated by margin, so duplicates collapse into one weighted point. Margin ranges
        are then pooled in parallel, and only the endpoints of constant segments become knots.
        """
        by_margin = df.filter(col(label_col).isin(*TWO_CLASSES)).groupBy(
            col(margin_col).alias("features")
        )
        with cached(
            by_margin.agg(avg(label_col).alias("label"), count("*").alias("weight"))
        ) as points:
            if points.isEmpty():
                return cls()
            isotonic_model = IsotonicRegression(weightCol="weight").fit(points)
        return cls(
            tuple(map(float, isotonic_model.boundaries)),
            tuple(map(float, isotonic_model.predictions)),
        )

    def probability(self, margin: Column) -> Column:
        """Evaluate the curve at ``margin`` with a per-row binary search. Return null if there are no knots."""
        margins, probabilities = (
            constant_array(knots, "double")
            for knots in (self.margins, self.probabilities)
        )
        strides = constant_array(
            (1 << bit for bit in reversed(range(len(self.margins).bit_length()))), "int"
        )

        def advance(knot: Column, stride: Column) -> Column:
            return when(get(margins, knot + stride) <= margin, knot + stride).otherwise(
                knot
            )

        def interpolate(knot: Column) -> Column:
            (left, right), (low, high) = (
                (get(arr, knot), get(arr, knot + 1)) for arr in (margins, probabilities)
            )
            interpolated = when(
                margin > left, low + (high - low) * (margin - left) / (right - left)
            )
            return coalesce(interpolated, when(margin.isNotNull(), low))

        return aggregate(strides, lit(0), advance, interpolate)


@dataclass(frozen=True)
class CalibratedModel:
    """A linear model with its calibration. Once saved, it can also be loaded as a plain ``LinearModel``."""

    model: LinearModel
    calibration: Calibration

    @classmethod
    def fit(cls, model: LinearModel, labelled_df: DataFrame) -> CalibratedModel:
        """Calibrate on the ``text`` of all rows whose ``hand`` is 0 or 1, including duplicate and tokenless rows."""
        return cls(
            model,
            Calibration.fit(model.score(labelled_df.select("text", "hand"), "text")),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CalibratedModel:
        manifest = artefacts.read(spark, path, linear.KIND)
        if "calibration" not in manifest:
            raise ValueError(f"The model in {path} has not been calibrated.")
        calibration = Calibration(
            **{name: tuple(knots) for name, knots in manifest["calibration"].items()}
        )
        return cls(LinearModel.described_by(manifest), calibration)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the cleaning rules, weights and calibration as one file, atomically replacing any existing model."""
        artefacts.publish(
            spark,
            path,
            linear.KIND,
            {**self.model.describe(), "calibration": asdict(self.calibration)},
        )

    def score_nonempty(self, df: DataFrame, text_col: str = "value") -> DataFrame:
        """Drop rows without tokens and add ``margin``, ``predicted`` and ``probability``, in batch or streaming."""
        scored_df = self.model.score_nonempty(df, text_col)
        return scored_df.withColumn(
            "probability", self.calibration.probability(col("margin"))
        )
