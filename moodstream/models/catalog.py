"""Catalogue of published models, stored as a models table and a terms table.

The catalogue grows with every retraining, so it is never loaded in full: a job either loads the one or two
models it needs or iterates over them in groups of bounded size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lead,
    lit,
    unix_micros,
    when,
)

from moodstream.execution import collect_bounded
from moodstream.functions.lookups import MAX_ENTRIES
from moodstream.functions.tokens import Cleaner
from moodstream.models.linear import LinearModel, predict_label
from moodstream.operators.words import filter_rows_with_tokens
from moodstream.session import create_scratch_dir

MODELS_PER_GROUP = 32
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class PublishedModel:
    model_id: int
    published_at: datetime
    model: LinearModel


@dataclass(frozen=True)
class ModelCatalog:
    """Models stored in ``saved_models(model_id, published_at, intercept)``, ``model_terms(model_id, term, weight)``."""

    saved_models: DataFrame
    model_terms: DataFrame
    cleaner: Cleaner

    def first(self) -> PublishedModel:
        """Return the model with the lowest ``model_id``."""
        return self._one(asc("model_id"))

    def current(self) -> PublishedModel:
        """Return the model with the highest ``model_id``."""
        return self._one(desc("model_id"))

    def groups(self) -> Iterator[list[PublishedModel]]:
        """Iterate over all models in groups, ordered by ``model_id``. An empty catalogue yields one empty group."""
        return map(self._with_terms, self._in_groups(self._headers(), "model_id"))

    def report(
        self, build_report: Callable[[list[PublishedModel]], DataFrame]
    ) -> DataFrame:
        """Union the output of ``build_report`` over all groups, writing each result before loading the next group."""
        spark = self.saved_models.sparkSession
        path = create_scratch_dir(spark, "model-report")
        for group in self.groups():
            report_df = build_report(group)
            report_df.write.mode("append").parquet(path)
        return spark.read.schema(report_df.schema).parquet(path)

    def score_as_of_arrival(self, posts: DataFrame) -> Iterator[DataFrame]:
        """Add ``model_id`` and ``predicted`` using the model that was active at each row's ``received_at``.

        Both are null for rows that predate the first model, and rows without tokens are dropped. Only models active
        during the time range of ``posts`` are loaded. Yields one DataFrame for each model group's time interval.
        """
        arrival = unix_micros("received_at")
        earliest, latest = posts.agg(F.min(arrival), F.max(arrival)).first()
        valid_until = lead("micros").over(Window.orderBy("micros", "model_id"))
        overlaps = coalesce(col("until") > greatest("micros", lit(earliest)), lit(True))
        active = (
            self._headers()
            .withColumn("until", valid_until)
            .filter(overlaps & (col("micros") <= lit(latest)))
        )

        remaining = posts
        for headers in self._in_groups(active, "micros"):
            is_later = coalesce(
                arrival >= lit(headers[-1].until if headers else None), lit(False)
            )
            yield self._score_by_time(
                remaining.filter(~is_later), self._with_terms(headers)
            )
            remaining = posts.filter(is_later)

    def _score_by_time(
        self, posts: DataFrame, sorted_models: Sequence[PublishedModel]
    ) -> DataFrame:
        def active_model_expr(
            get_value: Callable[[PublishedModel], Column], data_type: str
        ) -> Column:
            case_expr = when(lit(False), lit(None).cast(data_type))
            for entry in reversed(sorted_models):
                case_expr = case_expr.when(
                    col("received_at") >= lit(entry.published_at), get_value(entry)
                )
            return case_expr

        margin = active_model_expr(
            lambda entry: entry.model.margin(col("words")), "double"
        )
        model_id = active_model_expr(lambda entry: lit(entry.model_id), "bigint")
        return filter_rows_with_tokens(posts, self.cleaner).withColumns(
            {"model_id": model_id, "predicted": predict_label(margin)}
        )

    def _one(self, order_by: Column) -> PublishedModel:
        headers = self._headers().orderBy(order_by).take(1)
        if not headers:
            raise LookupError("No model has been published.")
        return self._with_terms(headers)[0]

    def _headers(self) -> DataFrame:
        return self.saved_models.select(
            "model_id", unix_micros("published_at").alias("micros"), "intercept"
        )

    def _in_groups(self, headers: DataFrame, order_by: str) -> Iterator[list[Row]]:
        """Split the model metadata rows into groups whose combined terms fit in one query."""
        term_counts = self.model_terms.groupBy("model_id").agg(
            count("*").alias("n_terms")
        )
        headers_with_counts = headers.join(term_counts, "model_id", "left").fillna(
            {"n_terms": 0}
        )
        group: list[Row] = []
        for header in headers_with_counts.orderBy(order_by).toLocalIterator():
            if (
                len(group) == MODELS_PER_GROUP
                or group
                and sum(h.n_terms for h in [*group, header]) > MAX_ENTRIES
            ):
                yield group
                group = []
            group.append(header)
        yield group

    def _with_terms(self, headers: Sequence[Row]) -> list[PublishedModel]:
        terms_df = self.model_terms.filter(
            col("model_id").isin([header.model_id for header in headers])
        )
        weights = defaultdict(dict)
        for model_id, term, weight in collect_bounded(
            terms_df.select("model_id", "term", "weight"),
            MAX_ENTRIES,
            "terms of one model",
        ):
            weights[model_id][term] = weight
        return [
            PublishedModel(
                header.model_id,
                _EPOCH + timedelta(microseconds=header.micros),
                LinearModel(self.cleaner, weights[header.model_id], header.intercept),
            )
            for header in headers
        ]
