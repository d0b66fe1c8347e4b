"""Schemas and readers for the project's tables, each a Parquet file or directory under one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodstream.execution import repartition_scan
from moodstream.functions.tokens import Cleaner
from moodstream.models.catalog import ModelCatalog
from moodstream.models.linear import LinearModel
from moodstream.sources.stop_lists import stop_words_from_table

SCHEMAS = {
    "posts": "post_id bigint, author_id bigint, posted_at timestamp, received_at timestamp, value string",
    "prediction_log": "post_id bigint, scored_at timestamp, predicted double",
    "labelled_posts": "id bigint, class double, text string",
    "audit_sheet": "post_id bigint, text string, pred double, hand double",
    "corpus_lines": "file_id bigint, line_no bigint, line string",
    "audit_lines": "file_id bigint, line_no bigint, line string",
    "filled_sheets": "file_id bigint, day date, content string",
    "saved_models": "model_id bigint, published_at timestamp, intercept double",
    "model_terms": "model_id bigint, term string, weight double",
    "stop_words": "word string",
    "custom_stop_lines": "line_no bigint, line string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


class Tables:
    """Reads tables from a data directory using their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def posts(self) -> DataFrame:
        """Read the posts, one row per delivery, repartitioned for text processing."""
        return repartition_scan(self.read("posts"))

    def corpus(self) -> DataFrame:
        """Read the labelled posts, repartitioned for text processing."""
        return repartition_scan(self.read("labelled_posts"))

    def audit_sheet(self) -> DataFrame:
        """Read the manually labelled posts, repartitioned for text processing."""
        return repartition_scan(self.read("audit_sheet"))

    def cleaner(self, whole_links: bool = False) -> Cleaner:
        """Build a text cleaner from the stored stop words."""
        return Cleaner(stop_words_from_table(self.read("stop_words")), whole_links)

    def catalog(self) -> ModelCatalog:
        """Return the catalog of published models, using the stored stop words."""
        return ModelCatalog(
            self.read("saved_models"), self.read("model_terms"), self.cleaner()
        )

    def current_model(self) -> LinearModel:
        """Return the published model with the highest ``model_id``."""
        return self.catalog().current().model
