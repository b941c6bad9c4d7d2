"""Streaming ingestion of raw CSV lines into typed tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmart.operators.cleanse import TRIMMED, clean_and_cast
from gridmart.sources.delivery import MALFORMED, NULL_KEY, stage_file
from gridmart.sources.layouts import Layout
from gridmart.streaming.runner import create_checkpointed_writer

LOADED = "loaded"


@dataclass(frozen=True)
class CsvIngest:
    """Parses and casts one file's lines and writes them under ``root``, partitioned by ``outcome``.

    The ``loaded`` partition is the typed table. The other partitions are the quarantine, which also
    keeps each line's raw text. Both share one Spark file sink, so a line is parsed once and every
    batch is committed to both atomically. Lines are validated independently, so duplicate keys are
    not removed.
    """

    spark: SparkSession
    layout: Layout
    root: str

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query that ingests ``lines``."""
        typed = clean_and_cast(
            stage_file(lines, self.layout), self.layout.types, TRIMMED
        )
        has_null_key = F.expr(
            " OR ".join(f"{column} IS NULL" for column in self.layout.key)
        )
        reject_reason = F.when(~F.col("is_readable"), MALFORMED).when(
            has_null_key, NULL_KEY
        )
        classified = typed.select(
            "line_no",
            *self.layout.columns,
            F.when(reject_reason.isNotNull(), F.col("line_text")).alias("line_text"),
            reject_reason.otherwise(LOADED).alias("outcome"),
        )
        writer = create_checkpointed_writer(
            classified, self.root, self.layout.name, every
        )
        return writer.start(self._folder, format="parquet", partitionBy="outcome")

    def loaded(self) -> DataFrame:
        """Return the valid, typed rows with their line numbers."""
        return (
            self._lines()
            .filter(F.col("outcome") == LOADED)
            .drop("line_text", "outcome")
        )

    def quarantined(self) -> DataFrame:
        """Return the rejected lines with any parsed values, their raw text and the reason."""
        rejected = self._lines().filter(F.col("outcome") != LOADED)
        return rejected.withColumnRenamed("outcome", "reason")

    def outcomes(self) -> DataFrame:
        """Return every line processed so far, with its outcome and typed values."""
        return self._lines().select("line_no", "outcome", *self.layout.columns)

    @property
    def _folder(self) -> str:
        return f"{self.root}/{self.layout.name}"

    def _lines(self) -> DataFrame:
        schema = (
            f"line_no bigint, {self.layout.schema}, line_text string, outcome string"
        )
        return self.spark.read.schema(schema).parquet(self._folder)
