"""Posting streams: daily ledger files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermart import schemas


def posting_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of ledger rows (with LoadedAt) from Parquet files dropped into
    `folder`, oldest file first, `files_per_batch` files per micro-batch."""
    return (spark.readStream.schema(schemas.OPERATIONS_LOADED)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))
