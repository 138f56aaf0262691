"""Running numpy code over a table's Arrow batches, and tables that cut lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgermart.llm.words import text_slices
from ledgermart.session import scratch_path, ship_package


def map_texts(df: DataFrame, handle: Callable[[pa.RecordBatch], pa.RecordBatch | None],
              schema: str, text: str = "text") -> DataFrame:
    """Apply `handle` to df in slices of a few MB of text."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                out = handle(part)
                if out is not None and out.num_rows:
                    yield out

    return df.mapInArrow(run, schema)


def stored(df: DataFrame, label: str, *used: Broadcast) -> DataFrame:
    """df written to the shared checkpoint folder and read again: computed once,
    kept if an executor is lost. Broadcast values that served df alone, `used`, are
    released, so that the driver doesn't hold on to them.

    Spark deletes the shuffle files of finished steps only after a garbage collection on the
    driver, which may otherwise be long in coming while disks fill up."""
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    for value in used:
        value.destroy()
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(_nullable(df.schema)).parquet(path)


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema])
