"""Append arriving field-book workbooks to the typed plot table."""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType, LongType, StringType, StructField, StructType, TimestampType,
)

from fieldtrials.plans.cleaning import clean_field_books
from fieldtrials.schemas import RAW_FIELD_BOOK
from fieldtrials.sources.workbooks import decode_workbooks

#: Schema of Spark's binary file source.
BINARY_FILE = StructType([StructField("path", StringType(), False),
                          StructField("modificationTime", TimestampType(), False),
                          StructField("length", LongType(), False),
                          StructField("content", BinaryType(), True)])


#: Keeps a stream's state on disk, with a bounded cache in memory.
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started within keep their state in RocksDB instead of on the heap."""
    before = spark.conf.get(STATE_PROVIDER, None)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_PROVIDER)
        else:
            spark.conf.set(STATE_PROVIDER, before)


def ingest_field_books(spark: SparkSession, source_dir: str, out_dir: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Type each arriving workbook's plots and append them to ``out_dir``.

    Trait cells are typed on arrival; a plot record id seen before (a
    workbook stacked or sent twice) is written once -- records equal in id
    are copies of one row.  The Parquet sink and the stream checkpoint
    together make each file count exactly once across restarts.  The ids seen are
    kept on disk, so memory does not grow with them.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE)
              .option("pathGlobFilter", "*.xlsx")
              .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(source_dir)
    rows = decode_workbooks(files, RAW_FIELD_BOOK, source_dir, file_column="source_file")
    typed = clean_field_books(rows).dropDuplicates(["id"])
    table = os.path.join(out_dir, "table")
    with state_on_disk(spark):
        query = (typed.writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
                 .trigger(availableNow=True).start(table))
        query.awaitTermination()
    return spark.read.schema(typed.schema).parquet(table)
