"""Global row positions under a sort order, computed without one big task."""

from __future__ import annotations

from typing import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def with_position(spark: SparkSession, df: DataFrame, order: Sequence[Column],
                  name: str = "position", partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based ``position`` column following ``order``.

    The rows are range-partitioned on the sort keys and sorted within each
    partition, then checkpointed to the shared folder so both passes below see
    the same partitions.  Per-partition row counts (one number per partition)
    give each partition's offset; a vectorised pass adds the offset to the
    row's index within its partition.
    """
    from fieldtrials.session import shared_folder

    shared_folder(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    counts = (sorted_df.select(F.spark_partition_id().alias("pid"))
              .groupBy("pid").count().collect())
    sizes = {r["pid"]: r["count"] for r in counts}
    offsets, running = {}, 0
    for pid in range(sorted_df.rdd.getNumPartitions()):
        offsets[pid] = running
        running += sizes.get(pid, 0)
    schema = StructType(sorted_df.schema.fields + [StructField(name, LongType(), False)])

    def number(batches):
        from pyspark import TaskContext

        start = offsets.get(TaskContext.get().partitionId(), 0)
        seen = 0
        for batch in batches:
            out = batch.copy()
            out[name] = np.arange(start + seen + 1, start + seen + len(batch) + 1, dtype="int64")
            seen += len(batch)
            yield out

    return sorted_df.mapInPandas(number, schema)
