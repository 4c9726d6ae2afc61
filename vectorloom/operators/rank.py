"""Positions within a key for keys of any size (no key is ever handled by one task)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorloom.session import materialize


def positions(df: DataFrame, key: str | list[str], order: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``rank``: the 1-based position of each row within its ``key`` by ``order``.

    Rows are range-partitioned on (key, order), so a key holding a large share
    of the rows is split across many tasks by its order values.  Each task
    numbers its rows per key; a small table of per-(task, key) counts gives
    each task's offset.  ``order`` must be unique within a key.  The numbered
    rows are written once, so both uses see one and the same partitioning.
    """
    keys = [key] if isinstance(key, str) else key
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
    schema = T.StructType(df.schema.fields + [T.StructField("_task", T.IntegerType()),
                                              T.StructField("_run", T.LongType()), T.StructField("_local", T.LongType())])

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        last, run, count = None, 0, 0  # the key, its number in this task and its rows so far
        for pdf in batches:
            if pdf.empty:
                continue
            groups = pdf.groupby(keys, sort=False, dropna=False)
            runs, local = groups.ngroup().to_numpy(), groups.cumcount().to_numpy() + 1
            values = pdf[keys].astype(object).where(pdf[keys].notna(), None)
            if tuple(values.iloc[0]) == last:
                local[runs == 0] += count
            else:
                run += 1
            runs = runs + run
            last, run, count = tuple(values.iloc[-1]), int(runs[-1]), int(local[-1])
            yield pdf.assign(_task=np.int32(task), _run=runs, _local=local)

    numbered = materialize(ordered.mapInPandas(number, schema), "positions")
    counts = numbered.groupBy("_task", "_run", *keys).agg(F.max("_local").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_task", "_run", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return numbered.join(offsets, ["_task", "_run"]).withColumn(
        "rank", (F.col("_local") + F.col("_offset")).cast("int")
    ).drop("_task", "_run", "_local", "_offset")
