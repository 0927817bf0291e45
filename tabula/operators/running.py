"""Running totals per group, in order, without putting a whole group in one task.

A window partitioned by the group would send every row of a group to one task, so one group
holding a large share of the rows would hold up the job. Here the rows are range-partitioned on
(group, order) instead, into as many partitions as their size asks for: a large group is cut across several. Each partition sums its
rows in order with pandas; one summary row per partition (its first and last group and their
totals) reaches the driver, which works out how much of each group came before every partition;
a second pass adds that carry. The result equals the windowed running total exactly. The
range-partitioned rows are checkpointed once, so both passes read the same partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabula.session import checkpoint_root

PID = "__pid"


def _summaries(group: str, columns: Sequence[str]):
    """One row per partition: the sums of its first and of its last group. Rows are sorted by group, so
    only those two can reach into other partitions; the groups between them are never summed."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = first_key = last_key = None
        first = last = np.zeros(len(columns), np.int64)
        for b in batches:
            if b.empty:
                continue
            keys, values = b[group], b[list(columns)].to_numpy(np.int64)
            if pid is None:
                pid, first_key = int(b[PID].iloc[0]), keys.iloc[0]
            end = keys.iloc[-1]
            at_end = values[(keys == end).to_numpy()].sum(axis=0)
            first = first + values[(keys == first_key).to_numpy()].sum(axis=0)
            last, last_key = (last + at_end if end == last_key else at_end), end
        if pid is not None:
            sums = {f"first_{i}": [x] for i, x in enumerate(first)} | {f"last_{i}": [x] for i, x in enumerate(last)}
            yield pd.DataFrame({"pid": [pid], "first_key": [first_key], "last_key": [last_key], **sums})

    return run


def _apply(group: str, columns: Sequence[str], prefix: str, carries: dict[int, list[int]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key, running = None, None
        for b in batches:
            if b.empty:
                continue
            if current_key is None:
                current_key = b[group].iloc[0]
                running = list(carries.get(int(b[PID].iloc[0]), [0] * len(columns)))
            keys = b[group]
            # Rows are sorted by group, so only the leading run can continue the previous group.
            continues = (keys == current_key).to_numpy()
            out = b.drop(columns=[PID])
            for i, c in enumerate(columns):
                values = b[c].astype("int64")
                before = values.groupby(keys, sort=False).cumsum() - values
                out[f"{prefix}{c}"] = (before + np.where(continues, running[i], 0)).astype("int64")
            last_key = keys.iloc[-1]
            running = [int(out[f"{prefix}{c}"].iloc[-1]) + int(b[c].iloc[-1]) for c in columns]
            current_key = last_key
            yield out

    return run


def running_totals_before(
    df: DataFrame, group: str, order: Sequence[str], columns: Sequence[str], prefix: str = "before_"
) -> DataFrame:
    """Adds ``<prefix><column>``: the sum of ``column`` over the earlier rows (by ``order``) of the
    same ``group``. ``columns`` must be integer counts; ``group`` and ``order`` must not be NULL."""
    spark = df.sparkSession
    # Both passes must see the very same partitions in the same order. Range bounds come from a
    # sample, so a recomputation could draw others; a reliable checkpoint in the shared folder
    # fixes the partitions once, also across a lost executor.
    checkpoint_root(spark)
    ranged = (
        df.repartitionByRange(group, *order)
        .sortWithinPartitions(group, *order)
        .withColumn(PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    key_type = df.schema[group].dataType.simpleString()
    summary_schema = ", ".join(
        [f"pid int, first_key {key_type}, last_key {key_type}"]
        + [f"first_{i} long" for i in range(len(columns))]
        + [f"last_{i} long" for i in range(len(columns))]
    )
    summaries = sorted(
        ranged.mapInPandas(_summaries(group, columns), summary_schema).collect(), key=lambda r: r["pid"]
    )
    carries: dict[int, list[int]] = {}
    prev_last_key, prev_end = None, None
    for s in summaries:
        carry = prev_end if (prev_end is not None and s["first_key"] == prev_last_key) else [0] * len(columns)
        carries[s["pid"]] = carry
        last = [s[f"last_{i}"] for i in range(len(columns))]
        # When a partition holds one group only, that group's total continues the carry.
        prev_end = [c + x for c, x in zip(carry, last)] if s["first_key"] == s["last_key"] else last
        prev_last_key = s["last_key"]
    out_schema = T.StructType(
        [f for f in ranged.schema.fields if f.name != PID]
        + [T.StructField(f"{prefix}{c}", T.LongType()) for c in columns]
    )
    return ranged.mapInPandas(_apply(group, columns, prefix, carries), out_schema)
