"""Row preparation steps of the modelling programs, as DataFrame operators.

Renaming, strict casting, fixed label codes, class tags, repeatable random keys, threshold and
class filters, positional pairing of two series, shuffling, previews, train/test splits and
labelled unions. All are column expressions or standard relational operators.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.functions.keys import hash_unit, side_by_weights
from tabula.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN
from tabula.functions.text import words
from tabula.operators.running import running_totals_before


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the columns named in ``mapping`` (old name -> new name), in its order."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def cast_numeric(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast text columns to ``double``, ``float``, ``int`` or ``bigint``; a NULL, empty or
    non-numeric value fails the job with the offending text instead of becoming NULL."""
    out = df
    for name, kind in types.items():
        pattern = INTEGER_PATTERN if kind in ("int", "bigint", "long") else DECIMAL_PATTERN
        text = F.trim(F.col(name).cast("string"))
        ok = F.coalesce(text.rlike(pattern), F.lit(False))
        value = F.when(ok, text.try_cast(kind))
        failure = F.raise_error(F.concat(F.lit(f"{name}: not a {kind}: "), F.coalesce(text, F.lit("NULL"))))
        out = out.withColumn(name, F.when(ok & value.isNotNull(), value).otherwise(failure.cast(kind)))
    return out


def encode_label(df: DataFrame, column: str, mapping: Mapping[str, int], output: str = "label") -> DataFrame:
    """Map class names to fixed codes; an unknown name fails the job (a frequency-ordered
    ``StringIndexer`` would number classes differently on different data)."""
    expr = None
    for name, code in mapping.items():
        cond = F.col(column) == F.lit(name)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    failure = F.raise_error(F.concat(F.lit(f"unknown {column}: "), F.coalesce(F.col(column), F.lit("NULL"))))
    return df.withColumn(output, expr.otherwise(failure.cast("int")).cast("int"))


def tag_label(df: DataFrame, value: int, output: str = "label") -> DataFrame:
    """Give every row of one source the same class."""
    return df.withColumn(output, F.lit(value).cast("int"))


def random_key(df: DataFrame, keys: Sequence[str], seed: int = 42, output: str = "u") -> DataFrame:
    """Add a repeatable uniform value in [0, 1) derived from the row key (see ``hash_unit``)."""
    return df.withColumn(output, hash_unit(*keys, seed=seed))


def filter_threshold(df: DataFrame, column: str, at: float = 1000.0) -> tuple[DataFrame, DataFrame]:
    """``(above, at_or_below)``: the rows with ``column > at`` and those with ``column <= at``."""
    return df.where(F.col(column) > at), df.where(F.col(column) <= at)


def filter_classes(df: DataFrame, column: str = "label", keep: Sequence[int] = (0, 1)) -> DataFrame:
    """Keep the rows of the listed classes."""
    return df.where(F.col(column).isin(list(keep)))


def position_numbers(df: DataFrame, order: Sequence[str], output: str = "seq") -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` without a single-partition window: a running count
    over range partitions of ``order`` (see ``running_totals_before``)."""
    counted = df.withColumn("__all", F.lit(0).cast("long")).withColumn("__one", F.lit(1).cast("long"))
    numbered = running_totals_before(counted, "__all", order, ["__one"])
    return numbered.withColumn(output, F.col("before___one") + 1).drop("__all", "__one", "before___one")


def pair_by_position(
    left: DataFrame, right: DataFrame, order: Sequence[str], by: Sequence[str] = (), value: str = "value",
    names: tuple[str, str] = ("x", "y"),
) -> DataFrame:
    """Pair the n-th value of one series with the n-th of the other, per ``by`` group (at most one
    column). Each side is numbered by ``order`` within its group with range-partitioned running
    counts (``position_numbers`` when there are no groups), so no task holds a whole group; a
    group whose two series differ in length fails the job."""
    if len(by) > 1:
        raise ValueError("pair_by_position groups by at most one column")

    def numbered(df: DataFrame, name: str) -> DataFrame:
        if not by:
            return position_numbers(df, order).select("seq", F.col(value).alias(name))
        counted = df.select(by[0], *order, F.col(value).alias(name), F.lit(1).cast("long").alias("__one"))
        return running_totals_before(counted, by[0], order, ["__one"]).select(
            by[0], (F.col("before___one") + 1).alias("seq"), name
        )

    joined = numbered(left, names[0]).join(numbered(right, names[1]), [*by, "seq"], "full_outer")
    unmatched = F.col(names[0]).isNull() | F.col(names[1]).isNull()
    failure = F.raise_error(F.lit("the two series have different lengths"))
    return joined.select(
        *by, "seq", F.when(unmatched, failure.cast("double")).otherwise(F.col(names[0])).alias(names[0]), names[1]
    )


def shuffle_rows(df: DataFrame, keys: Sequence[str], seed: int = 42) -> DataFrame:
    """Rows in a repeatable random order: by the hash key, then by the row key."""
    return df.withColumn("__u", hash_unit(*keys, seed=seed)).orderBy("__u", *keys).drop("__u")


def preview_rows(df: DataFrame, order: Sequence[str | Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed top-n)."""
    return df.orderBy(*order).limit(n)


def train_test_split(
    df: DataFrame, keys: Sequence[str], weights: Sequence[float] = (0.8, 0.2), seed: int = 42,
    names: Sequence[str] = ("train", "test"),
) -> list[DataFrame]:
    """Disjoint parts in the proportions of ``weights``, decided per row by a hash of its key, so
    the same row lands in the same part on any cluster and partitioning."""
    tagged = df.withColumn("__part", side_by_weights(hash_unit(*keys, seed=seed), weights, names))
    return [tagged.where(F.col("__part") == name).drop("__part") for name in names]


def union_labeled(frames_by_label: Mapping[int, DataFrame], output: str = "label") -> DataFrame:
    """Concatenate per-class tables, tagging each with its class; duplicates are kept."""
    tagged = [tag_label(df, label, output) for label, df in frames_by_label.items()]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    return out


def tokenize(df: DataFrame, column: str, output: str = "words", keep_empty: bool = False) -> DataFrame:
    """Split on single spaces. By default empty strings are dropped; with ``keep_empty`` the
    split is kept as the source programs produce it, trailing empty strings excepted."""
    if not keep_empty:
        return df.withColumn(output, words(F.col(column)))
    text = F.col(column)
    trimmed = F.rtrim(text)
    kept = F.when(text == "", F.array(F.lit(""))).when(trimmed == "", F.array().cast("array<string>"))
    return df.withColumn(output, kept.otherwise(F.split(trimmed, " ", -1)))
