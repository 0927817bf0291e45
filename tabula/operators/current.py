"""Current ratings: each user's latest valid rating per title, and merging batches into it.

The merge rule is a maximum: of two rows for one (user, title), the one with the later
``rated_at`` wins, the greater rating on equal times. A maximum is associative, commutative and
idempotent, so merging batches in any grouping or order, or merging one batch twice, gives the
same table as one merge of everything. Each merge is a single ``groupBy`` with map-side partial
aggregation, so a title or user holding a large share of rows is reduced before the shuffle.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.sinks import CommittedBatches

KEY = ("user_id", "item_id")
CURRENT_COLUMNS = ("user_id", "item_id", "rating", "rated_at")


def is_valid_rating(rating: Column | None = None) -> Column:
    """A usable rating: not NULL and between 1 and 5 inclusive (column ``rating`` by default)."""
    rating = F.col("rating") if rating is None else rating
    return F.coalesce(rating.between(1.0, 5.0), F.lit(False))


def latest_per_key(rows: DataFrame) -> DataFrame:
    """``user_id, item_id, rating, rated_at`` of the winning row per key."""
    best = F.max(F.struct("rated_at", "rating")).alias("best")
    return rows.groupBy(*KEY).agg(best).select(
        *KEY, F.col("best.rating").alias("rating"), F.col("best.rated_at").alias("rated_at")
    )


def current_ratings(events: DataFrame) -> DataFrame:
    """Current rating per (user, title) from raw rating events; invalid ratings are ignored."""
    return latest_per_key(events.where(is_valid_rating()).select(*CURRENT_COLUMNS))


def merge_current(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored table after merging a batch of events: inserts new keys, updates older ones."""
    incoming = batch.where(is_valid_rating()).select(*CURRENT_COLUMNS)
    return latest_per_key(stored.select(*CURRENT_COLUMNS).unionByName(incoming))


class CurrentRatingsTable:
    """A stored current-ratings table kept as one set of winning rows per batch.

    A batch writes only its own keys, once; the table is the latest row per key over all batches, so
    batches may arrive in any order and a replay changes nothing. Once ``compact_every`` batches have
    gathered, their merged rows are stored as a snapshot, and then the numbers of the batches in it.
    A reader takes the newest snapshot and every batch not named by it; reading a batch twice does no
    harm. No folder is ever overwritten or deleted, so running readers keep their files.
    """

    SCHEMA = "user_id bigint, item_id bigint, rating float, rated_at timestamp"
    #: What is kept of some ratings; merging kept rows again must change nothing.
    keep = staticmethod(latest_per_key)

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 32):
        self.spark = spark
        self.compact_every = compact_every
        self.batches = CommittedBatches(spark, posixpath.join(path, "batches"))
        self.snapshots = CommittedBatches(spark, posixpath.join(path, "snapshots"))
        self.covered = CommittedBatches(spark, posixpath.join(path, "covered"))

    def versions(self) -> list[int]:
        """Numbers of the merged batches."""
        return sorted(self.batches.committed())

    def _parts(self) -> tuple[list[DataFrame], set[int]]:
        """The newest snapshot, if any, with the batches beside it, and the numbers of those."""
        done, batches = self.covered.committed(), self.batches.committed()
        newest = max(done, default=None)
        inside = set() if newest is None else {r["batch_id"] for r in self.spark.read.parquet(done[newest]).collect()}
        beside = set(batches) - inside
        parts = [] if newest is None else [self.snapshots.read(newest)]
        if beside:
            parts.append(self.spark.read.schema(self.SCHEMA).parquet(*[batches[b] for b in sorted(beside)]))
        return parts, beside

    def read(self) -> DataFrame:
        """The current rating per key; empty before the first batch."""
        parts, _ = self._parts()
        if not parts:
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.keep(reduce(DataFrame.unionByName, [p.select(*CURRENT_COLUMNS) for p in parts]))

    def upsert(self, batch: DataFrame, batch_id: int) -> bool:
        """Merge ``batch``; returns False when a batch of that number is already merged."""
        if not self.batches.write(self.keep(batch.where(is_valid_rating()).select(*CURRENT_COLUMNS)), batch_id):
            return False
        if len(self._parts()[1]) >= self.compact_every:
            self.compact()
        return True

    def compact(self) -> None:
        """Store the whole table as a new snapshot."""
        inside = self.versions()
        number = max(self.snapshots.committed(), default=-1) + 1
        self.snapshots.write(self.read(), number)
        self.covered.write(self.spark.createDataFrame([(b,) for b in inside], "batch_id long"), number)


def one_per_time(rows: DataFrame) -> DataFrame:
    """One rating per user, title and time: the greatest."""
    return rows.groupBy(*KEY, "rated_at").agg(F.max("rating").alias("rating")).select(*CURRENT_COLUMNS)


class RatingHistoryTable(CurrentRatingsTable):
    """A stored table of every valid rating, kept like the current ones.

    The period in which a rating was in force follows from the next rating of the same user and title.
    It is worked out when the table is read, so a late rating splits the period it falls into without
    any stored row being changed.
    """

    keep = staticmethod(one_per_time)

    def history(self) -> DataFrame:
        """``user_id, item_id, rating, valid_from, valid_to``; ``valid_to`` is null while in force."""
        following = F.lead("rated_at").over(Window.partitionBy(*KEY).orderBy("rated_at"))
        return self.read().select(*KEY, "rating", F.col("rated_at").alias("valid_from"), following.alias("valid_to"))

    def in_force(self, moment: Column) -> DataFrame:
        """The ratings in force at ``moment``: of those up to then, the latest per user and title."""
        return latest_per_key(self.read().where(F.col("rated_at") <= moment))
