"""Connected components of a graph of any size, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (smallest node reachable) for every node of ``links``, whose first two
    columns are the ends of undirected links.

    Alternates two steps until the links stop changing: every node links its larger neighbours to
    its smallest one, then its smaller neighbours likewise. Each step aggregates before it joins, so
    a node with very many links is only read in parts. The rounds grow with the logarithm of the
    largest component.
    """
    a, b = links.columns[:2]
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "links")
    seen = None
    while (state := _state(edges)) != seen:
        seen = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        large = stored(large.distinct(), "links-large")
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(least, "u").where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = stored(small.union(least).distinct(), "links-small")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())
