"""Quality of top lists and groups of taste, recomputed from their own side tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from tabula.plans.recommend import rating_pairs, stored_pairs


def test_stored_pairs_hold_only_what_lists_and_models_read(spark, small_dir):
    pairs = stored_pairs(spark, small_dir)
    files = spark.read.parquet(*pairs.inputFiles())
    assert files.columns == ["user_id", "item_id", "rating", "side"]
    columns = ["user_id", "item_id", "rating", "side", "user", "item"]
    assert pairs.columns == columns
    assert sorted(map(tuple, pairs.collect())) == sorted(map(tuple, rating_pairs(spark, small_dir).select(*columns).collect()))
