"""The outputs of one job run: a main table and named side tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass
class JobResult:
    """``main`` is the job's result; ``sides`` holds quarantines, predictions, models' tables."""

    main: DataFrame
    sides: dict[str, DataFrame] = field(default_factory=dict)
