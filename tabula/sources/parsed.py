"""Result of parsing a raw table: typed rows plus the lines that were set aside."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Parsed:
    """``rows`` holds one typed row per valid input; ``quarantine`` the raw lines that failed."""

    rows: DataFrame
    quarantine: DataFrame
