"""Parser for the headerless flower CSV: four measurements and a class name per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.functions.parsing import drop_trailing_empty, field_at, is_decimal, split_keep_empty
from tabula.sources.parsed import Parsed
from tabula.sources.tables import MEASUREMENTS

# Class names of the flower files and their fixed numeric codes.
SPECIES_CODES = {"Iris-setosa": 0, "Iris-versicolor": 1, "Iris-virginica": 2}


def species_code(species: Column) -> Column:
    """Fixed code of an exactly written class name; NULL for anything else."""
    expr = None
    for name, code in SPECIES_CODES.items():
        cond = species == F.lit(name)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("int")


def parse_flower_lines(
    lines: DataFrame, line_id: str = "line_id", line: str = "line", reject_negative: bool = False
) -> Parsed:
    """Split on commas, dropping empty fields at the end; valid lines have four decimal fields
    (spaces around them allowed) and an exactly written class name. With ``reject_negative``,
    lines with a negative measurement are quarantined too (for count models)."""
    fields = drop_trailing_empty(split_keep_empty(F.coalesce(F.col(line), F.lit("")), ","))
    numbers = [F.trim(field_at(fields, i)) for i in range(4)]
    label = species_code(field_at(fields, 4))
    ok = (F.size(fields) == 5) & label.isNotNull()
    for n in numbers:
        ok = ok & is_decimal(n)
        if reject_negative:
            ok = ok & F.coalesce(n.try_cast("double") >= 0, F.lit(False))
    tagged = lines.select(
        F.col(line_id).alias("line_id"),
        F.col(line).alias("line"),
        ok.alias("_ok"),
        *[n.try_cast("double").alias(name) for n, name in zip(numbers, MEASUREMENTS)],
        label.alias("label"),
    )
    rows = tagged.where("_ok").select("line_id", *MEASUREMENTS, "label")
    quarantine = tagged.where(~F.col("_ok")).select("line_id", "line")
    return Parsed(rows, quarantine)
