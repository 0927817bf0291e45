"""Parser for the height and weight lists: any number of ``[height, weight]`` groups per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.functions.parsing import DECIMAL_PATTERN
from tabula.sources.parsed import Parsed

# Class code of each source file, by the ``sex`` column that names the file.
CATEGORY_CODES = {"male": 1, "female": 2}
# An innermost bracket group: '[', text without brackets, ']'.
GROUP_PATTERN = r"\[([^\[\]]*)\]"


def parse_body_lines(
    lines: DataFrame, line_id: str = "line_id", sex: str = "sex", line: str = "line"
) -> Parsed:
    """One row ``line_id, pair_pos, height, weight, category`` per group of a valid line.

    Spaces are removed first. Each innermost group gives a pair from its first two comma fields;
    further fields are ignored and text outside groups is ignored. A line with a group of fewer
    than two fields, or a non-numeric height or weight, is quarantined as a whole.
    """
    squeezed = F.replace(F.coalesce(F.col(line), F.lit("")), F.lit(" "), F.lit(""))
    groups = F.regexp_extract_all(squeezed, F.lit(GROUP_PATTERN), 1)
    group_fields = F.transform(groups, lambda g: F.split(g, ",", -1))
    groups_ok = F.forall(
        group_fields,
        lambda f: (F.size(f) >= 2)
        & F.get(f, 0).rlike(DECIMAL_PATTERN)
        & F.get(f, 1).rlike(DECIMAL_PATTERN),
    )
    category = F.when(F.col(sex) == "male", F.lit(CATEGORY_CODES["male"])).when(
        F.col(sex) == "female", F.lit(CATEGORY_CODES["female"])
    )
    tagged = lines.select(
        F.col(line_id).alias("line_id"),
        F.col(line).alias("line"),
        F.col(sex).alias("sex"),
        category.cast("int").alias("category"),
        group_fields.alias("_groups"),
        F.coalesce(groups_ok & category.isNotNull(), F.lit(False)).alias("_ok"),
    )
    rows = tagged.where("_ok").select(
        "line_id",
        "sex",
        "category",
        F.posexplode("_groups").alias("pair_pos", "_fields"),
    ).select(
        "line_id",
        "sex",
        F.col("pair_pos").cast("int").alias("pair_pos"),
        F.get("_fields", 0).try_cast("double").alias("height"),
        F.get("_fields", 1).try_cast("double").alias("weight"),
        "category",
    )
    quarantine = tagged.where(~F.col("_ok")).select("line_id", "line")
    return Parsed(rows, quarantine)
