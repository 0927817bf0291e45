"""Benchmark questions that leaked into documents, also with other numbers, names or units.

Both sides are reduced to templates: numbers, names (capitalised words) and units become typed
placeholders, everything else is compared without punctuation. Text that is all in upper or lower case
shows no names, so the benchmark also offers its windows in lower case.

Short template windows are joined by hash: all of the benchmark, and every sixth of a document, with
its neighbours where it is nothing but placeholders. Any 13 tokens in common hold one of those, unless
all 13 are placeholders. A joined pair is a leak when 13 tokens in a row around it agree, are not a mere
list of names or numbers, and their slots agree too: each value of the question must stand for one
value of the document, and back. Questions of 5 to 12 tokens are joined and compared as a whole, with
every stretch of as many tokens in the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.arrays import let
from tabula.llm.storage import stored, table

TOKEN = r"\p{N}+(?:[.,]\p{N}+)*|\p{L}[\p{L}\p{M}]*"
#: Units of measure and money, singular, plural and abbreviated.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer "
    "kilometers mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons tonne tonnes ml l litre litres "
    "liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees kmh mph watt watts volt volts joule joules"
).split()
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
#: Tokens in a hashed window, and the tokens that must agree around it.
WINDOW, OVERLAP = 8, 13
AROUND = OVERLAP - WINDOW
#: Items with fewer tokens say too little to be told from ordinary text.
SHORTEST = 5
#: Tokens that agree with fewer different words than this between their placeholders are a mere list.
LIST_WORDS = 2
#: Up to this many distinct window hashes (16 bytes each) the benchmark side is sent to every task.
BROADCAST_WINDOWS = 1 << 20


def placeholder(token: Column) -> Column:
    """The template form of one token."""
    lower = F.lower(token)
    return (
        F.when((token >= "0") & (token < ":"), NUMBER)
        .when((token >= "a") & (token < "{"), F.when(token.isin(UNITS), UNIT).otherwise(token))
        .when((F.char_length(token) > 1) & (lower != token) & (F.initcap(token) == token), NAME)
        .otherwise(F.when(lower.isin(UNITS), UNIT).otherwise(lower))
    )


def is_slot(template: Column) -> Column:
    return template.isin(NUMBER, NAME, UNIT)


def windows(texts: DataFrame, key: str, step: int) -> DataFrame:
    """``key``, ``hash`` of the template and ``tokens`` (with those around it, null beyond the text) of
    every ``step``-th window of ``text``. In place of one that is all placeholders come the windows
    less than ``step`` from it that are not."""
    beyond = F.array_repeat(F.lit(None).cast("string"), AROUND)

    def cut(tokens: Column, template: Column) -> Column:
        last = F.size(template) - WINDOW + 1
        telling = lambda i: F.exists(F.slice(template, i, WINDOW), lambda t: ~is_slot(t))
        near = lambda i: F.filter(F.sequence(F.greatest(F.lit(1), i - step + 1), F.least(last, i + step - 1)), telling)
        places = F.transform(F.sequence(F.lit(1), last, F.lit(step)), lambda i: F.when(telling(i), F.array(i)).otherwise(near(i)))
        window = lambda i: F.struct(F.xxhash64(F.slice(template, i, WINDOW)).alias("hash"), F.slice(tokens, i, WINDOW + 2 * AROUND).alias("tokens"))
        return F.when(last > 0, F.transform(F.array_distinct(F.flatten(places)), window))

    tokens = F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))
    cuts = let(tokens, lambda t: let(F.transform(t, placeholder), lambda p: let(F.concat(beyond, t, beyond), lambda padded: cut(padded, p))))
    return texts.select(key, F.explode(cuts).alias("w")).select(key, "w.hash", "w.tokens")


def short_items(items: DataFrame) -> DataFrame:
    """``item_id``, ``hash`` of the template and ``tokens`` of the items too short for `windows`."""
    tokens = F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))
    short = items.select("item_id", tokens.alias("tokens")).where(F.size("tokens").between(SHORTEST, OVERLAP - 1))
    return short.select("item_id", F.xxhash64(F.transform("tokens", placeholder)).alias("hash"), "tokens")


def stretches(texts: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """The same of every stretch of so many tokens in ``texts``."""

    def cut(tokens: Column, template: Column) -> Column:
        def of_length(n: int) -> Column:
            stretch = lambda i: F.struct(F.xxhash64(F.slice(template, i, n)).alias("hash"), F.slice(tokens, i, n).alias("tokens"))
            return F.when(F.size(template) >= n, F.transform(F.sequence(F.lit(1), F.size(template) - n + 1), stretch))

        return F.flatten(F.filter(F.array(*map(of_length, lengths)), lambda a: a.isNotNull()))

    tokens = F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))
    cuts = let(tokens, lambda t: let(F.transform(t, placeholder), lambda p: cut(t, p)))
    return texts.select(key, F.explode(cuts).alias("w")).select(key, "w.hash", "w.tokens")


def _agree(ours: Column, theirs: Column) -> Column:
    """Whether ``OVERLAP`` tokens in a row (all, if there are fewer) have equal templates with ``LIST_WORDS`` different words, and
    every value in a slot of ``theirs`` stands for one value of ``ours``, and back."""

    def compared(x: Column, y: Column) -> Column:
        equal = F.coalesce(placeholder(x) == placeholder(y), F.lit(False))
        return F.struct(F.lower(x).alias("x"), F.lower(y).alias("y"), equal.alias("equal"), is_slot(placeholder(y)).alias("slot"))

    def consistent(pairs: Column) -> Column:
        different = lambda of, field: F.size(F.array_distinct(F.transform(of, field)))

        def slots_agree(slots: Column) -> Column:
            both = different(slots, lambda p: F.struct(p["x"], p["y"]))
            return (different(slots, lambda p: p["x"]) == both) & (different(slots, lambda p: p["y"]) == both)

        words = different(F.filter(pairs, lambda p: ~p["slot"]), lambda p: p["y"])
        return F.forall(pairs, lambda p: p["equal"]) & (words >= LIST_WORDS) & let(F.filter(pairs, lambda p: p["slot"]), slots_agree)

    def any_run(pairs: Column) -> Column:
        return F.exists(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(pairs) - OVERLAP + 1)), lambda i: let(F.slice(pairs, i, OVERLAP), consistent))

    return let(F.zip_with(ours, theirs, compared), any_run)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``windows``: how many hashed windows of a document lie in text that it
    shares with a benchmark item. One is a leak.

    Items of fewer than 5 tokens match nothing; null texts are empty. Repeated items are
    reported each; repeated document rows add up.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    items = items.union(items.withColumn("text", F.lower("text")))
    items = stored(windows(items, "item_id", 1).union(short_items(items)).distinct(), "benchmark-windows")
    lengths = [r["n"] for r in items.select(F.size("tokens").alias("n")).where(F.col("n") < OVERLAP).distinct().collect()]
    hashes = items.select("hash").distinct()
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    found = windows(texts, "doc_id", AROUND + 1)
    if lengths:
        found = found.union(stretches(texts, "doc_id", sorted(lengths)))
    if hashes.count() <= BROADCAST_WINDOWS:
        found = found.join(F.broadcast(hashes), "hash", "left_semi")
    found = found.withColumnRenamed("tokens", "found").join(items, "hash").where(_agree(F.col("found"), F.col("tokens")))
    return found.groupBy("doc_id", "item_id").agg(F.count("*").alias("windows"))


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds benchmark text, with the items and how much of each it holds."""
    return benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
