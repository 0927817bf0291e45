"""Filters and de-duplication of documents against brute force on small made-up tables."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tabula.llm import decontamination, line_dedup, line_frequency, simhash, toxicity
from tabula.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, hash long, key string, ones int"


def documents(spark, texts, schema=SCHEMA):
    """Documents with columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "h", 1, "k", 2) for i, t in texts], schema)


def prose(rng, n, words="amber birch cedar delta ember fjord grove haven inlet jetty knoll larch".split()):
    return " ".join(rng.choice(words) + str(rng.randint(0, 40)).translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    base = prose(rng, 120)
    near = base.replace(" ", "\n", 3).split(" ")
    texts = [base, base, " ".join([*near[:-1], "changed"]), prose(rng, 3), "", None, " \t\n", "É Ü é", prose(rng, 5000)]
    line = "This line is found in very many places\n"
    texts += [line + prose(rng, 40) for _ in range(4)] + [line.upper() + "  " + line, line * 3, "\n\n", "short\nshort\nshort"]
    return list(enumerate(texts, 1)) + [(None, line), (None, None)]


def test_simhash_groups_equal_brute_force(spark, odd_texts):
    def brute(text):
        words = (text or "").encode().lower().split()
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = simhash.near_duplicate_groups(documents(spark, odd_texts)).collect()
    prints = {i: brute(t) for i, t in odd_texts if i}
    group = {i: i for i in prints}
    for _ in prints:  # the smallest id spreads one link a round
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert len(got) == len(odd_texts)
    for row in got:
        if row["doc_id"]:
            assert (row["fingerprint"] % 2**64, row["component_id"]) == (prints[row["doc_id"]], group[row["doc_id"]])


def test_tile_links_span_a_large_group():
    rng = np.random.default_rng(1)
    near = np.uint64(1234567) ^ (np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64))
    values = np.unique(np.concatenate([near, rng.integers(0, 2**63, 500).astype(np.uint64)]))
    a, b = simhash.tile_links(values, values, 4)
    assert len(a) <= 2 * len(values)  # a forest, not all pairs
    linked = {int(x) for x in np.concatenate([a, b])} & {int(x) for x in np.unique(near)}
    assert linked == {int(x) for x in np.unique(near)}


def test_components_of_a_long_chain_and_no_links(spark):
    chain = spark.range(1, 300).selectExpr("id as a", "id + 1 as b")
    assert {r["component"] for r in connected_components(chain).where("node > 1").collect()} == {1}
    assert connected_components(chain.where("a < 0")).isEmpty()


def test_line_dedup_equals_brute_force(spark, odd_texts):
    space = " \t\n\x0b\f\r"
    key = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(space))
    held = collections.defaultdict(set)
    for i, text in odd_texts:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20 and i:
                held[key(line)].add(i)
    got = {r["doc_id"]: r for r in line_dedup.dedup_lines(documents(spark, odd_texts)).where("doc_id is not null").collect()}
    for i, text in odd_texts:
        if i and text is not None:
            kept = [x for x in text.split("\n") if not (len(held[key(x)]) >= 3 and i < max(held[key(x)]))]
            assert got[i]["text"] == "\n".join(kept), i
            assert got[i]["key"] == "k"


def test_runs_are_compacted_by_level(spark, scratch):
    for doc in range(5):  # every batch comes from a job of its own
        runs = line_dedup.LineRuns(spark, scratch, fan_in=2)
        runs.add(spark.createDataFrame([(doc, 7, 7), (doc, doc, 0)], "doc_id long, key_a long, key_b long"), doc)
        runs.add(spark.createDataFrame([(99, 7, 7)], "doc_id long, key_a long, key_b long"), doc)  # a replay adds nothing
    assert [run.count() for run in runs.in_force()] == [5, 2]  # batches 0 to 3 in one run, and batch 4
    shared = runs.keys().where("key_b = 7").first()
    assert (shared["documents"], shared["last_doc"]) == (5, 4)
    with pytest.raises(ValueError, match="batch 6 does not follow"):
        runs.add(spark.createDataFrame([], "doc_id long, key_a long, key_b long"), 6)


def test_later_deliveries_lose_the_same_lines_as_one_run(spark, scratch, odd_texts):
    texts = [(i, text) for i, text in odd_texts if i is not None]
    middle = sorted({i for i, _ in texts})[len(texts) // 2]
    parts = [documents(spark, [t for t in texts if (t[0] >= middle) == later]) for later in (False, True)]
    content = lambda rows: sorted((r["doc_id"], r["text"] or "") for r in rows.collect())
    whole = content(line_dedup.dedup_lines(documents(spark, texts)))
    runs = lambda: line_dedup.LineRuns(spark, scratch)
    line_dedup.dedup_lines(parts[0], runs=runs(), delivery=0)
    new = content(line_dedup.dedup_lines(parts[1], runs=runs(), delivery=1))
    assert new == [row for row in whole if row[0] >= middle]
    old = content(line_dedup.dedup_lines(parts[0], runs=runs(), delivery=0))
    assert old == [row for row in whole if row[0] < middle]


def test_repeated_windows_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice("abc") for _ in range(n)) for n in (0, 1, 4, 5, 6, 12, 40, 200)]
    got = {r["doc_id"]: r["n_repeat_words"] for r in line_frequency.text_statistics(documents(spark, enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        words, places = text.split(), collections.defaultdict(list)
        for k in range(len(words) - 4):
            places[tuple(words[k : k + 5])].append(k)
        assert got[i] == len({j for p in places.values() if len(p) > 1 for k in p for j in range(k, k + 5)})


def test_documents_made_of_frequent_lines_are_rejected(spark):
    rng = random.Random(3)
    banner = "accept all cookies to read this page of our site today please"
    texts = [f"{banner}\n{prose(rng, 60)}" for _ in range(6)] + [f"{banner}\n{prose(rng, 2)}", prose(rng, 60), None]
    kept = {r["doc_id"]: r["kept"] for r in line_frequency.quality_verdicts(documents(spark, enumerate(texts)), max_documents=5).collect()}
    assert kept == {**dict.fromkeys(range(6), True), 6: False, 7: True, 8: False}


def test_frequent_lines_equal_brute_force(spark):
    """All columns of the verdicts, over repeated rows, null ids and two hosts."""
    rng = random.Random(8)
    lines = ["Log in to 7 pages here", "log in to 12 pages here ", "home", "", " \t", "Copyright of the whole page"]
    texts = [(i, "\n".join([*rng.choices(lines, k=4), prose(rng, rng.randint(1, 25)), *rng.choices(lines, k=2)]), rng.choice(["a", None])) for i in range(60)]
    rows = texts + texts[:20] + texts[:5] + [(None, texts[0][1], "a"), (7000, None, "a"), (7001, "", "a")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("dropped", F.lit("clash"))
    key = lambda line: re.sub("[0-9]+", "0", line.strip().lower())
    held = collections.defaultdict(set)
    for i, text, host in rows:
        for line in (text or "").split("\n"):
            held[host, key(line)].add(i if i is not None else text)
    left = lambda text, host: "\n".join(x for x in text.split("\n") if not x.strip() or len(held[host, key(x)]) <= 12)
    cleaned = line_frequency.without_frequent_lines(frame, 12)
    assert cleaned.columns == frame.columns
    expected = sorted((i or -1, left(text, host) if text is not None else "null") for i, text, host in rows)
    assert sorted((r["doc_id"] or -1, "null" if r["text"] is None else r["text"]) for r in cleaned.collect()) == expected

    verdicts = line_frequency.quality_verdicts(frame, max_documents=12).collect()
    assert len(verdicts) == len(rows)
    of = {(i, host is None): (text or "", left(text or "", host)) for i, text, host in rows}
    for r in verdicts:
        text, rest = next(v for (i, _), v in of.items() if i == r["doc_id"])
        words, after = len(text.split()), len(rest.split())
        assert r["n_words"] == words and r["frequent_words"] == words - after
        assert r["word_chars"] == len("".join(text.split())) and r["n_symbols"] == 0
        own = [x for x in text.split("\n") if x.strip()]
        assert r["n_dup_lines"] == len(own) - len(set(own))
        assert r["kept"] == (not r["base_failed"] and after >= 10 and 2 * (words - after) <= words)


QUESTION = "Alice buys 12 apples and 3 kg of flour at the market, then gives half of the apples to her brother Tom."


@pytest.mark.parametrize(
    "text, leaked",
    [
        (QUESTION, True),
        (QUESTION.upper(), True),
        ("Carla buys 75 apples and 8 lb of flour at the market, then gives half of the apples to her brother Jim.".replace("lb", "pounds"), True),
        ("Nobody buys apples and flour at the market these days, and half of the brothers never did.", False),
        ("1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18 19 20", False),
        ("", False),
        (None, False),
    ],
)
def test_leaks_with_other_numbers_names_and_units(spark, text, leaked):
    items = [(1, QUESTION), (2, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18 19 20"), (3, None), (4, "too short")]
    bench = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, tokens string")
    around = None if text is None else f"Before it stands other text {text} and after it more"
    found = decontamination.benchmark_leaks(documents(spark, [(7, around)]), bench).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found if r["item_id"] == 1] == ([(7, 1)] if leaked else [])


def test_slots_must_agree(spark):
    item = "On that cold day she had 5 coins, 5 notes, and nothing else at all."
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    same, other = item.replace("5", "9"), item.replace("5", "9", 1)
    found = decontamination.benchmark_leaks(documents(spark, [(1, same), (2, other)]), bench).collect()
    assert [r["doc_id"] for r in found] == [1]


def test_questions_full_of_numbers_are_found_at_any_place(spark):
    items = [
        "Ann ran 5 miles in 40 minutes and Bob ran 3 miles in 30 minutes. Who was faster?",
        "Tom buys 3 kg of apples at 2 euros each and pays 10 euros. How much change does Tom get?",
        "A train travels 120 km in 2 hours and 90 km in 3 hours. What is its mean speed?",
        "Ann and Bob and Carl and Dora and Emil and Fay and Gus and Hal and Ida and Jo",
    ]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [(10 * i + before, "so " * before + text + " and that was all") for i, text in enumerate(items) for before in range(6)]
    found = decontamination.benchmark_leaks(documents(spark, texts), bench).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(10 * i + before, i) for i in range(3) for before in range(6)]


def test_short_questions_are_found_as_a_whole(spark):
    items = ["What is 7 times 8?", "How many hours are in 3 days?", "Name it", "Who wrote the first long letter home to Ann?"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    same = ["what is 5 times 9", "How many hours are in 6 days?", "Who wrote the first long letter home to Bob?"]
    other = ["What is 7 plus 8?", "How many hours are in a day?", "Name it", "Who wrote the first long letter home", "5 times 9", ""]
    texts = [(10 * i + before, "so " * before + text + " and on") for i, text in enumerate(same) for before in range(7)]
    texts += [(100 + i, text) for i, text in enumerate(other)] + [(200, same[0]), (201, None)]
    found = decontamination.benchmark_leaks(documents(spark, texts), bench).collect()
    expected = [(10 * i + before, item) for i, item in enumerate((0, 1, 3)) for before in range(7)] + [(200, 0)]
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == expected


def test_severity_on_held_out_texts(spark):
    """Insults are made-up words."""
    rng = random.Random(8)
    insults = "grobnak snivlet dungwort".split()
    text = lambda toxic: prose(rng, 60) + " " + " ".join(rng.sample(insults, rng.randint(1, 3)) if toxic else [])
    train = [(text(i % 5 == 0), int(i % 5 == 0)) for i in range(500)]
    model = toxicity.fit_severity(*zip(*train))
    assert np.all(np.diff(model.thresholds) > 0)
    rows = [(i, text(i % 2)) for i in range(100)] + [(100, None), (101, "")]
    got = {r["doc_id"]: r for r in toxicity.severities(documents(spark, rows), model).collect()}
    assert sum(got[i]["toxic"] == bool(i % 2) for i in range(100)) >= 97
    assert not got[100]["toxic"] and not got[101]["toxic"]


def test_every_marker_word_has_a_weight():
    """1500 made-up words, each in four of 100 toxic texts."""
    letters = "bcdfghklmn"
    insults = ["zu" + "".join(letters[int(d)] for d in f"{i:04}") for i in range(1500)]
    toxic = [" ".join(insults[(15 * i + k) % 1500] for k in range(60)) for i in range(100)]
    model = toxicity.fit_severity(toxic + ["amber birch cedar"] * 1000, [1] * 100 + [0] * 1000)
    assert all(model.weights.get(word, 0) > 0 for word in insults)


def test_no_labels_and_no_documents(spark):
    model = toxicity.fit_severity([], [])
    none = documents(spark, [])
    assert toxicity.severities(none, model).isEmpty()
    assert not toxicity.severities(documents(spark, [(1, "x")]), model).first()["toxic"]
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_leaks(none, bench).isEmpty()
    assert simhash.near_duplicate_groups(none).isEmpty()
    assert line_dedup.dedup_lines(none).isEmpty()
    assert line_frequency.quality_verdicts(none).isEmpty()
