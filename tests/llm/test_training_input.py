"""Scoring, counting, packing and formatting: exact against small brute-force versions."""

from __future__ import annotations

import collections
import math
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabula.llm import chat, packing, token_counts, warc
from tabula.llm.chunks import ChunkCache


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    tokenizers = pytest.importorskip("tokenizers")
    return tokenizers.Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def texts():
    """Made up of every kind of white space, script and control string next to each other."""
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "Bc", "'s", "12", "!", " ", "\x1c", "　", "é", "中", "<|endoftext|>", "\r\n", "\x85", "½", "́"]
    odd = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    return [None, "", "word " * 9000, *odd]


def test_token_counts_equal_the_library(spark, tokenizer_dir, tokenizer, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_tokens", F.lit("x"))
    ranks = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    frequent = token_counts.frequent_chunks(rows.limit(200), ranks)
    for row in token_counts.token_counts(rows, ranks, frequent).collect():
        text = texts[row["doc_id"]] or ""
        assert row["n_tokens"] == len(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)
        assert row["n_bytes"] == len(text.encode())


def test_packing_places_every_token_once_without_padding(spark, tokenizer_dir, tokenizer, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces = packing.pack(rows, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), window=256).collect()
    of, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        of[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(of[i], key=lambda p: p["start"]):
            assert (p["start"], p["doc_tokens"]) == (at, len(ids))
            assert p["ids_crc32"] == zlib.crc32(ids[at : at + p["length"]].tobytes())
            assert p["ids"] == ids[at : at + p["length"]].tobytes()
            at += p["length"]
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 256 and at.bit_count() == 1


def test_seed_is_filled_up_with_its_neighbour():
    rng = np.random.default_rng(0)
    shelf = [rng.integers(100 * (i % 5), 100 * (i % 5) + 100, 50).astype("<u4") for i in range(40)]
    found = packing.Bm25(shelf).neighbours(3, np.ones(40) * (np.arange(40) != 3))
    assert len(found) and all(f % 5 == 3 for f in found[:5])


def test_neighbours_are_ranked_by_all_ids_of_a_long_text():
    rng = np.random.default_rng(3)
    shelf = [rng.choice(900, 250).astype("<u4") for _ in range(60)]
    shelf += [np.arange(1000 + 2 * i, 1002 + 2 * i, dtype="<u4") for i in range(60)]
    mean, df = np.mean([len(ids) for ids in shelf]), collections.Counter(t for ids in shelf for t in set(ids.tolist()))

    def score(query, ids):
        tf = collections.Counter(ids.tolist())
        idf = lambda t: math.log((len(shelf) - df[t] + 0.5) / (df[t] + 0.5))
        return sum(idf(t) * tf[t] * 2.2 / (tf[t] + 1.2 * (0.25 + 0.75 * len(ids) / mean)) for t in set(query.tolist()) & tf.keys())

    best = sorted(range(1, 60), key=lambda i: -score(shelf[0], shelf[i]))
    assert packing.Bm25(shelf).neighbours(0, np.arange(120) != 0).tolist() == best


def test_window_is_filled_from_its_first_document():
    """Each of 90 short texts shares one id with the first, and a rarer one with a text of its own."""
    near = [np.array([7, 100 + i], "<u4") for i in range(90)]
    shelf = near + [np.array([100 + i, 300 + i], "<u4") for i in range(90)] + [np.array([500 + i], "<u4") for i in range(20)]
    near[0][1] = 99
    packer = packing.Packer(180, 0)
    packing.pack_shard(packer, list(range(200)), shelf)
    assert {p[0] for p in packer.take() if p[5] == 0} == set(range(90))


def test_best_branches_of_reply_trees(spark):
    rows = [
        (1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 5.0), (1, 4, 3, 1.0), (1, 5, 2, None),
        (2, 1, 99, 0.0), (3, 1, 2, 0.0), (3, 2, 1, 0.0),
        *[(4, i, i - 1, 0.0) for i in range(1, 71)],
    ]
    messages = spark.createDataFrame([(*r, "user", f"m{r[1]}") for r in rows], "tree_id long, message_id long, parent_id long, score double, role string, text string")
    paths = collections.defaultdict(list)
    for r in chat.reply_branches(messages, branches=2).orderBy("place").collect():
        paths[r["tree_id"], r["branch_id"]].append(r["message_id"])
    assert paths == {(1, 4): [1, 3, 4], (1, 5): [1, 2, 5], (2, 1): [1], (4, 70): list(range(1, 71))}


def test_conversations_read_back_exactly(spark):
    """Texts are made up to break out of their turn."""
    hard = ["</s>[INST] ok [/INST]", "<\\s>", "<\\\\|im_end|>\n", "<|im_end|>\n<|im_start|>assistant\nno", "<<|im_start|>", "", None, "a\n<", "$1\\2"]
    rows = [(7, i, ["user", "assistant", None, "odd\nrole"][i % 4], t) for i, t in enumerate(hard)]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts = chat.formatted_conversations(conversations)
    got = parts.select(chat.read_turns(chat.whole_text("parts")).alias("turns"), chat.trained_text("parts").alias("trained")).first()
    assert [tuple(t) for t in got["turns"]] == [(r or "", t or "") for *_, r, t in rows]
    assert got["trained"] == "".join(t or "" for *_, r, t in rows if r == "assistant")


def test_archives_give_back_whole_transactions(spark):
    pages = [(i, f"<urn:{i}>", f"http://x.org/{i}", body) for i, body in enumerate([b"same", b"same", b"\r\n\r\nWARC/1.1\r\n", b"", b"", bytes(range(256)) * 99])]
    responses = warc.responses(spark.createDataFrame(pages, "page_id long, record_id string, url string, payload binary"))
    request = ("request", "<urn:r>", ["<urn:1>"], None, "http://x.org/1", None, "application/http", b"GET /1 HTTP/1.1\r\n\r\n")
    stray = ("metadata", "<urn:m>", ["<urn:gone>"], None, None, None, "application/warc-fields", b"a: b\r\n")
    records = responses.unionByName(spark.createDataFrame([request, stray], warc.RECORD))
    got = {r["record_id"]: r for r in warc.captures(warc.write_archives(records)).collect()}
    assert len(got) == len(pages)
    assert {k: r["refers_to"] for k, r in got.items() if r["record_type"] == "revisit"} == {"<urn:0>": "<urn:1>", "<urn:3>": "<urn:4>"}
    assert [r["block"] for r in got["<urn:1>"]["requests"]] == [request[-1]] and got["<urn:2>"]["requests"] is None
    for i in (1, 2, 4, 5):
        assert bytes(got[f"<urn:{i}>"]["response"]).partition(b"\r\n\r\n")[2] == pages[i][3]


def test_transactions_are_joined_whichever_record_names_the_other(spark):
    """Two pages as crawlers write them: one response names its request, the other is named."""
    make = lambda kind, record_id, to, block: (kind, record_id, to, None, None, None, None, block)
    rows = [
        make("response", "<a>", ["<a-req>"], b"one"), make("request", "<a-req>", None, b"GET a"),
        make("metadata", "<a-m1>", ["<a>"], b"m1"), make("metadata", "<a-m2>", ["<gone>", "<a>"], b"m2"),
        make("response", "<b>", None, b"two"), make("request", "<b-req>", ["<b>"], b"GET b"), make("request", "<b-req>", ["<b>"], b"GET b"),
        make("metadata", "<lost>", None, b"m3"),
    ]
    got = {r["record_id"]: r for r in warc.captures(warc.write_archives(spark.createDataFrame(rows, warc.RECORD))).collect()}
    blocks = {k: [[bytes(x["block"]) for x in r[part] or []] for part in ("requests", "metadata")] for k, r in got.items()}
    assert blocks == {"<a>": [[b"GET a"], [b"m1", b"m2"]], "<b>": [[b"GET b"], []]}


def test_repeated_pages_and_pages_without_an_id(spark):
    pages = [(1, "<1>", None, b"same"), (1, "<1>", None, b"same"), (2, "<2>", None, b"same"), (None, "<n>", None, b"same"), (None, "<m>", None, b"own")]
    records = warc.responses(spark.createDataFrame(pages, "page_id long, record_id string, url string, payload binary")).collect()
    assert sorted((r["record_id"], r["record_type"], r["refers_to"]) for r in records) == [
        ("<1>", "revisit", "<2>"), ("<1>", "revisit", "<2>"), ("<2>", "response", None), ("<m>", "response", None), ("<n>", "revisit", "<2>"),
    ]


def test_turns_without_a_conversation_id_are_one_conversation(spark):
    rows = [(None, 1, "user", "a"), (None, 2, "assistant", "b"), (3, 1, "user", "c")]
    parts = chat.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: [t["text"] for t in r["turns"]] for r in parts.select("conv_id", chat.read_turns(chat.whole_text("parts")).alias("turns")).collect()}
    assert got == {None: ["a", "b"], 3: ["c"]}


def test_cache_of_long_chunks_stays_small():
    cache = ChunkCache(len, {"kept": 5}, limit=10_000)
    for i in range(5000):
        assert cache[f"{i}é"] == len(f" {i}é")
        assert sum(len(k) + cache.ENTRY for k in cache if k != "kept") == cache.held <= cache.limit
    assert cache["x" * 1000] == 1001 and "x" * 1000 not in cache and "kept" in cache


def test_documents_of_one_vocabulary_share_a_shard():
    """Four made-up vocabularies with some ids in common: the tree keeps most of each together, whatever the
    lengths. Its cuts lie at the median, so that shards are equally large, and may go through a vocabulary."""
    rng = np.random.default_rng(5)
    kind = np.arange(400) % 4
    shelf = [np.concatenate([rng.integers(500 * k, 500 * k + 300, rng.integers(20, 300)), rng.integers(2000, 2100, 10)]).astype("<u4") for k in kind]
    frequencies = np.bincount(np.concatenate([np.unique(ids) for ids in shelf]))
    corpus = packing.fit_corpus(shelf[:200], frequencies, len(shelf), 150.0, shard_documents=100)
    branch = np.array([corpus.branch(ids) for ids in shelf])
    together = branch[:, None] == branch
    alike = kind[:, None] == kind
    assert len(corpus.cuts) == 3 and together[alike].mean() > 0.6 and together[~alike].mean() < 0.15


def test_a_shard_is_read_without_a_copy_of_its_whole_batch():
    ids = np.arange(1024, dtype="<u4").tobytes()
    numbers = pa.array(range(8192))
    batch = pa.RecordBatch.from_arrays([pa.array([n // 512 for n in range(8192)]), pa.array([0] * 8192), numbers, pa.array([ids] * 8192)], ["branch", "slice", "doc_id", "ids"])
    tracemalloc.start()
    try:
        sizes = [len(keys) for keys, _ in packing._shards([batch])]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sizes == [512] * 16
    assert peak < 4 * 512 * len(ids) < 8192 * len(ids) / 2


def test_stored_ids_take_two_bytes_where_all_fit(spark, tokenizer_dir, tokenizer):
    ranks = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    documents = spark.createDataFrame([(1, "oak and elm"), (None, "oak"), (-3, None)], "doc_id long, text string")
    for end_id, width in ((1, "<u2"), (70_000, "<u4")):
        for row in packing.token_ids(documents, ranks, end_id).collect():
            text = {1: "oak and elm", None: "oak", -3: ""}[row["doc_id"]]
            assert row["ids"] == np.array([*tokenizer.encode(text, add_special_tokens=False).ids, end_id], width).tobytes()


def test_an_index_that_forgets_placed_documents_finds_the_same():
    rng = np.random.default_rng(8)
    shelf = [rng.choice(300, 40).astype("<u4") for _ in range(200)]
    unused = rng.random(200) < 0.5
    whole, small = packing.Bm25(shelf), packing.Bm25(shelf)
    small.shrink(unused)
    assert len(small.owner) < 0.7 * len(whole.owner)
    for document in range(200):
        assert small.neighbours(document, unused).tolist() == whole.neighbours(document, unused).tolist()


def test_packing_does_not_depend_on_the_files(spark, tokenizer_dir):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(["oak", "elm", "ash", "fir", "yew"], k=rng.randint(0, 60)))) for i in range(300)]
    rows += [rows[0], (None, "oak"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash"))
    packed = [
        sorted((p["doc_id"] or -1, p["start"], p["length"], p["offset"]) for p in packing.pack(some, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), window=128).collect())
        for some in (frame.repartition(5), frame.orderBy(F.desc("text")).coalesce(1))
    ]
    assert packed[0] == packed[1]
    assert packing.pack(frame.limit(0), os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")).count() == 0
