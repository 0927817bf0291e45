"""Packing documents into full training windows beside their lexical neighbours.

Texts are turned into token ids once. Directions in which the texts differ most, fitted on a sample, order
all documents in a tree: those with the same vocabulary lie on the same branch and are brought together in
one shard of a few thousand. A shard has a BM25 inverted index over token ids, weighted by their
frequencies in all documents. A seed document opens a window; the unused documents that score best against
it fill the window in order of score. The document that overflows is cut there: its rest opens the next
window and becomes its seed. Every window but a partition's last is therefore full, and that last one is
cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.chunks import END_OF_TEXT, END_OF_TEXT_ID, chunk_encoder
from tabula.llm.storage import stored, table

SHARD_DOCUMENTS, SHARD_TOKENS = 4096, 1 << 23
#: What the directions are fitted on: this many documents, and the first ids of each.
SAMPLE_DOCUMENTS, SAMPLE_IDS = 4096, 1024
#: Directions, and the most branches; a branch with more documents than a shard is dealt out over several.
DIRECTIONS, BRANCHES = 8, 512
#: The index of a shard forgets its placed documents whenever this share of those in it is left.
LEFT_TO_SHRINK = 0.8


def id_type(end_id: int) -> np.dtype:
    """How ids are stored between the steps: in 16 bits if all of them fit, which halves what is moved."""
    return np.dtype("<u2" if max(END_OF_TEXT_ID, end_id) < 1 << 16 else "<u4")


def read_ids(ids: bytes | pa.Buffer, stored_as: np.dtype) -> np.ndarray:
    return np.frombuffer(ids, stored_as).astype("<u4", copy=False)


class TokenIds:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes."""

    def __init__(self, ranks_path: str):
        self.encode = chunk_encoder(ranks_path)

    def __call__(self, text: str) -> bytes:
        end = np.array([END_OF_TEXT_ID], "<u4").tobytes()
        return end.join(np.array(self.encode(part), "<u4").tobytes() for part in text.split(END_OF_TEXT))


def id_weights(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """BM25's weight of every token id from the number of documents that hold it. Ids in more than half of
    the documents have none, nor have ids of a single document."""
    use = (frequencies > 1) & (2 * frequencies < documents)
    return np.log((documents - frequencies + 0.5) / (frequencies + 0.5), out=np.zeros(len(frequencies)), where=use)


@dataclass
class Corpus:
    """What all documents say about token ids (``weights``) and lengths, and the tree that orders them:
    ``directions`` has a row for every id, ``axes`` and ``cuts`` a row and a number for every fork, ``slices``
    the number of shards for every branch."""

    weights: np.ndarray
    mean_length: float
    directions: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray
    slices: list[int]

    def place(self, ids: np.ndarray) -> np.ndarray:
        """Where a text lies along the directions, whatever its length."""
        terms, times = np.unique(ids, return_counts=True)
        held = self.weights[terms] * times * 2.2 / (times + 1.2)
        return held @ self.directions[terms] / max(float(np.sqrt(held @ held)), 1e-9)

    def branch(self, ids: np.ndarray) -> int:
        """The number of the text's branch, counted along the tips of the tree."""
        at, place = 0, self.place(ids)
        while at < len(self.cuts):
            at = 2 * at + (2 if float(self.axes[at] @ place) > self.cuts[at] else 1)
        return at - len(self.cuts)


def fit_corpus(sample: list[np.ndarray], frequencies: np.ndarray, documents: int, mean_length: float, shard_documents: int = SHARD_DOCUMENTS) -> Corpus:
    """The tree over ``sample``, with a branch for every shard of ``documents`` up to ``BRANCHES``."""
    corpus = Corpus(id_weights(frequencies, documents), mean_length, np.zeros((len(frequencies), DIRECTIONS)), np.zeros((0, DIRECTIONS)), np.zeros(0), [max(1, round(documents / shard_documents))])
    depth = min(max(0, -(-documents // shard_documents) - 1).bit_length(), BRANCHES.bit_length() - 1, max(1, len(sample)).bit_length() - 1)
    if not depth:
        return corpus
    counted = [np.unique(ids, return_counts=True) for ids in sample]
    terms, times = (np.concatenate(x) for x in zip(*counted))
    owner = np.repeat(np.arange(len(sample)), [len(t) for t, _ in counted])
    held = corpus.weights[terms] * times * 2.2 / (times + 1.2)
    held /= np.maximum(np.sqrt(np.bincount(owner, held**2, len(sample))), 1e-9)[owner]
    across = lambda values, at, to, n: np.stack([np.bincount(to, held * column[at], n) for column in values.T], 1)
    directions = np.random.default_rng(0).normal(size=(len(frequencies), DIRECTIONS))
    for _ in range(5):  # power iteration towards the main directions of the sample
        places, _ = np.linalg.qr(across(directions, terms, owner, len(sample)))
        directions = across(places, owner, terms, len(frequencies))
    corpus.directions = directions / np.maximum(np.linalg.norm(directions, axis=0), 1e-9)
    places, groups, axes, cuts = across(corpus.directions, terms, owner, len(sample)), [np.arange(len(sample))], [], []
    for _ in range(depth):
        halves = []
        for group in groups:
            axis = np.linalg.svd(places[group] - places[group].mean(0), full_matrices=False)[2][0] if len(group) > 1 else np.zeros(DIRECTIONS)
            along = places[group] @ axis
            axes.append(axis)
            cuts.append(float(np.median(along)) if len(group) else 0.0)
            halves += [group[along <= cuts[-1]], group[along > cuts[-1]]]
        groups = halves
    corpus.axes, corpus.cuts = np.array(axes), np.array(cuts)
    corpus.slices = [max(1, round(documents * len(group) / len(sample) / shard_documents)) for group in groups]
    return corpus


class Bm25:
    """Inverted index over the token ids of one shard, with the weights and the mean length of all
    documents; without them, with those of its own. Ids that more than half of the shard holds hardly tell
    its documents apart and are left out."""

    def __init__(self, documents: list[np.ndarray], weights: np.ndarray | None = None, mean_length: float | None = None, k1: float = 1.2, b: float = 0.75):
        self.size = len(documents)
        counted = [np.unique(ids, return_counts=True) for ids in documents]
        terms = np.concatenate([t for t, _ in counted])
        tf = np.concatenate([n for _, n in counted], dtype=np.int32)
        owner = np.repeat(np.arange(self.size, dtype=np.int32), [len(t) for t, _ in counted])
        del counted
        length = np.array([len(ids) for ids in documents], float)
        weights = id_weights(np.bincount(terms), self.size) if weights is None else weights
        common = 2 * np.bincount(terms, minlength=len(weights)) > self.size
        use = (weights[terms] > 0) & ~common[terms]
        terms, tf, owner = terms[use], tf[use], owner[use]
        weight = weights[terms] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length[owner] / (mean_length or length.mean())))
        self.of_document = np.split(terms, np.searchsorted(owner, np.arange(1, self.size)))
        order = np.argsort(terms, kind="stable")
        self.owner, self.weight = owner[order].astype(np.int64), weight[order]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=len(weights)))])

    def shrink(self, unused: np.ndarray) -> None:
        """Forgets what only finds documents that are not ``unused``. They can still be asked about."""
        keep = unused[self.owner]
        self.first = np.concatenate([[0], np.cumsum(keep)])[self.first]
        self.owner, self.weight = self.owner[keep], self.weight[keep]

    def neighbours(self, document: int, unused: np.ndarray, most: int = 64) -> np.ndarray:
        """The ``most`` best unused documents that share a weighted id with ``document``, best first.
        All its ids count."""
        terms = self.of_document[document]
        starts, ends = self.first[terms], self.first[terms + 1]
        held = ends > starts
        if not held.any():
            return terms[:0]
        runs = list(map(slice, starts[held].tolist(), ends[held].tolist()))
        owner, weight = (np.concatenate([of[run] for run in runs]) for of in (self.owner, self.weight))
        scores = np.bincount(owner, weight, self.size) * unused
        best = np.argpartition(-scores, most)[:most] if self.size > most else np.arange(self.size)
        best = best[scores[best] > 0]
        return best[np.lexsort((best, -scores[best]))]


class Packer:
    """Lays documents end to end in windows; ``pieces`` holds (document key, start, length, bytes of
    the ids, tokens of the document, sequence, offset)."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence, self.room = window, first_sequence, window
        self.pieces: list[tuple] = []
        self.open: list[tuple] = []  # the pieces of the window being filled, with their ids

    def place(self, key, ids: np.ndarray) -> None:
        at = 0
        while at < len(ids):
            part = ids[at : at + self.room]
            self.open.append((key, at, part, len(ids)))
            at, self.room = at + len(part), self.room - len(part)
            if not self.room:
                self._emit(self.open)
                self.open, self.room = [], self.window

    def _emit(self, parts: list[tuple]) -> None:
        offset = 0
        for key, start, ids, total in parts:
            self.pieces.append((key, start, len(ids), ids.tobytes(), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def close(self) -> None:
        """Ends the last window: its content goes to sequences whose lengths are powers of two."""
        left, rest = self.open, self.window - self.room
        while rest:
            size = 1 << (rest.bit_length() - 1)
            taken, rest = [], rest - size
            while size:
                key, start, ids, total = left.pop(0)
                if len(ids) > size:
                    left.insert(0, (key, start + size, ids[size:], total))
                    ids = ids[:size]
                taken.append((key, start, ids, total))
                size -= len(ids)
            self._emit(taken)
        self.open, self.room = [], self.window

    def take(self) -> list[tuple]:
        pieces, self.pieces = self.pieces, []
        return pieces


def pack_shard(packer: Packer, keys: list, documents: list[np.ndarray], weights: np.ndarray | None = None, mean_length: float | None = None) -> None:
    """Places every document of a shard once: seeds in order, each followed by its neighbours."""
    index, unused = Bm25(documents, weights, mean_length), np.ones(len(documents), bool)
    indexed = len(documents)
    for seed in range(len(documents)):
        if not unused[seed]:
            continue
        unused[seed] = False
        packer.place(keys[seed], documents[seed])
        opener = seed
        if (left := np.count_nonzero(unused)) < LEFT_TO_SHRINK * indexed:
            index.shrink(unused)
            indexed = left
        while packer.open and len(found := index.neighbours(opener, unused)):
            for near in found:
                unused[near], before = False, packer.sequence
                packer.place(keys[near], documents[near])
                if packer.sequence != before:
                    opener = near
                    break


def token_ids(documents: DataFrame, ranks_path: str, end_id: int) -> DataFrame:
    """``doc_id``, ``ids`` (of ``id_type``, ``end_id`` behind the text) and ``hash`` of both for every row."""
    stored_as = id_type(end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, end = TokenIds(ranks_path), np.array([end_id], "<u4").tobytes()
        for batch in (whole.slice(at, 1024) for whole in batches for at in range(0, len(whole), 1024)):
            ids, hashes = [], []
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                whole = to_ids(text.as_py() or "") + end
                seed = 42 if key is None else xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
                hashes.append(xxhash.xxh64_intdigest(whole, seed))
                ids.append(np.frombuffer(whole, "<u4").astype(stored_as).tobytes())
            columns = [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(np.array(hashes, np.uint64).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "hash"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary, hash long")


def id_frequencies(tokens: DataFrame, stored_as: np.dtype) -> np.ndarray:
    """How many documents hold each token id; there are as many ids as the tokenizer has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64)
        for batch in batches:
            terms = np.concatenate([np.zeros(0, "<u4"), *(np.unique(read_ids(ids.as_buffer(), stored_as)) for ids in batch.column("ids"))])
            found = np.bincount(terms, minlength=len(held))
            found[: len(held)] += held
            held = found
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(held[seen])], ["id", "n"])

    total = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(max([0, *total["id"].to_pylist()]) + 1, np.int64)
    frequencies[total["id"].to_numpy()] = total["n"].to_numpy()
    return frequencies


def id_sample(tokens: DataFrame, stored_as: np.dtype) -> list[np.ndarray]:
    """The first ids of ``SAMPLE_DOCUMENTS`` different documents, the same ones on every run. They are chosen
    by their hashes, so that no ids move but theirs."""
    last = tokens.select("hash").distinct().orderBy("hash").limit(SAMPLE_DOCUMENTS).agg(F.max("hash").alias("hash")).first()["hash"]
    if last is None:
        return []
    chosen = tokens.where(F.col("hash") <= last).select("hash", F.substring("ids", 1, stored_as.itemsize * SAMPLE_IDS).alias("ids"))
    rows = chosen.groupBy("hash").agg(F.min("ids").alias("ids")).collect()
    return [read_ids(r["ids"], stored_as) for r in sorted(rows)]


def in_shards(tokens: DataFrame, corpus: Corpus, stored_as: np.dtype) -> DataFrame:
    """``branch``, ``slice``, ``doc_id``, ``ids``: the documents of one branch side by side, those of a large
    one dealt out by hash, so that no task gets more of it than others do."""
    shared = tokens.sparkSession.sparkContext.broadcast(corpus)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            branches = [shared.value.branch(read_ids(ids.as_buffer(), stored_as)) for ids in batch.column("ids")]
            yield batch.append_column("branch", pa.array(branches, pa.int64()))

    placed = tokens.mapInArrow(place, "doc_id long, ids binary, hash long, branch long") if len(corpus.cuts) else tokens.withColumn("branch", F.lit(0).cast("long"))
    slices = F.get(F.array(*[F.lit(n) for n in corpus.slices]), F.col("branch").cast("int"))
    dealt = placed.withColumn("slice", F.pmod("hash", slices))
    return dealt.select("branch", "slice", "doc_id", "ids").repartition("branch", "slice").sortWithinPartitions("branch", "slice", "doc_id", "ids")


def _shards(batches: Iterable[pa.RecordBatch], stored_as: np.dtype = np.dtype("<u4")) -> Iterator[tuple[list, list[np.ndarray]]]:
    keys, documents, tokens, shard = [], [], 0, None
    # Only few rows of a batch are copied at a time, as its ids may take much more room than a shard's.
    for batch in (whole.slice(at, 256) for whole in batches for at in range(0, len(whole), 256)):
        for branch, part, key, ids in zip(*(batch.column(name).to_pylist() for name in ("branch", "slice", "doc_id", "ids"))):
            if keys and ((branch, part) != shard or len(keys) == 2 * SHARD_DOCUMENTS or tokens >= SHARD_TOKENS):
                yield keys, documents
                keys, documents, tokens = [], [], 0
            shard = branch, part
            keys.append(key)
            documents.append(read_ids(ids, stored_as))
            tokens += len(documents[-1])
    if keys:
        yield keys, documents


PIECES = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")])


def pack(documents: DataFrame, ranks_path: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``, ``offset`` in
    the sequence, ``ids_crc32``. A training sequence is the ``ids`` of its pieces by ``offset``.

    Every id of every document, ``end_id`` behind its text included, lies in exactly one piece. A
    null text is empty. Rows with equal or null ``doc_id`` are packed as separate documents. What lies
    beside what depends on the documents alone, not on the files that they come in.
    """
    tokens, stored_as = stored(token_ids(documents, ranks_path, end_id), "token-ids"), id_type(end_id)
    size = tokens.agg(F.count("*").alias("documents"), F.avg(F.octet_length("ids") / stored_as.itemsize).alias("mean")).first()
    sample = id_sample(tokens, stored_as)
    corpus = fit_corpus(sample, id_frequencies(tokens, stored_as), size["documents"], size["mean"] or 1.0)
    shared = documents.sparkSession.sparkContext.broadcast((corpus.weights, corpus.mean_length))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, TaskContext.get().partitionId() << 36)
        for keys, ids in _shards(batches, stored_as):
            pack_shard(packer, keys, ids, *shared.value)
            yield _rows(packer.take())
        packer.close()
        yield _rows(packer.take())

    schema = ", ".join(f"{f.name} {'binary' if f.name == 'ids' else 'long'}" for f in PIECES)
    pieces = in_shards(tokens, corpus, stored_as).mapInArrow(pack_partition, schema)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _rows(pieces: list[tuple]) -> pa.RecordBatch:
    columns = zip(*pieces) if pieces else [[]] * len(PIECES)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens beside their lexical neighbours: where
    each piece lies, with a checksum in place of its ids."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pack(table(spark, data_dir, "documents"), ranks).select(*columns)
