"""Splitting texts where a byte-level BPE tokenizer always splits them, so that pieces can be cached.

Such a tokenizer never joins a word with the white space after it, so a text's tokens are those of
its chunks (white space, then the word behind it) in a row. A chunk recurs far more often than a
text does: its tokens are worked out once per worker and looked up afterwards.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable

#: How byte-level BPE with the published 50,257-token vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's one special token; its string inside a text is that token.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256

#: Unicode white space; Python also counts the separators 1C to 1F, which tokenizers treat as text.
SPACE = r"[^\S\x1c-\x1f]"
CHUNKS = re.compile(rf"{SPACE}*[\S\x1c-\x1f]+|{SPACE}+")


def chunk_encoder(ranks_path: str) -> Callable[[str], list[int]]:
    """The tokenizer whose merge ranks are in ``ranks_path``, for texts without special strings."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class ChunkCache(dict):
    """What ``encode`` gives for each chunk, keyed by the chunk without its leading space.

    ``known`` holds fixed first entries. Others are worked out on first use and forgotten together
    once they take ``limit`` characters, with ``ENTRY`` for each, which bounds the memory of a worker. A
    longer chunk isn't kept.
    """

    ENTRY = 100

    def __init__(self, encode: Callable[[str], object], known: dict | None = None, limit: int = 1 << 27):
        super().__init__(known or {})
        self.encode, self.known, self.limit, self.held = encode, known or {}, limit, 0

    def __missing__(self, chunk: str):
        if not chunk or chunk[0].isspace():
            raise Irregular  # white space runs over this space: its split depends on what comes before
        value, size = self.encode(" " + chunk), len(chunk) + self.ENTRY
        if size <= self.limit // 64:
            if self.held + size > self.limit:
                self.clear()
                self.update(self.known)
                self.held = 0
            self[chunk] = value
            self.held += size
        return value

    def of(self, text: str) -> list:
        """The values of all chunks of ``text``, in order."""
        first, *spaced = text.split(" ")
        try:
            values = list(map(self.__getitem__, spaced))
        except Irregular:
            return [self[c[1:]] if c[0] == " " and c[1:] and not c[1].isspace() else self.encode(c) for c in CHUNKS.findall(text)]
        return [self.encode(first), *values] if first else values


class Irregular(Exception):
    """A text with runs of white space, which single spaces do not split."""
