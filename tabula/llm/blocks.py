"""Arrow batches cut to a bounded amount of text, so that a task's arrays stay small beside it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 24


def text_blocks(batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The rows of ``batches`` in order, in runs of about ``limit`` bytes of ``text``, each with its
    texts as UTF-8. A null text is empty; a longer text is a run of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        run = (np.cumsum(sizes) - sizes // 2) // limit
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                rows = batch.slice(start, end - start)
                yield rows, [text or b"" for text in rows.column("text").cast(pa.binary()).to_pylist()]
