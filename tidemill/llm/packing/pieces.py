"""Tokenize documents and split them into pieces no longer than one sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.arrays import lengths_to_bounds, lengths_to_run_ids, concat_ranges
from tidemill.llm.documents import row_slices
from tidemill.llm.packing.encoding import Encoder

SEQUENCE_TOKENS = 2048
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Larger batches have a lower proportion of unseen words to encode. This size uses about 100 MB of memory.
_ENCODE_BYTES = 12 * 2**20


def _split_into_pieces(
    doc_ids: pa.Array,
    bounds: np.ndarray,
    token_ids: np.ndarray,
    capacity: int,
    end_id: int,
) -> pa.RecordBatch:
    token_ids = np.insert(token_ids, bounds[1:], end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(bounds) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = lengths_to_run_ids(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    offsets = pa.array(lengths_to_bounds(lengths) * token_ids.itemsize, pa.int32())
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(piece_indices),
                [None, offsets.buffers()[1], pa.py_buffer(token_ids)],
            ),
        }
    )


def cut_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split documents longer than `capacity`.

    The output columns are `doc_id`, `piece` (zero-based index), `start` (token offset in the document),
    `length` and `ids` (little-endian uint32). Only a document's first piece can be shorter than `capacity`.
    Null or empty text produces one piece containing only `end_id`. Rows are processed independently,
    even if `doc_id` is null or duplicated. Other input columns are ignored.

    `tokenizer_file` is read on the driver and serialized with the tasks. It defaults to
    `DEFAULT_TOKENIZER` in the directory set by the TOKENIZER_DIR environment variable.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    encoder = Encoder(path.read_text(encoding="utf-8"))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch["text"], _ENCODE_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    *encoder.encode(batch["text"][rows]),
                    capacity,
                    end_id
                )

    texts_df = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts_df.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
