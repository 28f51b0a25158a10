"""Test encoding against the reference tokenizer, and sequence packing with bounds and round-trip checks."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.plain import generate_prose, create_documents_df
from tests.support import read_table_rows
from tidemill.llm.packing import (
    Evolution,
    assemble_sequences,
    cut_into_pieces,
    pack_pieces,
)
from tidemill.llm.packing.encoding import Encoder
from tidemill.llm.packing.genetic import Island
from tidemill.llm.queries import packed_pieces


def read_tokenizer_definition(filename: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition("byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return Encoder(read_tokenizer_definition(request.param)), Tokenizer.from_str(
        read_tokenizer_definition(request.param)
    )


def validate_and_group_sequences(
    rows: list[dict], capacity: int
) -> dict[int, list[dict]]:
    """Group pieces by sequence in offset order, asserting that they are contiguous and fit within `capacity`."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sum(
            piece["length"] for piece in sequences[row["sequence_id"]]
        )
        assert row["offset"] + row["length"] <= capacity
        sequences[row["sequence_id"]].append(row)
    return sequences


def generate_triplet_lengths(num_bins: int) -> np.ndarray:
    """Generate three lengths per bin that sum to exactly 1,000, a hard case for greedy bin packing."""
    rng = np.random.default_rng(1)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0\u2003\u3000xyé'1.漢🙂",
    "  ",
    "'s",
    "the",
    "x y",
    "<|endoftext|>",
    "ab" * 80,
]
FRAGMENT_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
EDGE_CASE_TEXTS = (
    st.none() | st.text() | st.text(st.characters(max_codepoint=0x52F)) | FRAGMENT_TEXTS
)


@settings(deadline=None, max_examples=300, database=None)
@given(texts=st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=6))
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    bounds, token_ids = encoder.encode(
        pa.array(["not encoded", *texts], pa.string())[1:]
    )
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(token_ids, bounds[1:-1])] == expected


def test_documents_round_trip_through_packing(spark, ids_of):
    exact_fit = " a" * 63
    texts = [
        None,
        "",
        exact_fit,
        exact_fit + " a",
        exact_fit * 2 + " a",
        generate_prose(0, 30_000),
        *(generate_prose(i, i) for i in range(40)),
    ]
    packed_df = pack_pieces(
        cut_into_pieces(create_documents_df(spark, texts), capacity=64),
        64,
        Evolution(shard_pieces=20),
    )
    pieces = packed_df.toArrow().to_pylist()
    validate_and_group_sequences(pieces, 64)
    sequence_tokens = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["piece"]):
        assert piece["start"] == len(restored[piece["doc_id"]])
        assert piece["piece"] == 0 or piece["length"] == 64
        restored[piece["doc_id"]] += sequence_tokens[piece["sequence_id"]][
            piece["offset"] :
        ][: piece["length"]].tolist()
    assert restored == {doc_id: ids_of(text) for doc_id, text in enumerate(texts)}


def test_packs_sample_data_into_minimum_number_of_sequences(
    spark, small_data_dir, ids_of
):
    tokens_by_doc = {
        row["doc_id"]: ids_of(row["text"])
        for row in read_table_rows(small_data_dir, "documents")
    }
    pieces = packed_pieces(spark, small_data_dir).toArrow().to_pylist()
    for piece in pieces:
        piece_tokens = tokens_by_doc[piece["doc_id"]][piece["start"] :][
            : piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(np.array(piece_tokens, "<u4").tobytes())
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(piece["length"] for piece in pieces) == total_tokens
    assert len(validate_and_group_sequences(pieces, 2048)) == -(-total_tokens // 2048)


def test_crossover_inherits_whole_bins_and_assigns_each_item_once():
    island = Island(generate_triplet_lengths(40), 1000, [0])
    optimal = np.tile(np.arange(40), 3)
    child = greedy = island.founders(1)[0]
    for _ in range(200):
        child = min(child, island.crossover(child, optimal), key=island.cost)
        assert (
            child.min() == 0
            and island.loads(child).min() > 0
            and island.loads(child).max() <= 1000
        )
    assert greedy.max() + 1 > 44 and child.max() + 1 == 40


def test_genetic_packing_outperforms_best_fit(spark):
    pieces_df = spark.createDataFrame(
        [(length,) for length in generate_triplet_lengths(150).tolist()],
        "length bigint",
    )

    def count_sequences(config: Evolution) -> int:
        return len(
            validate_and_group_sequences(
                pack_pieces(pieces_df, 1000, config).toArrow().to_pylist(), 1000
            )
        )

    best_fit_count = count_sequences(Evolution(epochs=1, population=1, children=0))
    genetic_count = count_sequences(Evolution(children=300))
    assert genetic_count <= 153 < 165 < best_fit_count


def test_sharding_does_not_add_underfilled_sequences(spark):
    lengths = np.random.default_rng(0).integers(1, 40, 4000).tolist()
    packed_df = pack_pieces(
        spark.createDataFrame(zip(lengths), "length bigint"),
        200,
        Evolution(shard_pieces=200),
    )
    assert len(validate_and_group_sequences(packed_df.toArrow().to_pylist(), 200)) == -(
        -sum(lengths) // 200
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(spark.createDataFrame([(11,)], "length bigint"), 10)
