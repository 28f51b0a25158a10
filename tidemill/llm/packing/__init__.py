"""Tokenize documents and pack them into fixed-length training sequences."""

from tidemill.llm.packing.islands import Evolution, assemble_sequences, pack_pieces
from tidemill.llm.packing.pieces import cut_into_pieces

__all__ = ["Evolution", "assemble_sequences", "cut_into_pieces", "pack_pieces"]
