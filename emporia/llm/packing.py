"""Packing token ids into training sequences.

Two ways: pieces of power-of-two lengths, each a sequence of its own, so that
no sequence crosses documents; and best-fit-decreasing packing of whole
documents into fixed-length rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.tokens import part_encoder, tokenizer_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
BLOCK_TOKENS = 1 << 21
OUTPUT_BYTES = 1 << 23


def binary_pieces(n: int, longest: int) -> list[int]:
    """Lengths that sum to ``n``: as many of ``longest`` as fit, then falling powers of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_binary(docs: DataFrame, longest: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT,
                tokenizer: str | None = None) -> DataFrame:
    """Splits each document's ids into sequences of power-of-two lengths, up to ``longest``.

    A sequence holds one piece of one document and no padding; sequences of one
    ``length`` form a bucket, so a batch is taken from one bucket.  ``docs``
    needs doc_id and text; other columns are ignored.  A document's ids end with
    ``end_id``; an empty or null text has that id alone.  Returns one row per
    piece: doc_id, start (its document's ids before it), length, ids (packed
    little-endian 32-bit numbers), doc_tokens, sequence_id and offset (always 0).
    ``longest`` is a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    path = tokenizer_path(tokenizer)
    end = end_id.to_bytes(4, "little")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = part_encoder(path)
        columns = ["doc_id", "start", "length", "ids", "doc_tokens"]
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"].tolist()):
                ids = encoder.encode(text) + end
                total, start = len(ids) // 4, 0
                for length in binary_pieces(total, longest):
                    rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], total))
                    start += length
                held += len(ids)
                if held > OUTPUT_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)

    # The id travels as text: pandas would turn whole numbers beside a null into floats.
    pieces = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        split, "doc_id string, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumns({"doc_id": F.col("doc_id").cast("long"), "sequence_id": F.monotonically_increasing_id(),
                               "offset": F.lit(0).cast("long")})


class OpenRows:
    """Rows that still have room, found by remaining capacity.

    A segment tree over the capacities 0..``size`` counts the rows of each, so
    the tightest row that fits a piece is found in logarithmic time.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, row: int, room: int) -> None:
        self.rows.setdefault(room, []).append(row)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns the (row, room) with the least room of at least ``need``."""
        node = need + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: everything right of it lies further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Packs pieces of at most ``size`` into rows, longest first, each where it leaves least room."""
    rows, room_left = [], OpenRows(size)
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = room_left.take(lengths[piece])
        if found:
            row, room = found
            rows[row].append(piece)
        else:
            row, room = len(rows), size
            rows.append([piece])
        if room > lengths[piece]:
            room_left.put(row, room - lengths[piece])
    return rows


def pack_rows(docs: DataFrame, size: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT, pad_id: int = 0,
              tokenizer: str | None = None, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Packs whole documents into the rows of id matrices of width ``size``.

    Documents longer than a row are cut into full rows and a rest; nothing is
    dropped.  Each task packs its documents in blocks of about ``block_tokens``
    ids, which bounds its memory; padding arises in a block's last rows only.
    ``docs`` needs doc_id and text; other columns are ignored, an empty or null
    text has its end id alone.  Returns one matrix row per row: sequence_id, ids
    and position_ids (``size`` little-endian 32-bit numbers each; positions
    restart with every segment), cumulative_lengths (from 0, one more than
    segments), doc_ids and starts (of the segments in their documents).
    """
    path = tokenizer_path(tokenizer)
    end = end_id.to_bytes(4, "little")
    pad = pad_id.to_bytes(4, "little")
    positions = np.arange(size, dtype="<u4").tobytes()

    def packed(pieces: list[tuple]) -> Iterator[pd.DataFrame]:
        out = []
        for row in best_fit([len(p[2]) // 4 for p in pieces], size):
            parts = [pieces[i] for i in row]
            lengths = [len(p[2]) // 4 for p in parts]
            room = size - sum(lengths)
            out.append((b"".join(p[2] for p in parts) + pad * room,
                        b"".join(positions[:4 * n] for n in [*lengths, room]),
                        np.cumsum([0, *lengths]).tolist(), [p[0] for p in parts], [p[1] for p in parts]))
            if len(out) * 8 * size > OUTPUT_BYTES:
                yield pd.DataFrame(out, columns=["ids", "position_ids", "cumulative_lengths", "doc_ids", "starts"])
                out = []
        yield pd.DataFrame(out, columns=["ids", "position_ids", "cumulative_lengths", "doc_ids", "starts"])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, pieces, held = part_encoder(path), [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"].tolist()):
                ids = encoder.encode(text) + end
                pieces += [(doc_id, at // 4, ids[at:at + 4 * size]) for at in range(0, len(ids), 4 * size)]
                held += len(ids) // 4
                if held >= block_tokens:
                    yield from packed(pieces)
                    pieces, held = [], 0
        yield from packed(pieces)

    rows = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        pack, "ids binary, position_ids binary, cumulative_lengths array<int>, doc_ids array<string>, starts array<long>")
    return rows.select(F.monotonically_increasing_id().alias("sequence_id"), "ids", "position_ids", "cumulative_lengths",
                       F.col("doc_ids").cast("array<long>").alias("doc_ids"), "starts")
