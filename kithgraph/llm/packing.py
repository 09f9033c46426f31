"""Hierarchical packing of tokenized documents into sequences of several context sizes.

Documents are distributed evenly into pools of a few million tokens, and each pool is packed in a task:

1. Each document is split into full windows of the longest tier and one remainder, which is assigned
   to the shortest tier that fits it.
2. From the longest tier down, each remainder starts a sequence. The gap is filled with the longest
   remainders that fit, from the same tier or shorter ones.
3. Remaining gaps are filled by splitting the pool's shortest remainders, so every sequence exactly
   matches its tier size. Leftover tokens are split into sequences with power-of-two lengths.
4. Each tier's sequences are sorted by attention cost and batched consecutively. This balances the
   load across workers, since a training step waits for the slowest one.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.arrays import blocks, list_array, lengths_to_offsets, concat_ranges
from kithgraph.llm.frames import text_bytes
from kithgraph.llm.tokens import BlockEncoder, read_tokenizer_json
from kithgraph.plans.skew import get_shuffle_partitions

POOL_BYTES = 8 << 20
PIECES_SCHEMA = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "tier int, step_id long, copy_id long"
)


class Piece(NamedTuple):
    """A contiguous span of a document's tokens. Pieces sort by length."""

    length: int
    document: int
    start: int

    def split(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` tokens and the remainder."""
        return self._replace(length=length), Piece(
            self.length - length, self.document, self.start + length
        )


def _fill_gap(sequence: list[Piece], gap: int, remainders: list[Piece]) -> int:
    """Move sorted remainders into a gap, splitting the shortest if none fits. Return the unfilled length."""
    while gap and remainders:
        best_fit_idx = bisect_right(remainders, (gap, math.inf)) - 1
        piece = remainders.pop(max(best_fit_idx, 0))
        if best_fit_idx < 0:
            piece, remainder = piece.split(gap)
            remainders.insert(0, remainder)
        sequence.append(piece)
        gap -= piece.length
    return gap


def _split_into_powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Split tokens that cannot fill a tier into power-of-two sequences to avoid padding."""
    remainders = sorted(pieces)
    total = sum(piece.length for piece in pieces)
    for bit in reversed(range(total.bit_length())):
        if total >> bit & 1:
            sequence: list[Piece] = []
            _fill_gap(sequence, 1 << bit, remainders)
            yield sequence


def plan_sequences(lengths: Sequence[int], tiers: Sequence[int]) -> list[list[Piece]]:
    """Pack documents of the given lengths into sequences whose sizes are tiers or powers of two."""
    max_tier = tiers[-1]
    sequences, remainders = [], []
    for doc_idx, length in enumerate(lengths):
        aligned_length = length - length % max_tier
        sequences += (
            [Piece(max_tier, doc_idx, start)]
            for start in range(0, aligned_length, max_tier)
        )
        if aligned_length < length:
            remainders.append(Piece(length - aligned_length, doc_idx, aligned_length))
    remainders.sort()
    while remainders:
        sequence = [remainders.pop()]
        tier = tiers[bisect_left(tiers, sequence[0].length)]
        unfilled = _fill_gap(sequence, tier - sequence[0].length, remainders)
        sequences += _split_into_powers_of_two(sequence) if unfilled else [sequence]
    return sequences


def balance_steps(
    sequences: list[list[Piece]], workers: int
) -> list[list[list[Piece]]]:
    """Build training steps of up to ``workers`` sequences with equal size and similar attention cost."""
    by_size: dict[int, list[list[Piece]]] = {}
    for sequence in sorted(
        sequences, key=lambda pieces: -sum(piece.length**2 for piece in pieces)
    ):
        by_size.setdefault(sum(piece.length for piece in sequence), []).append(sequence)
    return [
        group[start : start + workers]
        for group in by_size.values()
        for start in range(0, len(group), workers)
    ]


@dataclass(frozen=True)
class _Packer:
    """Packs one partition's pools. The partition id forms the high 32 bits of sequence, step and copy ids."""

    tiers: tuple[int, ...]
    workers: int
    end_id: int
    with_ids: bool
    pool_bytes: int

    def pack(
        self, batches: Iterator[pa.RecordBatch], tokenizer_json: str
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        sequence_id = step_id = copy_id = TaskContext.get().partitionId() << 32
        for pool in blocks(batches, self.pool_bytes):
            encoder = encoder or BlockEncoder(tokenizer_json)
            ids, offsets = encoder.encode(pool["text"].to_pylist(), self.end_id)
            assignments = []
            for step in balance_steps(
                plan_sequences(np.diff(offsets).tolist(), self.tiers), self.workers
            ):
                for sequence in step:
                    offset = 0
                    size = sum(piece.length for piece in sequence)
                    for piece in sequence:
                        assignments.append((*piece, sequence_id, offset, size, step_id))
                        offset += piece.length
                    sequence_id += 1
                step_id += 1
            yield self._pieces(
                pool["doc_id"].combine_chunks(),
                ids,
                offsets,
                np.array(assignments),
                copy_id,
            )
            copy_id += len(pool)

    def _pieces(
        self,
        doc_ids: pa.Array,
        ids: np.ndarray,
        offsets: np.ndarray,
        assignments: np.ndarray,
        first_copy_id: int,
    ) -> pa.RecordBatch:
        length, doc_idx, start, sequence_id, offset, tier, step_id = assignments.T
        pool_start, ids = offsets[doc_idx] + start, ids.astype("<i4", copy=False)
        columns = {
            "doc_id": doc_ids.take(doc_idx),
            "start": start,
            "length": length,
            "ids_crc32": [
                zlib.crc32(ids[lo:hi])
                for lo, hi in zip(pool_start.tolist(), (pool_start + length).tolist())
            ],
            "doc_tokens": np.diff(offsets)[doc_idx],
            "sequence_id": sequence_id,
            "offset": offset,
            "tier": tier.astype(np.int32),
            "step_id": step_id,
            "copy_id": doc_idx + first_copy_id,
        }
        if self.with_ids:
            columns["ids"] = list_array(
                ids[concat_ranges(pool_start, length)], lengths_to_offsets(length)
            )
        return pa.record_batch(columns)


def pack_documents(
    documents: DataFrame,
    tiers: Sequence[int] = (128, 256, 512, 1024),
    workers: int = 8,
    end_id: int = 0,
    tokenizer_path: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Pack documents into sequences without padding and return one row per document piece.

    Each row has ``doc_id``, the piece's ``start`` and ``length`` within the document's ``doc_tokens``,
    its token ``ids`` (if ``with_ids`` is set) and their ``ids_crc32`` over little-endian 32-bit integers,
    its ``sequence_id`` and ``offset`` in that sequence, the sequence size as ``tier``, and a ``step_id``
    shared by up to ``workers`` sequences. ``copy_id`` identifies the input row, which distinguishes copies
    of a document. Sequence, step and copy ids are unique but not consecutive.

    Every row is packed, including rows with a null id and duplicates, which go to different pools where
    possible. A null or empty text encodes to just ``end_id``, a very long text spans as many sequences as
    needed, and empty input gives empty output. Other columns are ignored. Rows are partitioned and sorted
    by content, so packing is deterministic across task retries.
    """
    if not tiers or min(tiers) < 1 or workers < 1:
        raise ValueError("Packing needs at least one positive tier and one worker.")
    spark = documents.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        read_tokenizer_json(tokenizer_path)
    )
    packer = _Packer(tuple(sorted(tiers)), workers, end_id, with_ids, POOL_BYTES)
    repartitioned = documents.select("doc_id", text_bytes()).repartition(
        get_shuffle_partitions(spark)
    )
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {PIECES_SCHEMA}" + (
        ", ids array<int>" if with_ids else ""
    )
    return repartitioned.sortWithinPartitions(F.xxhash64("doc_id", "text")).mapInArrow(
        lambda batches: packer.pack(batches, tokenizer_broadcast.value), schema
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return ``(step_id, sequence_id, tier, ids, lengths)`` for training; ``lengths`` define attention boundaries."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("step_id", "sequence_id", "tier").agg(
        sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "step_id",
        "sequence_id",
        "tier",
        F.flatten("pieces.ids").alias("ids"),
        F.col("pieces.length").alias("lengths"),
    )
