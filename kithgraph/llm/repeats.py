"""Exact substring deduplication: find and remove long byte strings that occur more than once in a corpus.

An index of the whole corpus would not fit on one machine, so windows are sharded by anchor
(:mod:`kithgraph.llm.anchors`). Identical windows have the same anchor, so no repeat spans two shards.
Consecutive windows with the same anchor are grouped into a segment.

1. Only segment anchors and digests are shuffled. A segment whose anchor is unique has no repeats.
2. Segments are deduplicated, so a passage that occurs in a billion documents is indexed once.
3. The distinct segments of each anchor are extracted from the texts and searched in a Burrows-Wheeler
   index (:mod:`kithgraph.llm.bwt`).
4. A skewed anchor with too much text for one index, such as at the ends of a very common passage, is
   split: its segments repeat these steps with less slack, which spreads the windows over more anchors.

All these tables grow with the corpus, so none is broadcast and the plan is the same at every size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.llm import bwt
from kithgraph.llm.anchors import split_anchored_runs
from kithgraph.llm.arrays import blocks, lengths_to_offsets
from kithgraph.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    discard,
    join_by_row_key,
    row_key,
    snapshot,
    text_bytes,
)
from kithgraph.plans.scratch import Snapshot
from kithgraph.plans.skew import get_shuffle_partitions

# Fifty words with their spaces are rarely shorter than this.
PASSAGE_BYTES = 256

BLOCK_BYTES = 4 << 20
WINDOWS_AT_ONCE = 1 << 16
INDEX_SYMBOLS = 1 << 16
SYMBOLS_PER_EXPANSION = 1 << 20
MAX_ANCHOR_SYMBOLS = 1 << 18

# A document chunk covers a number of ``windows`` from offset ``start``. ``lane`` is the window length,
# or 0 for all lengths. A segment's ``origin`` is the start of the chunk it was extracted from.
_CHUNK_COLUMNS = [*ROW_KEY, "lane", "start", "windows"]
_SEGMENT_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, lane int, start int, windows int, "
    "origin int, size int, anchor long, digest long, recurs boolean"
)

# A span covered by repeats of ``length`` bytes is also covered at every shorter length.
_SPAN_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, end int, length int"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def _slack(length: int, level: int) -> int:
    """Return the anchor slack for a split level.

    With zero slack, a segment is one window that shares its anchor only with its duplicates, so splitting terminates.
    """
    return min((length // 2, max(length // 28, 1), 1, 0)[level], length - 1)


def _batch_groups(
    groups: Iterable[list[tuple]], max_symbols: int
) -> Iterator[list[list[tuple]]]:
    """Batch consecutive groups up to ``max_symbols``, sizing each row by the bytes in its last field."""
    batch, batch_size = [], 0
    for group in groups:
        group_size = sum(len(row[-1]) + 1 for row in group)
        if batch and batch_size + group_size > max_symbols:
            yield batch
            batch, batch_size = [], 0
        batch.append(group)
        batch_size += group_size
    if batch:
        yield batch


def _build_segment_batch(
    subchunks: list[tuple], lane: int, lengths: Sequence[int], level: int
) -> pa.RecordBatch:
    """Build a batch of segments from subchunks of the form ``(*ROW_KEY, origin, start, windows, content)``."""
    *metadata, contents = zip(*subchunks)
    id_hash, text_hash, origin, start, windows = map(np.array, metadata)
    text = b"".join(contents)
    offsets = lengths_to_offsets(list(map(len, contents)))
    slack = _slack(min(lengths), level)
    runs = split_anchored_runs(text, offsets[:-1], windows, min(lengths), slack)
    subchunk_idx = np.searchsorted(offsets, runs.starts, side="right") - 1
    ends = np.minimum(
        runs.starts + runs.windows + (max(lengths) - 1), offsets[subchunk_idx + 1]
    )
    segment_contents = (
        text[begin:end] for begin, end in zip(runs.starts.tolist(), ends.tolist())
    )
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, segment_contents, runs.windows.tolist()),
        np.uint64,
    )
    columns = {
        "id_hash": id_hash[subchunk_idx],
        "text_hash": text_hash[subchunk_idx],
        "lane": np.full(len(subchunk_idx), lane, np.int32),
        "start": np.int32(runs.starts + (start - offsets[:-1])[subchunk_idx]),
        "windows": np.int32(runs.windows),
        "origin": np.int32(origin)[subchunk_idx],
        "size": np.int32(ends - runs.starts),
        "anchor": (runs.anchors if slack or not lane else digests).view(np.int64)
        + lane,
        "digest": digests.view(np.int64),
        "recurs": runs.recurs,
    }
    return pa.record_batch(columns)


def _compute_segments(
    chunks: DataFrame, lengths: Sequence[int], level: int
) -> DataFrame:
    """Compute each segment's position, anchor and digest, omitting its text."""
    batch_size = WINDOWS_AT_ONCE
    lengths_by_lane = (
        {length: [length] for length in lengths} if level else {0: lengths}
    )

    def split_chunks(
        rows: Iterable[tuple], lane_lengths: Sequence[int]
    ) -> Iterator[list[tuple]]:
        for *key, _, start, windows, content in rows:
            windows = min(windows, len(content) - min(lane_lengths) + 1)
            for offset in range(0, windows, batch_size):
                num_windows = min(batch_size, windows - offset)
                yield [
                    (
                        *key,
                        start,
                        start + offset,
                        num_windows,
                        content[offset : offset + num_windows + max(lane_lengths) - 1],
                    )
                ]

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, BLOCK_BYTES, "content"):
            rows = sorted(zip(*block.to_pydict().values()), key=itemgetter(2))
            segment_batches = [
                _build_segment_batch(
                    [subchunk for (subchunk,) in subchunk_batch],
                    lane,
                    lengths_by_lane[lane],
                    level,
                )
                for lane, lane_rows in groupby(rows, itemgetter(2))
                for subchunk_batch in _batch_groups(
                    split_chunks(lane_rows, lengths_by_lane[lane]), batch_size
                )
            ]
            if segment_batches:
                yield pa.concat_batches(segment_batches)

    return chunks.select(*_CHUNK_COLUMNS, "content").mapInArrow(
        segment_partition, _SEGMENT_SCHEMA
    )


def _drop_unique_anchors(segments: Snapshot) -> Snapshot:
    """Keep segments whose anchor occurs more than once. This prunes most of the corpus with a single count."""
    anchor_counts = segments.rows.groupBy("anchor").agg(
        F.sum(F.col("recurs").cast("int") + 1).alias("occurrences")
    )
    repeated_anchors = snapshot(anchor_counts.where("occurrences > 1").select("anchor"))
    candidates = snapshot(
        segments.rows.join(repeated_anchors.rows.hint("merge"), "anchor", "left_semi")
    )
    discard(segments, repeated_anchors)
    return candidates


def _with_segment_content(chunks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``content`` to candidate segments, joining each chunk's text once regardless of its segment count."""
    join_keys = [*ROW_KEY, "lane", "origin"]
    segments_by_chunk = candidates.groupBy(*join_keys).agg(
        F.collect_list(F.struct(*candidates.columns)).alias("segments")
    )
    joined = (
        chunks.withColumnRenamed("start", "origin")
        .join(segments_by_chunk.hint("merge"), join_keys)
        .dropDuplicates(join_keys)
    )

    def extract_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, BLOCK_BYTES // 4, "content"):
            texts, segment_lists = (
                block["content"].to_pylist(),
                block["segments"].combine_chunks(),
            )
            segments = pa.RecordBatch.from_struct_array(segment_lists.flatten())
            starts = segments["start"].to_numpy() - segments["origin"].to_numpy()
            row_indices, ends = (
                segment_lists.value_parent_indices().to_numpy(),
                starts + segments["size"].to_numpy(),
            )
            contents = [
                texts[i][start:end]
                for i, start, end in zip(
                    row_indices.tolist(), starts.tolist(), ends.tolist()
                )
            ]
            yield segments.append_column("content", pa.array(contents, pa.binary()))

    return joined.select("segments", "content").mapInArrow(
        extract_content, f"{candidates.schema.toDDL()}, content binary"
    )


def _indexed_spans(segments: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Find the spans of repeated windows using BWT indexes that each hold all segments of a few anchors."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_numpy(False).tolist() for column in batch))
        )
        anchor_groups = (list(group) for _, group in groupby(rows, itemgetter(0)))
        indexes = (
            [row for group in groups for row in group]
            for groups in _batch_groups(anchor_groups, INDEX_SYMBOLS)
        )
        for index_batch in _batch_groups(indexes, SYMBOLS_PER_EXPANSION):
            _, *metadata, contents = zip(
                *(row for index in index_batch for row in index)
            )
            id_hash, text_hash, lane, start, windows = map(np.array, metadata)
            offsets = lengths_to_offsets([len(content) + 1 for content in contents])
            windows_by_length = {
                length: windows * np.isin(lane, (0, length)) for length in lengths
            }
            repeat_masks = bwt.find_repeated_windows(
                [[row[-1] for row in index] for index in index_batch], windows_by_length
            )
            for length, is_repeated in repeat_masks.items():
                run_starts, run_ends = (
                    np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
                )
                segment_idx = np.searchsorted(offsets, run_starts, side="right") - 1
                shift = start[segment_idx] - offsets[segment_idx]
                spans = np.int32(
                    [
                        run_starts + shift,
                        run_ends - 1 + length + shift,
                        np.full(len(run_starts), length),
                    ]
                )
                yield pa.record_batch(
                    [id_hash[segment_idx], text_hash[segment_idx], *spans],
                    [*ROW_KEY, "start", "end", "length"],
                )

    projected = segments.select("anchor", *_CHUNK_COLUMNS, "content")
    partitioned = projected.repartition(
        get_shuffle_partitions(segments.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    return partitioned.mapInArrow(search_partition, _SPAN_SCHEMA)


def _merge_spans_per_document(
    spans: DataFrame, lengths: Mapping[str, int]
) -> DataFrame:
    """Return ``ROW_KEY`` and a sorted array of spans per length, merging adjacent and overlapping spans."""
    preceding_rows = (
        Window.partitionBy(*ROW_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_max_cols, span_aggs = {}, []
    for name, length in lengths.items():
        end, prev_max_end = F.when(F.col("length") >= length, F.col("end")), F.col(
            f"reach_{length}"
        )
        running_max_cols[f"reach_{length}"] = F.max(end).over(preceding_rows)
        is_new_span = end.isNotNull() & (
            F.col("start") > F.coalesce(prev_max_end, F.lit(-1))
        )
        starts, ends = (
            F.sort_array(F.collect_list(F.when(is_new_span, boundary)))
            for boundary in (F.col("start"), prev_max_end)
        )
        zipped = F.slice(
            F.arrays_zip(starts, F.array_append(ends, F.max(end))), 1, F.size(starts)
        )
        span_aggs.append(zipped.cast(_SPANS_TYPE).alias(name))
    return spans.withColumns(running_max_cols).groupBy(*ROW_KEY).agg(*span_aggs)


def _find_spans(documents: DataFrame, named_lengths: Mapping[str, int]) -> Snapshot:
    lengths = sorted(set(named_lengths.values()))
    spans = None
    temp_snapshots = []
    texts = documents.select(*row_key(), text_bytes().alias("content"))
    chunks = texts.withColumns(
        {"lane": F.lit(0), "start": F.lit(0), "windows": F.length("content")}
    )
    for level in count():
        segments = snapshot(_compute_segments(chunks, lengths, level))
        segments = segments if level else _drop_unique_anchors(segments)
        representative = F.min(
            F.struct(*_CHUNK_COLUMNS, "origin", "size", "recurs")
        ).alias("example")
        grouped = segments.rows.groupBy("anchor", "digest").agg(
            F.count("*").alias("copies"), representative
        )
        distinct_segments = snapshot(
            grouped.select("anchor", "digest", "copies", "example.*")
        )
        anchor_flags = distinct_segments.rows.groupBy("anchor").agg(
            F.expr("min(copies) = 1 AND (count(*) > 1 OR any(recurs)) AS undecided"),
            (F.sum(F.col("size") + 1) > MAX_ANCHOR_SYMBOLS).alias("oversized"),
        )
        unresolved_anchors = snapshot(anchor_flags.where("undecided").drop("undecided"))
        candidates = distinct_segments.rows.join(
            unresolved_anchors.rows.hint("merge"), "anchor"
        ).drop("digest", "copies", "recurs")
        contents = snapshot(
            _with_segment_content(chunks, candidates), any_oversized=F.max("oversized")
        )
        temp_snapshots += [segments, distinct_segments, unresolved_anchors, contents]

        duplicate_segments = segments.rows.join(
            distinct_segments.rows.where("copies > 1").hint("merge"),
            ["anchor", "digest"],
            "left_semi",
        )
        level_spans = _indexed_spans(contents.rows.where("NOT oversized"), lengths)
        level_spans = level_spans.union(
            duplicate_segments.selectExpr(*ROW_KEY, "start", "start + size", "size")
        )
        spans = spans.union(level_spans) if level else level_spans
        if not contents.metrics["any_oversized"]:
            break
        chunks = contents.rows.where("oversized").select(*_CHUNK_COLUMNS, "content")
        chunks = (
            chunks if level else chunks.withColumn("lane", F.explode(F.lit(lengths)))
        )
    merged = snapshot(_merge_spans_per_document(spans, named_lengths))
    discard(*temp_snapshots)
    return merged


def mark_repeats_by_length(
    documents: DataFrame, lengths: Mapping[str, int]
) -> DataFrame:
    """Like :func:`mark_repeats`, but search several lengths at once, adding a spans column per key of ``lengths``."""
    if not lengths or min(lengths.values()) < 1:
        raise ValueError("There must be a length, and all must be positive.")
    marked = join_by_row_key(
        documents, _find_spans(documents, lengths).rows, list(lengths)
    )
    return marked.withColumns(
        {name: F.coalesce(name, F.array().cast(_SPANS_TYPE)) for name in lengths}
    )


def mark_repeats(documents: DataFrame, min_length: int = 400) -> DataFrame:
    """Add a ``spans`` column with the maximal byte ranges covered by repeated substrings.

    A substring of ``min_length`` UTF-8 bytes is repeated if it also occurs at another position, in the
    same document or another. Overlaps count, and every occurrence is marked. Each span has the offsets
    ``start`` (inclusive) and ``end`` (exclusive).

    Null and short texts have no spans, and long texts are searched in full. Each row is a separate document
    regardless of id, so duplicate rows count as repeats of each other. Empty input gives empty output.
    An existing ``spans`` column is overwritten and all others are preserved.
    """
    return mark_repeats_by_length(documents, {"spans": min_length})


def count_covered_bytes(spans: str = "spans") -> Column:
    """Count the bytes covered by the given spans column."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + (span["end"] - span["start"]),
    )


def _slices_outside_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    return [text[begin:stop] for begin, stop in zip([0, *ends], [*starts, len(text)])]


def bytes_outside_spans(spans: str = "spans") -> Column:
    """Return the bytes of ``text`` outside the spans. Span boundaries may split a multi-byte character."""

    @F.pandas_udf("binary")
    def remove_spans(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series(
            [b"".join(_slices_outside_spans(*row)) for row in zip(texts, starts, ends)],
            dtype=object,
        )

    return remove_spans(text_bytes(), f"{spans}.start", f"{spans}.end")


def text_outside_spans(spans: str = "spans") -> Column:
    """Return the characters of ``text`` that lie entirely outside the spans. Null text stays null."""

    @F.pandas_udf("string")
    def remove_spans(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        slices_per_row = (
            _slices_outside_spans(*row) for row in zip(texts, starts, ends)
        )
        return pd.Series(
            [
                "".join(part.decode(errors="ignore") for part in slices)
                for slices in slices_per_row
            ],
            dtype=object,
        )

    return F.when(
        F.col("text").isNotNull(),
        remove_spans(text_bytes(), f"{spans}.start", f"{spans}.end"),
    )


def remove_repeats(documents: DataFrame, min_length: int = 400) -> DataFrame:
    """Remove the spans found by :func:`mark_repeats` from each text, preserving the input columns.

    Partially covered characters are also removed. Fully covered documents are dropped;
    null and empty texts are left unchanged.
    """
    marked = mark_repeats(
        documents.select("doc_id", "text", F.struct("*").alias("document")), min_length
    )
    first_span = F.get("spans", 0)
    is_fully_covered = (first_span["end"] - first_span["start"]).eqNullSafe(
        F.octet_length(text_bytes())
    )
    return (
        marked.where(~is_fully_covered)
        .select(F.col("document").withField("text", text_outside_spans()).alias("row"))
        .select("row.*")
    )
