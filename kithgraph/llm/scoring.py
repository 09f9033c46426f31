"""Score documents with a pretrained byte-level PPM model and a word-frequency baseline.

Texts are normalized to lowercase words, each followed by a space, plus an end marker. The model is a single
table of n-gram and word counts that grows with the corpus and is never collected to one machine.
It is sharded by the last three bytes of the context, which all backoff contexts of a prediction share
except those of orders 0 to 2. Those orders are bounded in size by 256 ** 3 and are broadcast to every task.

Keys reach the shards in a two-stage shuffle. Each text block hash-partitions its distinct keys into ``FAN_OUT``
lanes as compressed arrays, so it emits a few bytes per distinct n-gram and a bounded number of rows at any corpus size.
A relay merges one lane from ``FAN_OUT`` blocks and deduplicates their keys, which mostly overlap.
Only the distinct keys are sent to the shards, as plain rows. The relay tracks each block's requested keys in a
bitmask and returns only the values to that block, in key order.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from kithgraph.llm import ppm
from kithgraph.llm.arrays import (
    END,
    blocks,
    lookup_sorted,
    run_starts,
    tokenize_stream,
    sum_by_key,
    to_word_stream,
)
from kithgraph.llm.frames import (
    apply_cogrouped,
    discard,
    explode_slices,
    broadcast_if_small,
    hash_slice,
    slice_count,
    snapshot,
    text_bytes,
)
from kithgraph.plans.ordering import running_agg_by_range
from kithgraph.plans.scratch import Snapshot

PART_BYTES = 1 << 20
PARTS_PER_BLOCK = 7
FAN_OUT = 128
KEYS_PER_SHARD = 50_000
ASKED_PER_TASK = 500_000
SHARED_ORDER = 2

# Words are keyed by a 63-bit hash and n-grams by their bytes; the sign bit distinguishes them.
_WORD_BIT = np.int64(-(1 << 63))


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 8-byte numbers, so their unused bytes take almost no space."""
    return zstandard.compress(
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=0))


def _unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed))


def _iter_stream_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield row blocks of about ``PARTS_PER_BLOCK`` chunks, each with its texts concatenated into one stream."""
    for block in blocks(batches, PART_BYTES * PARTS_PER_BLOCK):
        yield block, to_word_stream(block["text"].to_pylist())


def _unpack_bytes(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8)


def _iter_ngram_chunks(stream: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield a stream's n-grams in chunks, releasing unused Arrow hash table memory before each one."""
    for start in range(0, len(stream), PART_BYTES):
        pa.default_memory_pool().release_unused()
        yield ppm.extract_ngrams(stream, order, start, start + PART_BYTES)


def _count_keys(stream: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted token and n-gram keys of a stream, and their counts."""
    hashes, tokens, _ = tokenize_stream(stream)
    partial_counts = [(hashes.view(np.int64) | _WORD_BIT, np.bincount(tokens))]
    for ngrams in _iter_ngram_chunks(stream, order):
        ngrams.sort()
        starts = run_starts(ngrams)
        partial_counts.append((ngrams[starts], np.diff(starts, append=len(ngrams))))
    return sum_by_key(*map(np.concatenate, zip(*partial_counts)))


def _group_keys_by_lane(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition keys into ``(lane, indices)`` pairs, preserving input order within each lane."""
    lanes = (
        (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32) * FAN_OUT >> 32
    ).astype(np.uint16)
    sort_indices = np.argsort(lanes, kind="stable")
    starts = run_starts(lanes[sort_indices])
    return zip(lanes[sort_indices[starts]].tolist(), np.split(sort_indices, starts[1:]))


def _model_shard(shards: int) -> Column:
    """Return the shard id for ``key``, based on the word hash or the last bytes of the n-gram context."""
    context = F.shiftright("key", 8) % 256 ** (SHARED_ORDER + 1)
    return hash_slice(shards, F.when(F.col("key") < 0, F.col("key")).otherwise(context))


def _group_round_robin(
    df: DataFrame, group_col: str, num_partitions: int
) -> GroupedData:
    """Group by consecutive ids, partitioned round-robin. Hash partitioning would load the tasks unevenly."""
    return (
        df.withColumn(group_col, F.col(group_col).cast("int"))
        .repartitionById(max(num_partitions, 1), group_col)
        .groupBy(group_col)
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model's ``(key, count)`` table, which can be saved and then reloaded with :meth:`of`."""

    counts: DataFrame
    order: int
    keys: int
    tokens: int
    vocabulary: int

    @classmethod
    def of(cls, counts: DataFrame, order: int) -> LanguageModel:
        """Build a model from a count table trained at the given order."""
        is_word = F.col("key") < 0
        num_keys, num_tokens, vocab_size = counts.agg(
            F.count("*"), F.sum(F.when(is_word, F.col("count"))), F.count_if(is_word)
        ).first()
        return cls(counts, order, num_keys, num_tokens or 0, vocab_size)

    def shared_levels(self) -> dict[int, ppm.Level]:
        """Build the backoff levels up to ``SHARED_ORDER``, which have at most ``256 ** 3`` n-grams."""
        higher_order_df = (
            self.counts.filter("key >= 0")
            .select(F.col("key") % 256 ** (SHARED_ORDER + 2))
            .distinct()
            .toDF("key")
        )
        level = (
            higher_order_df.groupBy(
                (F.col("key") % 256 ** (SHARED_ORDER + 1)).alias("key")
            )
            .count()
            .toArrow()
            .sort_by("key")
        )
        return ppm.build_backoff_levels(
            (level["key"].to_numpy(), level["count"].to_numpy()), SHARED_ORDER, 0
        )


def train(documents: DataFrame, order: int = 5) -> LanguageModel:
    """Train a model by counting all n-grams and words, with a context length of 3 to 6 bytes.

    Null text is treated as empty and contributes one end marker; long texts are not truncated. Duplicate rows
    are all counted, empty input yields a model with no counts, and only the ``text`` column is read.
    """
    if not SHARED_ORDER < order <= 6:
        raise ValueError("The order must be from 3 to 6.")
    texts_df = documents.select(text_bytes())
    num_blocks = math.ceil(
        (texts_df.agg(F.sum(F.length("text"))).first()[0] or 1)
        / (PART_BYTES * PARTS_PER_BLOCK)
    )

    def count_partition_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, (_, stream) in enumerate(
            _iter_stream_blocks(batches), TaskContext.get().partitionId() << 32
        ):
            keys, counts = _count_keys(stream, order)
            rows = [
                (block_id, lane, _pack_keys(keys[indices]), _pack(counts[indices]))
                for lane, indices in _group_keys_by_lane(keys)
            ]
            yield pa.record_batch(list(zip(*rows)), ["block", "lane", "keys", "counts"])

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        keys = np.concatenate(
            [_unpack_keys(packed) for packed in partial_counts["keys"].to_pylist()]
        )
        counts = np.concatenate(
            [_unpack(packed) for packed in partial_counts["counts"].to_pylist()]
        )
        return pa.table(list(sum_by_key(keys, counts)), ["key", "count"])

    block_counts_df = texts_df.mapInArrow(
        count_partition_keys, "block long, lane long, keys binary, counts binary"
    )
    relay_id = hash_slice(math.ceil(num_blocks / FAN_OUT), "block") * FAN_OUT + F.col(
        "lane"
    )
    relay_groups = _group_round_robin(
        block_counts_df.withColumn("relay", relay_id), "relay", num_blocks
    )
    relay_counts_df = relay_groups.applyInArrow(merge_counts, "key long, count long")
    return LanguageModel.of(
        snapshot(
            relay_counts_df.groupBy("key").agg(F.sum("count").alias("count"))
        ).rows,
        order,
    )


def _materialize_blocks(documents: DataFrame) -> Snapshot:
    """Materialize compressed block streams as ``(task, block, content, doc_ids)``, numbered within each task."""

    def compress_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_idx, (block, stream) in enumerate(_iter_stream_blocks(batches)):
            doc_ids = pa.ListArray.from_arrays(
                [0, len(block)], block["doc_id"].combine_chunks()
            )
            row = [
                [TaskContext.get().partitionId()],
                [block_idx],
                [zstandard.compress(stream, 1)],
                doc_ids,
            ]
            yield pa.record_batch(row, ["task", "block", "content", "doc_ids"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"task long, block long, content binary, doc_ids array<{id_type}>"
    return snapshot(
        documents.select("doc_id", text_bytes()).mapInArrow(compress_blocks, schema)
    )


def _assign_block_ids(blocks_df: DataFrame) -> DataFrame:
    """Assign consecutive block ids from 0, so relays are balanced and each block can have its own task."""
    task_counts = snapshot(
        running_agg_by_range(
            blocks_df.groupBy("task").count(),
            [],
            ["task"],
            "so_far",
            F.sum,
            F.col("count"),
        )
    )
    joined_df = blocks_df.join(broadcast_if_small(task_counts), "task")
    return joined_df.selectExpr("so_far - count + block AS block", "content", "doc_ids")


def _questions(numbered: DataFrame, order: int) -> DataFrame:
    """Build ``(relay, block, keys)`` lookup requests, with at most ``FAN_OUT`` rows per block."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, content in (
            row
            for batch in batches
            for row in zip(batch["block"].to_pylist(), batch["content"])
        ):
            keys, _ = _count_keys(_unpack_bytes(content), order)
            rows = [
                (
                    block_id - block_id % FAN_OUT + lane,
                    block_id,
                    _pack_keys(keys[indices]),
                )
                for lane, indices in _group_keys_by_lane(keys)
            ]
            yield pa.record_batch(list(zip(*rows)), ["relay", "block", "keys"])

    return numbered.select("block", "content").mapInArrow(
        build_requests, "relay long, block long, keys binary"
    )


def _combine_lookup_requests(questions: pa.Table) -> pa.Table:
    """Deduplicate a relay's requests into one row per ``key``, plus one per ``block`` with a ``mask`` of its keys."""
    keys_per_block = [_unpack_keys(packed) for packed in questions["keys"].to_pylist()]
    keys = np.sort(np.concatenate(keys_per_block))
    keys, masks = keys[run_starts(keys)], []
    for block_keys in keys_per_block:
        mask = np.zeros(len(keys), dtype=bool)
        mask[np.searchsorted(keys, block_keys)] = True
        masks.append(zstandard.compress(np.packbits(mask), 1))
    distinct_keys = pa.table(
        {"relay": pa.repeat(questions["relay"][0], len(keys)), "key": keys}
    )
    block_masks = questions.select(["relay", "block"]).append_column("mask", [masks])
    return pa.concat_tables([distinct_keys, block_masks], promote_options="default")


def _lookup_model_values(requests_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(relay, key, value)`` with the count of each requested word or log10 probability of each n-gram.

    To handle skew, requests to a hot shard are salted and the shard is replicated across as many tasks as needed.
    """
    order = model.order
    broadcast_levels = requests_df.sparkSession.sparkContext.broadcast(
        model.shared_levels()
    )

    def lookup_in_shard(requests: pa.Table, shard_counts: pa.Table) -> pa.Table:
        keys, counts = sum_by_key(
            shard_counts["key"].to_numpy(), shard_counts["count"].to_numpy()
        )
        lookup_keys, inverse = np.unique(
            requests["key"].to_numpy(), return_inverse=True
        )
        levels = broadcast_levels.value | ppm.build_backoff_levels(
            (keys[keys >= 0], counts[keys >= 0]), order, SHARED_ORDER + 1
        )
        log_probs = ppm.log10_probabilities(
            levels, lookup_keys[lookup_keys >= 0]
        ).astype(np.float32)
        values = np.concatenate(
            (lookup_sorted(keys, counts, lookup_keys[lookup_keys < 0]), log_probs),
            dtype=float,
        )
        return requests.select(["relay", "key"]).append_column(
            "value", [values[inverse]]
        )

    shard_id = _model_shard(max(math.ceil(model.keys / KEYS_PER_SHARD), 1))
    requests_df = requests_df.withColumn("shard", shard_id)
    counts_df = model.counts.withColumn("shard", shard_id)
    replica_counts_df = broadcast_if_small(
        snapshot(
            requests_df.groupBy("shard").agg(
                slice_count(F.count("*"), ASKED_PER_TASK).alias("copies")
            )
        )
    )
    salted_df = (
        requests_df.join(replica_counts_df, "shard")
        .withColumn("copy", hash_slice(F.col("copies"), "relay"))
        .drop("copies")
    )
    replicated_df = (
        counts_df.join(replica_counts_df, "shard")
        .withColumn("copy", explode_slices(F.col("copies")))
        .drop("copies")
    )
    return apply_cogrouped(
        salted_df,
        replicated_df,
        ["shard", "copy"],
        lookup_in_shard,
        "relay int, key long, value double",
    )


def _build_block_responses(askers: pa.Table, answers: pa.Table) -> pa.Table:
    """Return ``(relay, block, content)`` with the values each block requested from a relay, in key order."""
    values = answers.sort_by("key")["value"].to_numpy()
    masks = (
        np.unpackbits(_unpack_bytes(mask), count=len(values)).view(bool)
        for mask in askers["mask"]
    )
    return askers.select(["relay", "block"]).append_column(
        "content", [[_pack(values[mask]) for mask in masks]]
    )


def _compute_text_totals(
    stream: np.ndarray, responses: dict[int, bytes], order: int, log_total: float
) -> list[np.ndarray]:
    """Return the token count, known token count, and word- and byte-level log10 probabilities of each text."""
    hashes, tokens, offsets = tokenize_stream(stream)
    chunks = [
        pa.array(ngrams).dictionary_encode()
        for ngrams in _iter_ngram_chunks(stream, order)
    ]
    key_arrays = [
        hashes.view(np.int64) | _WORD_BIT,
        *(chunk.dictionary.to_numpy() for chunk in chunks),
    ]
    keys, inverse = np.unique(np.concatenate(key_arrays), return_inverse=True)
    values = np.empty(len(keys))
    for lane, indices in _group_keys_by_lane(keys):
        values[indices] = _unpack(responses[lane], float)
    counts, *log_probs = np.split(
        values[inverse], np.cumsum([len(key_array) for key_array in key_arrays[:-1]])
    )

    text_starts = np.concatenate(([0], np.flatnonzero(stream == END)[:-1] + 1))
    byte_scores = np.zeros(len(text_starts))
    for start, chunk, chunk_log_probs in zip(
        range(0, len(stream), PART_BYTES), chunks, log_probs
    ):
        first, stop = np.searchsorted(
            text_starts, [start, start + len(chunk) - 1], side="right"
        ) - [1, 0]
        byte_scores[first:stop] += np.add.reduceat(
            chunk_log_probs[chunk.indices.to_numpy()],
            np.maximum(text_starts[first:stop] - start, 0),
        )
    num_known = np.add.reduceat((counts > 0)[tokens], offsets[:-1], dtype=np.int64)
    word_scores = np.add.reduceat(
        (np.log10(counts + 0.5) - log_total)[tokens], offsets[:-1]
    )
    return [np.diff(offsets), num_known, word_scores, byte_scores]


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every input row.

    ``score`` is the PPM model's log10 probability of the full text, including the end marker; its code
    length in bits is ``-score / log10(2)``. ``base_score`` is the log10 probability of the tokens under word counts c
    smoothed as ``(c + 0.5) / (N + 0.5 * (V + 1))``, and ``n_known`` counts the tokens with c > 0.

    Null text is treated as empty and has one token; long texts are not truncated. Scores depend only on the text,
    so null and duplicate ids are allowed and other columns are ignored. Empty input yields empty output. A model
    trained on an empty corpus assigns every byte a probability of 1/256.
    """
    order, train_tokens = model.order, model.tokens
    log_total = math.log10(model.tokens + 0.5 * (model.vocabulary + 1))

    def score_block(rows: pa.Table) -> pa.Table:
        block = rows.filter(rows["relay"].is_null())
        response_rows = rows.filter(rows["relay"].is_valid())
        responses = dict(
            zip(
                response_rows["relay"].to_numpy() % FAN_OUT,
                response_rows["content"].to_pylist(),
            )
        )
        num_tokens, num_known, base_scores, ppm_scores = _compute_text_totals(
            _unpack_bytes(block["content"][0]), responses, order, log_total
        )
        columns = [
            block["doc_ids"][0].values,
            num_tokens,
            num_known,
            np.full(len(base_scores), train_tokens),
            base_scores,
            ppm_scores,
        ]
        return pa.table(
            columns,
            ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    stored_blocks = _materialize_blocks(documents)
    blocks_df = _assign_block_ids(stored_blocks.rows)
    num_blocks = stored_blocks.metrics["count"]
    relay_groups = _group_round_robin(_questions(blocks_df, order), "relay", num_blocks)
    requests = snapshot(
        relay_groups.applyInArrow(
            _combine_lookup_requests, "relay int, key long, block long, mask binary"
        )
    )
    lookup_results = snapshot(
        _lookup_model_values(requests.rows.select("relay", "key").dropna(), model)
    )
    block_masks_df = requests.rows.select("relay", "block", "mask").dropna()
    responses_df = apply_cogrouped(
        block_masks_df,
        lookup_results.rows,
        ["relay"],
        _build_block_responses,
        "relay int, block long, content binary",
    )
    combined_df = blocks_df.unionByName(responses_df, allowMissingColumns=True)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scores = snapshot(
        _group_round_robin(combined_df, "block", num_blocks).applyInArrow(
            score_block, schema
        )
    )
    discard(stored_blocks, requests, lookup_results)
    return scores.rows
