"""A Bradley-Terry quality classifier trained on pairwise preferences between documents.

A document's strength is a weighted sum of features of its full text. One document is preferred to
another with probability ``sigmoid(difference of strengths)``, so the weights minimise the logistic
loss on feature differences. Strengths only define a ranking; the threshold is a quantile over the corpus.

The features describe the text's shape and the rarity of its hashed words and trigrams among winners
and losers. The given pairs are augmented with synthetic negatives: each winner is preferred to an
enciphered copy of another. This penalises well-formed gibberish even if the labels contain none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.arrays import blocks, lengths_to_offsets
from kithgraph.llm.frames import discard, snapshot, text_bytes
from kithgraph.llm.supervision import clean_labels, sample_by_hash, fit_logistic
from kithgraph.llm.text_features import (
    NUM_BUCKETS,
    apply_substitution_cipher,
    hash_ngrams,
    extract_shape_features,
    smoothed_mean,
)

PASS_SCORE = 0.7
BINS_PER_UNIT = 64
BLOCK_BYTES = 4 << 20

_ROLES = ("wins", "loses")
_NUM_SHAPE_FEATURES = len(extract_shape_features(b""))
_NUM_RARITY_FEATURES = 3


@dataclass(frozen=True)
class QualityModel:
    """Weights for shape features and n-gram buckets, and the minimum passing strength (``cut``)."""

    shape_weights: np.ndarray
    gram_weights: np.ndarray
    cut: float = 0.0

    def strength_of(self, text: bytes) -> float:
        """Return the Bradley-Terry strength of a single text."""
        ngram_scores = (
            smoothed_mean(self.gram_weights[buckets]) for buckets in hash_ngrams(text)
        )
        return extract_shape_features(text) @ self.shape_weights + sum(ngram_scores)

    def strength(self) -> Column:
        """Return the strength of the ``text`` column, evaluated once per row even when used in a filter."""
        strength_udf = F.pandas_udf(lambda texts: texts.map(self.strength_of), "double")
        return strength_udf.asNondeterministic()(text_bytes())

    def score(self, strength: Column) -> Column:
        """Map a strength to a logistic score from 0 to 1, where the threshold maps to ``PASS_SCORE``."""
        return 1 / (1 + F.exp(self.cut - strength) * ((1 - PASS_SCORE) / PASS_SCORE))


def preferences_from_labels(
    labels: DataFrame, max_per_class: int = 5_000, pairs_per_doc: int = 4
) -> DataFrame:
    """Build ``(winner_id, loser_id)`` pairs from ``(doc_id, quality)`` labels, preferring 1 to 0.

    At most ``max_per_class`` ids per label are sampled by hash, and each is paired with ``pairs_per_doc`` others.
    """
    valid_labels = clean_labels(labels, "quality")
    positive_ids, negative_ids = (
        [
            row[0]
            for row in sample_by_hash(
                valid_labels.where(F.col("label") == label).select("doc_id"),
                max_per_class,
            ).collect()
        ]
        for label in (1, 0)
    )
    indices = range(
        max(len(positive_ids), len(negative_ids))
        if positive_ids and negative_ids
        else 0
    )
    pairs = [
        (
            positive_ids[(i + shift) % len(positive_ids)],
            negative_ids[(i + shift * shift * 7) % len(negative_ids)],
        )
        for i in indices
        for shift in range(pairs_per_doc)
    ]
    id_type = labels.schema["doc_id"].dataType.simpleString()
    return labels.sparkSession.createDataFrame(
        pd.DataFrame(pairs, columns=["winner_id", "loser_id"]),
        f"winner_id {id_type}, loser_id {id_type}",
    )


def _bucket_counts(sample: DataFrame) -> np.ndarray:
    """Count the winners and losers that have an n-gram in each hash bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(_ROLES), NUM_BUCKETS), np.int64)
        for block in blocks(batches, BLOCK_BYTES):
            for text, *roles in zip(*block.to_pydict().values()):
                counts[np.ix_(roles, np.concatenate(hash_ngrams(text)))] += 1
        used_buckets = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [used_buckets, *counts[:, used_buckets]], ["bucket", *_ROLES]
        )

    partial_counts = sample.select("text", *_ROLES).mapInArrow(
        count_partition, "bucket long, wins long, loses long"
    )
    used_buckets, *totals = (
        column.to_numpy()
        for column in partial_counts.groupBy("bucket").sum(*_ROLES).toArrow()
    )
    counts = np.zeros((NUM_BUCKETS, len(_ROLES)), np.int32)
    counts[used_buckets] = np.column_stack(totals)
    return counts


def _rarity_features(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return, per row of counts, the scaled IDF among winners and losers and a flag for a zero winner count."""
    return np.column_stack(
        (np.log((totals + 1) / (counts + 0.5)) / 4, counts[:, 0] == 0)
    )


def _training_features(
    text: bytes, roles: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Compute features from leave-one-out n-gram counts, so a training text is treated like an unseen one."""
    ngram_features = (
        smoothed_mean(_rarity_features(counts[buckets] - roles, totals - roles))
        for buckets in hash_ngrams(text)
    )
    return np.concatenate((extract_shape_features(text), *ngram_features))


def fit_ranking(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    l2_penalty: float = 1e-5,
) -> QualityModel:
    """Fit weights on at most ``max_pairs`` of the ``(winner_id, loser_id)`` pairs, sampled by hash.

    Pairs with an unknown or null id are ignored; if none remain, all weights are 0. Documents are
    deduplicated by id. Only the features of the sampled documents are collected to the driver.
    """
    pairs = snapshot(
        sample_by_hash(preferences.select("winner_id", "loser_id").dropna(), max_pairs)
    )
    exploded_pairs = pairs.rows.select(
        F.posexplode(F.array("winner_id", "loser_id")).alias("side", "doc_id")
    )
    roles = exploded_pairs.groupBy("doc_id").agg(
        *(F.bool_or(F.col("side") == i).alias(name) for i, name in enumerate(_ROLES))
    )
    grouped_docs = (
        documents.select("doc_id", text_bytes())
        .join(F.broadcast(roles), "doc_id")
        .groupBy("doc_id", *_ROLES)
    )
    sample = snapshot(
        grouped_docs.agg(F.max("text").alias("text")),
        **{name: F.count_if(name) for name in _ROLES},
    )
    counts = _bucket_counts(sample.rows)
    totals = np.array([sample.metrics[name] for name in _ROLES])
    extract_features = partial(_training_features, counts=counts, totals=totals)

    @F.pandas_udf("own array<double>, decoy array<double>")
    def features_udf(
        texts: pd.Series, wins: pd.Series, loses: pd.Series
    ) -> pd.DataFrame:
        cipher_features = (
            (
                extract_features(apply_substitution_cipher(text), np.zeros(2))
                if is_winner
                else None
            )
            for text, is_winner in zip(texts, wins)
        )
        return pd.DataFrame(
            zip(
                map(extract_features, texts, np.column_stack((wins, loses))),
                cipher_features,
            )
        )

    feature_table = (
        sample.rows.select("doc_id", features_udf("text", *_ROLES).alias("both"))
        .select("doc_id", "both.*")
        .toArrow()
    )
    doc_features, synthetic_features = (
        dict(zip(feature_table["doc_id"].to_pylist(), feature_table[name].to_numpy()))
        for name in ("own", "decoy")
    )
    valid_pairs = sorted(
        pair
        for pair in pairs.rows.collect()
        if pair.winner_id in doc_features and pair.loser_id in doc_features
    )
    discard(pairs, sample)
    winners = sorted({winner for winner, _ in valid_pairs})
    differences = [
        doc_features[winner] - doc_features[loser] for winner, loser in valid_pairs
    ]
    differences += [
        doc_features[winner] - synthetic_features[winners[i - 1]]
        for i, winner in enumerate(winners)
    ]
    weights = fit_logistic(
        np.reshape(differences, (-1, _NUM_SHAPE_FEATURES + 2 * _NUM_RARITY_FEATURES)),
        l2_penalty,
    )
    ngram_weights = _rarity_features(counts, totals).reshape(
        2, -1, _NUM_RARITY_FEATURES
    ) @ weights[_NUM_SHAPE_FEATURES:].reshape(2, -1, 1)
    return QualityModel(
        weights[:_NUM_SHAPE_FEATURES], ngram_weights.ravel().astype(np.float32)
    )


def _find_best_drop_fraction(
    bins: np.ndarray,
    counts: np.ndarray,
    positive_counts: np.ndarray,
    negative_counts: np.ndarray,
) -> float:
    """Return the drop fraction that misclassifies the fewest labelled documents, breaking ties by widest bin gap."""
    if not positive_counts.any() or not negative_counts.any():
        return 0.0
    errors = lengths_to_offsets(positive_counts - negative_counts)
    gaps = np.diff(bins, prepend=bins[0], append=bins[-1])
    return counts[: np.lexsort((-gaps, errors))[0]].sum() / counts.sum()


def _compute_threshold(
    scored: DataFrame, drop_share: float | None, labels: DataFrame | None
) -> float:
    """Compute the threshold for ``(doc_id, strength)`` rows, midway between the bins on either side of it."""
    if (drop_share is None) == (labels is None):
        raise ValueError("Give either drop_share or labels.")
    binned = scored.select(
        "doc_id", F.floor(F.col("strength") * BINS_PER_UNIT).alias("bin")
    )
    if labels is None:
        labelled = binned.withColumn("label", F.lit(None))
    else:
        labelled = binned.join(clean_labels(labels, "quality"), "doc_id", "left")
    histogram = labelled.groupBy("bin").agg(
        F.count("*"), *(F.count_if(F.col("label") == label) for label in (1, 0))
    )
    bins, *bin_counts = (
        column.to_numpy() for column in histogram.toArrow().sort_by("bin")
    )
    if not len(bins):
        return -np.inf
    drop_fraction = (
        _find_best_drop_fraction(bins, *bin_counts)
        if drop_share is None
        else drop_share
    )
    num_dropped_bins = np.searchsorted(
        np.cumsum(bin_counts[0]), drop_fraction * bin_counts[0].sum() + 1e-6
    )
    padded_bins = [bins[0] - 1, *bins, bins[-1] + 1]
    return float(
        padded_bins[num_dropped_bins] + 1 + padded_bins[num_dropped_bins + 1] - 1e-6
    ) / (2 * BINS_PER_UNIT)


def calibrate_threshold(
    model: QualityModel,
    documents: DataFrame,
    drop_share: float | None = None,
    labels: DataFrame | None = None,
) -> QualityModel:
    """Return the model with its threshold set to the strength quantile that drops ``drop_share`` of the documents.

    Alternatively, pass ``labels`` to use the drop fraction that agrees best with them.
    Strengths are counted, unclipped, in bins of width ``1 / BINS_PER_UNIT``; features are bounded, so the number
    of non-empty bins is too. Ties at the threshold all pass, so the drop fraction is never exceeded.
    """
    scored = documents.select("doc_id", model.strength().alias("strength"))
    return replace(model, cut=_compute_threshold(scored, drop_share, labels))


def _fit_and_score(
    documents: DataFrame,
    labels: DataFrame,
    max_per_class: int,
    *passthrough_cols: Column,
) -> tuple[QualityModel, DataFrame]:
    matched_labels = labels.select("doc_id", "quality").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    model = fit_ranking(
        documents,
        preferences_from_labels(snapshot(matched_labels).rows, max_per_class),
        4 * max_per_class,
    )
    scored = snapshot(
        documents.select(
            "doc_id", model.strength().alias("strength"), *passthrough_cols
        )
    ).rows
    return replace(model, cut=_compute_threshold(scored, None, labels)), scored


def fit_classifier(
    documents: DataFrame, labels: DataFrame, max_per_class: int = 5_000
) -> QualityModel:
    """Fit a ranking on preferences from ``(doc_id, quality)`` and choose the threshold that best fits the labels.

    The weights are fitted on at most ``max_per_class`` documents per label; the threshold uses all
    documents and labels. Null, conflicting and unmatched labels are ignored. If either class is missing,
    there is nothing to learn and every document passes with the same score.
    """
    return _fit_and_score(documents, labels, max_per_class)[0]


def _with_predictions(df: DataFrame, score: Column) -> DataFrame:
    return df.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= PASS_SCORE).cast("int")
    )


def classify(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` and ``predicted`` columns; ``predicted`` is 1 if ``score >= PASS_SCORE`` and 0 otherwise.

    Scores depend only on the full, untruncated text, with null treated as empty, so identical texts get the
    same score regardless of id. Empty input gives empty output. Existing ``score`` and ``predicted`` columns
    are overwritten and all others are preserved. No shuffle is required.
    """
    return _with_predictions(documents, model.score(model.strength()))


def filter_high_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return the documents that :func:`classify` predicts as 1, preserving the input schema."""
    return documents.where(model.score(model.strength()) >= PASS_SCORE)


def fit_and_classify(
    documents: DataFrame, labels: DataFrame, max_per_class: int = 5_000
) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` like :func:`fit_classifier` and :func:`classify`, scoring each text once."""
    model, scored = _fit_and_score(documents, labels, max_per_class)
    return _with_predictions(scored, model.score(F.col("strength"))).drop("strength")


def fit_and_filter_high_quality(
    documents: DataFrame, labels: DataFrame, max_per_class: int = 5_000
) -> DataFrame:
    """Combine :func:`fit_classifier` and :func:`filter_high_quality`, scoring each text once."""
    model, scored = _fit_and_score(
        documents, labels, max_per_class, F.struct("*").alias("document")
    )
    return scored.where(model.score(F.col("strength")) >= PASS_SCORE).select(
        "document.*"
    )
