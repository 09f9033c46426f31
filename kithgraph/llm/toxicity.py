"""Detect toxic passages in full texts with a model trained on document-level labels.

1. Each word and stem (a short prefix) is scored by its log-odds of occurring in toxic versus
   clean documents, under a Dirichlet prior that assumes no difference.
2. A scan over those scores finds every maximal-scoring passage (:mod:`kithgraph.llm.segments`), so an
   insult gets the same score in a long text as in a short one.
3. Passage scores are tested against the extreme-value distribution for clean texts of the same length,
   and their joint evidence is calibrated to a probability.

The last step is fitted on out-of-fold scores.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.numbers import sum_or_zero, total
from kithgraph.llm.arrays import blocks
from kithgraph.llm.frames import discard, snapshot, text_bytes
from kithgraph.llm.segments import BackgroundModel, Segment, find_maximal_segments
from kithgraph.llm.supervision import clean_labels, sample_by_hash, fit_logistic

TOXICITY_THRESHOLD = 0.3
STEM_LENGTHS = (4, 5, 6, 7)
NUM_FOLDS = 5

# A stem is counted once per distinct word that has it, up to this cap per document. The prior adds one pseudocount.
MAX_VOTES_PER_TERM = 8
PRIOR_VOTES = 1.0

# Language and topic alone can make a term BENIGN_RATIO times more likely in toxic documents. Against that baseline,
# a term with a log-likelihood ratio of SIGNIFICANCE_THRESHOLD has a 50% probability of being toxic.
BENIGN_RATIO = 3.0
SIGNIFICANCE_THRESHOLD = 6.0

# Log-odds of a neutral word, assuming about a fifth of the words in a toxic passage are not neutral.
GAP_SCORE = -0.25

BLOCK_BYTES = 4 << 20
SKETCH_SIZE = 8

# Kana and Chinese characters are written without spaces, so each character is treated as a word.
_WORD_PATTERN = re.compile(r"[^\W\u3040-\u9fff]+|[\u3040-\u9fff]")
_PASSAGES_SCHEMA = "array<struct<start: int, end: int, score: double, p_value: double>>"


def _lowercase_preserving_length(text: bytes) -> str:
    """Decode and lowercase text, replacing the dotted capital I, the only character that would change its length."""
    return text.decode(errors="replace").replace("İ", "I").lower()


def extract_terms(word: str) -> list[str]:
    """Return the word and its stems, with ``*`` appended to each stem."""
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)),
    ]


class Lexicon:
    """Positive log-odds for words and stems. A word's score is the maximum over its terms."""

    def __init__(self, log_odds: Mapping[str, float]):
        self.log_odds = dict(log_odds)
        self._openings = {term[: STEM_LENGTHS[0]] for term in log_odds}

    def _hits(self, words: Sequence[str]) -> Iterator[tuple[int, float]]:
        prefix_length = STEM_LENGTHS[0]
        prefixes = self._openings
        for position in [
            position
            for position, word in enumerate(words)
            if word[:prefix_length] in prefixes
        ]:
            if score := max(
                self.log_odds.get(term, 0.0) for term in extract_terms(words[position])
            ):
                yield position, score

    def scan(self, lowercase_text: str) -> tuple[int, list[Segment]]:
        """Return the text's word count and maximal-scoring segments."""
        words = _WORD_PATTERN.findall(lowercase_text)
        return len(words), find_maximal_segments(self._hits(words), GAP_SCORE)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a background model of its scores on clean text, and a logistic calibration on log evidence."""

    lexicon: Lexicon
    background: BackgroundModel
    intercept: float
    slope: float

    def assess(self, text: bytes, significance: float) -> tuple[float, list[dict]]:
        """Return the probability that a text is toxic and its passages with a p-value of at most ``significance``."""
        lowercase_text = _lowercase_preserving_length(text)
        num_words, segments = self.lexicon.scan(lowercase_text)
        word_matches = _WORD_PATTERN.finditer(lowercase_text)
        num_consumed = 0
        passages = []
        for first, last, score in segments:
            if (p_value := self.background.p_value(score, num_words)) <= significance:
                segment_matches = list(
                    islice(word_matches, first - num_consumed, last + 1 - num_consumed)
                )
                num_consumed = last + 1
                passages.append(
                    dict(
                        start=segment_matches[0].start(),
                        end=segment_matches[-1].end(),
                        score=score,
                        p_value=p_value,
                    )
                )
        evidence = self.background.evidence(
            (segment.score for segment in segments), num_words
        )
        return (
            1 + math.tanh((self.intercept + self.slope * math.log1p(evidence)) / 2)
        ) / 2, passages


def _minhash_sketch(text: bytes) -> list[int]:
    """Return a bottom-k MinHash sketch of five-word shingles. Near-duplicates share most of these hashes."""
    words = text.split()
    shingles = (
        b" ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return heapq.nsmallest(SKETCH_SIZE, set(map(zlib.crc32, shingles)))


def _drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Keep one row per near-duplicate group and label, so repeated benign words are not learned as toxic."""
    sketch_udf = F.pandas_udf(lambda texts: texts.map(_minhash_sketch), "array<long>")
    seen_hashes, duplicate_keys = (set(), set()), []
    for key, label, hashes in sorted(
        sample_df.select("key", "label", sketch_udf("text")).collect()
    ):
        if 3 * len(seen_hashes[label].intersection(hashes)) > len(hashes):
            duplicate_keys.append(key)
        seen_hashes[label].update(hashes)
    duplicates_df = sample_df.sparkSession.createDataFrame(
        pa.table({"key": pa.array(duplicate_keys, pa.int64())})
    )
    return sample_df.join(F.broadcast(duplicates_df), "key", "left_anti")


def _extract_term_votes(text: bytes) -> list[str]:
    """Return the terms of a text's distinct words, with each term capped at ``MAX_VOTES_PER_TERM`` occurrences."""
    terms = sorted(
        term
        for word in set(_WORD_PATTERN.findall(_lowercase_preserving_length(text)))
        for term in extract_terms(word)
    )
    return terms[:MAX_VOTES_PER_TERM] + [
        term
        for lagged_term, term in zip(terms, terms[MAX_VOTES_PER_TERM:])
        if term != lagged_term
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial term counts for each cell, where a cell is a (fold, label) pair."""
    for block in blocks(batches, BLOCK_BYTES):
        counts_by_cell = [Counter() for _ in range(2 * NUM_FOLDS)]
        for cell, text in zip(block["cell"].to_pylist(), block["text"].to_pylist()):
            counts_by_cell[cell].update(_extract_term_votes(text))
        for cell, counts in enumerate(counts_by_cell):
            if counts:
                yield pa.record_batch(
                    {
                        "term": [*counts],
                        "cell": [cell] * len(counts),
                        "count": [*counts.values()],
                    }
                )


def _log_odds(
    toxic_count: Column, clean_count: Column, toxic_fraction: float
) -> Column:
    """Return a term's posterior log-odds ratio, weighted by the probability that the association is not benign."""
    expected_fraction = (
        BENIGN_RATIO
        * toxic_fraction
        / (BENIGN_RATIO * toxic_fraction + 1 - toxic_fraction)
    )
    log_likelihood_ratio = total(
        F.when(
            count > 0, count * F.log(count / (fraction * (toxic_count + clean_count)))
        ).otherwise(0)
        for count, fraction in (
            (toxic_count, expected_fraction),
            (clean_count, 1 - expected_fraction),
        )
    )
    log_odds_ratio = F.log(
        (toxic_count / toxic_fraction + PRIOR_VOTES)
        / (clean_count / (1 - toxic_fraction) + PRIOR_VOTES)
    )
    return F.when(
        toxic_count > expected_fraction * (toxic_count + clean_count),
        log_odds_ratio / (1 + F.exp(SIGNIFICANCE_THRESHOLD - log_likelihood_ratio)),
    ).otherwise(0)


def _learn_lexicons(train_df: DataFrame, max_terms: int) -> list[Lexicon]:
    """Train one lexicon per held-out fold, followed by one on all folds."""
    cell_texts_df = train_df.select(
        (2 * F.col("fold") + F.col("label")).alias("cell"), "text"
    )
    cell_exprs = {
        f"cell_{cell}": F.when(F.col("cell") == cell, F.col("count"))
        for cell in range(2 * NUM_FOLDS)
    }
    term_groups = cell_texts_df.mapInArrow(
        _count_terms, "term string, cell long, count long"
    ).groupBy("term")
    counts = snapshot(
        term_groups.agg(
            *(sum_or_zero(count).alias(name) for name, count in cell_exprs.items())
        ),
        **{name: sum_or_zero(name) for name in cell_exprs},
    )
    scores = []
    for held_out_fold in range(NUM_FOLDS + 1):
        clean_cols, toxic_cols = (
            [
                f"cell_{2 * fold + label}"
                for fold in range(NUM_FOLDS)
                if fold != held_out_fold
            ]
            for label in (0, 1)
        )
        clean_total, toxic_total = (
            1 + sum(counts.metrics[name] for name in names)
            for names in (clean_cols, toxic_cols)
        )
        scores.append(
            _log_odds(
                total(map(F.col, toxic_cols)),
                total(map(F.col, clean_cols)),
                toxic_total / (toxic_total + clean_total),
            )
        )
    scored_df = counts.rows.select(
        "term", F.array(*(score + GAP_SCORE for score in scores)).alias("scores")
    )
    top_terms_df = (
        scored_df.orderBy(F.array_max("scores").desc(), "term")
        .limit(max_terms)
        .where("array_max(scores) > 0")
    )
    rows = top_terms_df.collect()
    discard(counts)
    return [
        Lexicon(
            {
                term: term_scores[fold]
                for term, term_scores in rows
                if term_scores[fold] > 0
            }
        )
        for fold in range(NUM_FOLDS + 1)
    ]


def _fit_background(clean_scans_df: DataFrame) -> BackgroundModel:
    """Fit the background model on ``(length, scores)`` rows. Decimals keep the sum independent of task order."""
    row_total = F.aggregate("scores", F.lit(0.0), lambda acc, score: acc + score).cast(
        "decimal(28, 9)"
    )
    num_positions, num_segments, total_score = clean_scans_df.agg(
        *map(sum_or_zero, ("length", F.size("scores"), row_total))
    ).first()
    return BackgroundModel.fit(num_positions, num_segments, float(total_score))


def _calibrate(
    train_df: DataFrame, lexicons: list[Lexicon], prior_odds: float
) -> ToxicityModel:
    """Fit the background model and logistic calibration on out-of-fold scans.

    A long text can have any number of segments, so they stay on the executors and only aggregates are collected.
    """

    @F.pandas_udf("length long, scores array<double>")
    def scan_out_of_fold(folds: pd.Series, texts: pd.Series) -> pd.DataFrame:
        scans = (
            lexicons[fold].scan(_lowercase_preserving_length(text))
            for fold, text in zip(folds, texts)
        )
        return pd.DataFrame(
            [
                (length, [segment.score for segment in segments])
                for length, segments in scans
            ]
        )

    scans = snapshot(
        train_df.select("label", scan_out_of_fold("fold", "text").alias("scan")).select(
            "label", "scan.*"
        )
    )
    background = _fit_background(scans.rows.where("label = 0"))

    @F.pandas_udf("double")
    def compute_evidence(scores: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series(map(background.evidence, scores, lengths))

    rows = sorted(
        scans.rows.select(
            "label", compute_evidence("scores", "length").alias("evidence")
        ).collect()
    )
    discard(scans)
    features = np.array([(1, math.log1p(row.evidence)) for row in rows])
    signs = np.array([2 * row.label - 1 for row in rows])
    intercept, slope = fit_logistic(features * signs[:, None], 0.1 / len(rows))
    sampled_odds = np.sum(signs > 0) / np.sum(signs < 0)
    return ToxicityModel(
        lexicons[-1],
        background,
        float(intercept) + math.log(prior_odds / sampled_odds),
        float(slope),
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_per_class: int = 10_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Train on ``(doc_id, toxic)`` labels, using the full text of at most ``max_per_class`` documents per class.

    Documents are sampled by hash and near-duplicates are removed. The lexicon keeps the ``max_terms`` most
    toxic terms. Null, conflicting and unmatched labels are ignored, and documents are deduplicated
    by id. If either class is missing, the returned model scores every text as 0.
    """
    matched_labels = snapshot(
        clean_labels(labels, "toxic").join(
            documents.select("doc_id"), "doc_id", "left_semi"
        ),
        toxic=F.sum("label"),
    )
    num_toxic = matched_labels.metrics["toxic"] or 0
    num_labelled = matched_labels.metrics["count"]
    if num_toxic in (0, num_labelled):
        return ToxicityModel(Lexicon({}), BackgroundModel(1.0, 1.0), -math.inf, 0.0)
    clean_ids_df, toxic_ids_df = (
        sample_by_hash(
            matched_labels.rows.where(F.col("label") == label), max_per_class
        )
        for label in (0, 1)
    )
    sampled_df = documents.select("doc_id", text_bytes()).join(
        F.broadcast(clean_ids_df.union(toxic_ids_df)), "doc_id"
    )
    sample = snapshot(
        sampled_df.groupBy(F.xxhash64("doc_id").alias("key"), "label").agg(
            F.max("text").alias("text")
        )
    )
    train_df = _drop_near_duplicates(sample.rows).withColumn(
        "fold", F.pmod("key", F.lit(NUM_FOLDS))
    )
    model = _calibrate(
        train_df,
        _learn_lexicons(train_df, max_terms),
        num_toxic / (num_labelled - num_toxic),
    )
    discard(matched_labels, sample)
    return model


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if ``score >= TOXICITY_THRESHOLD``, else 0) and ``passages`` columns.

    Each passage has character offsets ``start`` and ``end`` (exclusive), a log-odds ``score``, and a ``p_value`` of
    at most ``significance``: the probability that a clean text of that length has a passage scoring at least as high.

    Scores depend only on the untruncated text, so ids may be null or duplicated and identical texts score the same.
    Null text is treated as empty and gets the zero-evidence score. Empty input yields empty output. Existing columns
    are preserved unless one of the three output columns overwrites them. No shuffle is required.
    """

    @F.pandas_udf(f"score double, passages {_PASSAGES_SCHEMA}")
    def assess_texts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.assess(text, significance) for text in texts])

    assessment = assess_texts(text_bytes())
    scored_df = documents.withColumns(
        {"score": assessment["score"], "passages": assessment["passages"]}
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )
