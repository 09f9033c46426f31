"""Impute topic frequencies from a user's neighbours."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.numbers import sum_or_zero
from kithgraph.learning.linear import DIGITS, fit_linear
from kithgraph.operators.graph import Graph, to_bidirectional_links, undirected_pairs
from kithgraph.operators.interests import TOPICS, merge_finite_profiles
from kithgraph.plans.literals import explode_records
from kithgraph.plans.scratch import Snapshot, materialize

LINEAR_UNITS = 4


def _neighbour_weights() -> dict[str, Column]:
    """Return the neighbour weighting schemes. An edge to a high-degree account says little about either user."""
    return {
        "everyone": F.lit(1.0),
        "friends": F.col("mutual").cast("double"),
        "small_accounts": 3 / F.sqrt("degree"),
    }


def _smoothed_average(deviation: Column, weight: Column) -> Column:
    """Return a weighted average with one pseudo-observation at 0, shrinking estimates based on few neighbours."""
    return sum_or_zero(weight * deviation) / (
        sum_or_zero(F.when(deviation.isNotNull(), weight)) + 1
    )


def _compute_topic_scales(
    profiles: DataFrame, topics: Sequence[str]
) -> dict[str, float]:
    """Return an outlier-robust scale per topic: the power of two nearest to the geometric mean of its frequencies."""
    log_means = profiles.agg(*(F.avg(F.log2(F.abs(topic))) for topic in topics)).first()
    return {
        topic: 2.0 ** min(round(log_mean or 0.0), 1023)
        for topic, log_mean in zip(topics, log_means)
    }


def _to_log_scale(freq: Column, scale: float) -> Column:
    """Apply an asinh transform, which is nearly linear up to ``LINEAR_UNITS * scale`` and logarithmic beyond."""
    ratio = freq / LINEAR_UNITS / scale
    return F.signum(ratio) * F.asinh(
        F.least(F.abs(ratio), F.lit(sys.float_info.max / 2))
    )


def _from_log_scale(log_freq: Column, scale: float) -> Column:
    """Invert :func:`_to_log_scale`, to six digits relative to ``scale`` or the result, whichever is larger."""
    freq = F.sinh(F.round(log_freq, DIGITS)) * LINEAR_UNITS * scale
    return F.signum(freq) * F.least(F.abs(freq), F.lit(sys.float_info.max))


def predict_frequencies(
    graph: Graph, profiles: DataFrame, held_out: Column, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Return ``(user_id, topic, predicted_freq, actual_freq)`` for each missing or held-out frequency of a vertex.

    A user's deviation from the topic mean is regressed on weighted averages of the neighbours'
    deviations. Each topic has its own model and its own log-like scale, which dampens the effect of
    outliers. Frequencies of users who match ``held_out`` do not affect training or predictions.
    """
    merged = materialize(merge_finite_profiles(profiles, topics))
    scales = _compute_topic_scales(merged.filter(~held_out), topics)
    scaled = {topic: _to_log_scale(F.col(topic), scales[topic]) for topic in topics}
    training = Snapshot(
        merged.filter(~held_out).withColumns(scaled),
        **{topic: F.avg(topic) for topic in topics},
    )
    means = {topic: round(training.metrics[topic] or 0.0, DIGITS) for topic in topics}
    deviations = training.rows.join(graph.degrees, "user_id").select(
        "user_id",
        (F.col("followers") + F.col("followees")).alias("degree"),
        *((F.col(topic) - means[topic]).alias(f"{topic}_offset") for topic in topics),
    )

    weights = _neighbour_weights()
    averages = (
        _smoothed_average(F.col(f"{topic}_offset"), weight).alias(f"{topic}_{scheme}")
        for topic in topics
        for scheme, weight in weights.items()
    )
    links = to_bidirectional_links(undirected_pairs(graph.edges), "mutual")
    feature_df = (
        graph.attach(links, "target", deviations).groupBy("user_id").agg(*averages)
    )
    users = materialize(
        graph.vertices.join(feature_df, "user_id", "left")
        .fillna(0.0)
        .join(merged, "user_id", "left")
    )

    def predict_topic(topic: str) -> dict[str, Column]:
        features = {scheme: F.col(f"{topic}_{scheme}") for scheme in weights}
        model = fit_linear(
            users.filter(~held_out & F.col(topic).isNotNull()),
            features,
            scaled[topic] - means[topic],
        )
        predicted = _from_log_scale(
            means[topic] + model.margin(features), scales[topic]
        )
        return {
            "topic": F.lit(topic),
            "predicted_freq": predicted,
            "actual_freq": F.col(topic),
        }

    return users.select("user_id", explode_records(map(predict_topic, topics))).filter(
        held_out | F.col("actual_freq").isNull()
    )
