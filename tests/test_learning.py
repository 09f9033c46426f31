"""Learned models outperform their baselines on held-out data and are reproducible."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithgraph import Graph
from kithgraph.learning import anomalies
from kithgraph.sources.dataset import SCHEMAS
from tests.support import rows_of, get_dataset_dir


@pytest.fixture
def larger_dir():
    return get_dataset_dir("sf0.01")


def compute_auc(positives, negatives):
    score_diffs = np.subtract.outer(positives, negatives)
    return np.mean(score_diffs > 0) + np.mean(score_diffs == 0) / 2


def generate_planted_communities(rng):
    """Generate synthetic edges for 20 communities of 15 users, all of whom also follow user 0."""
    community_edges = {
        (user, user // 15 * 15 + rng.randrange(15))
        for user in range(300)
        for _ in range(6)
    }
    random_edges = {(user, rng.randrange(300)) for user in range(0, 300, 3)}
    return sorted(community_edges | random_edges | {(user, 0) for user in range(300)})


def test_link_farm_with_five_followees_per_bot_is_distinguished_from_casual_users(
    spark,
):
    farm = [(bot, user) for bot in range(1000, 1006) for user in range(7, 300, 60)]
    casual = [(user, 0) for user in range(2000, 2200)]
    edges = spark.createDataFrame(
        [*generate_planted_communities(random.Random(4)), *farm, *casual],
        SCHEMAS["follow_edges"],
    )
    events, profiles = (
        spark.createDataFrame([], SCHEMAS[name])
        for name in ("follow_events", "topic_profiles")
    )
    scored = (
        anomalies.score_account_anomalies(Graph(edges), events, profiles)
        .orderBy(F.desc("anomaly_score"))
        .collect()
    )
    flagged = {
        row.user_id
        for row in scored[:10]
        if (row.main_signal, row.farm_mates) == ("farm_mates", 5)
    }
    assert flagged == set(range(1000, 1006))
    assert {row.farm_mates >= 199 for row in scored if row.user_id >= 2000} == {True}
