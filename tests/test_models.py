"""Tests for trained models: holdout accuracy, data leakage and edge-case input."""

import random
import statistics
from collections import Counter

import numpy as np
import pytest

from mutuals.functions import score
from mutuals.learning.linear import LinearModel
from tests.support import brute_force


def examples(stored, held_out):
    labeled = {(*row[:3], row[4]) for row in stored("shown_pairs")}
    return sorted(
        row for row in labeled if None not in row and (row[1] % 5 == 0) == held_out
    )


def test_model_save_load_round_trip(spark, tmp_path):
    model = LinearModel({"intercept": -0.1, "x": 1 / 3})
    model.save(spark, str(tmp_path / "model"))
    assert LinearModel.load(spark, str(tmp_path / "model")) == model
    with pytest.raises(FileNotFoundError):
        LinearModel.load(spark, str(tmp_path / "nothing"))


def assert_full_lists_of_non_friends(rows, friends):
    all_users = set(friends).union(*friends.values())
    brute_force.assert_ranked(rows, 10)
    assert Counter(row[0] for row in rows) == +Counter(
        {
            user: min(10, len(all_users) - len(neighbors) - 1)
            for user, neighbors in friends.items()
        }
    )
    for user, candidate, affinity, *_ in rows:
        assert (
            candidate in all_users
            and candidate != user
            and candidate not in friends[user]
        )
        assert np.isfinite(affinity)
