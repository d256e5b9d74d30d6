"""Tests for score explanations, including those based on low-ranked similar movies."""

import math

import pytest

from starmill.operators import similar_movies
from starmill.operators.joins import look_up
from starmill.sources.tables import create_local_dataframe
from tests.support import RATINGS_SCHEMA, rows, table


def test_explanations_use_full_history_without_join_fan_out(spark, monkeypatch):
    likes = [(customer, movie, 5) for customer in range(5) for movie in range(200)]
    likes += [(10, movie, 5) for movie in range(150, 200)]
    scores = [(10, movie, 4.0) for movie in range(150)] + [(11, 0, 4.0)]
    join_input_counts = []

    def look_up_spy(facts, *args, **kwargs):
        if "because_movie_id" in facts.columns:
            join_input_counts.append(facts.count())
        return look_up(facts, *args, **kwargs)

    monkeypatch.setattr(similar_movies, "look_up", look_up_spy)
    explanations = similar_movies.explain_scores(
        create_local_dataframe(
            spark, scores, "customer_id bigint, movie_id bigint, prediction double"
        ),
        create_local_dataframe(spark, likes, RATINGS_SCHEMA),
        table(
            spark, "movies", [(movie, 2000, f"Part {movie}") for movie in range(200)]
        ),
    )
    explanation = 150, "Part 150", 5, pytest.approx(5 / math.sqrt(30))
    expected = [(10, movie, *explanation) for movie in range(150)] + [
        (11, 0, None, None, None, None)
    ]
    assert sorted(rows(explanations)) == expected
    assert max(join_input_counts) <= len(scores)
