"""Tests for batch job outputs, reruns and recovery from interruptions."""

import random
from collections import Counter
from datetime import date

import pytest

from starmill.jobs import end_to_end
from starmill.jobs.current_ratings import update_current_ratings
from starmill.jobs.evaluate import evaluate, build_evaluation_summary
from starmill.jobs.explore import to_long_format, explore
from starmill.jobs.ingest import ingest_delivery
from starmill.jobs.publishing import publish_recommendations, retrain_and_publish
from starmill.jobs.star_counts import update_rating_counts
from starmill.model.factors import AlsSettings, FactorModel
from starmill.plans.deliveries import CURRENT_RATINGS_SQL, MOVIE_STAR_COUNTS_SQL
from starmill.plans.exploration import EXPLORATION_FIGURES_SQL
from starmill.plans.inputs import read_split
from starmill.sources.tables import read_tables
from starmill.storage.published import PublishedFolder, PublishedTable
from tests import brute_force
from tests.support import (
    assert_same_table,
    collect_multiset,
    rows,
    run_duckdb,
    query_rows,
    read_usable_ratings,
)


def test_ingest_stores_or_quarantines_each_line_exactly_once(spark, tmp_path):
    # Synthetic input with deliberately malformed lines.
    (tmp_path / "blocks.txt").write_text(
        "1,1,2001-01-01\n7:\n2,5,2002-02-02\n2,5,2002-02-02\nguest,1,2001-01-01\n3,x,2001-01-01\n"
        "4,6,2001-01-01\n5,1,2001-02-30\n8:\n6,1,2001-01-01\n"
    )
    (tmp_path / "titles.csv").write_text("7,1999,Salt, Sand\n7,2000,Again\n")
    for _ in range(2):
        delivery = ingest_delivery(
            spark, f"{tmp_path}/blocks.txt", f"{tmp_path}/titles.csv", f"{tmp_path}/out"
        )
        assert (
            rows(delivery.ratings)
            == [(7, 2, 5, date(2002, 2, 2), 1999, "Salt, Sand")] * 2
        )
        assert sorted(rows(delivery.quarantine)) == [
            ("blocks.txt", "1,1,2001-01-01", "no_movie"),
            ("blocks.txt", "3,x,2001-01-01", "no_rating"),
            ("blocks.txt", "4,6,2001-01-01", "rating_out_of_range"),
            ("blocks.txt", "5,1,2001-02-30", "no_date"),
            ("blocks.txt", "6,1,2001-01-01", "unlisted_movie"),
            ("blocks.txt", "guest,1,2001-01-01", "no_customer"),
        ]


def test_explore_overwrites_reports_on_rerun(spark, tiny_dir, awkward_dir, tmp_path):
    report_names = explore(spark, tiny_dir, str(tmp_path))
    explore(spark, awkward_dir, str(tmp_path))
    reports = {
        name: PublishedTable(spark, f"{tmp_path}/{name}").read()
        for name in report_names
    }
    expected = run_duckdb(awkward_dir, EXPLORATION_FIGURES_SQL)
    assert_same_table(to_long_format(reports).toArrow(), expected)


def test_feed_merge_handles_overlapping_and_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    ratings, feed = read_tables(spark, awkward_dir, "ratings", "rating_feed")
    for batch_filter in ("event_id >= 200", "event_id < 250", "event_id < 100"):
        merged_df = update_current_ratings(
            ratings, feed.filter(batch_filter), str(tmp_path)
        )
    assert_same_table(merged_df.toArrow(), run_duckdb(awkward_dir, CURRENT_RATINGS_SQL))


@pytest.mark.parametrize("day", ["2006-02-01", "2006-02-02", "2006-01-29"])
def test_rating_counts_resume_after_complete_or_partial_month(
    spark, awkward_dir, tmp_path, day
):
    ratings, feed = read_tables(spark, awkward_dir, "ratings", "rating_feed")
    partial_feed = feed.filter(f"received_at < DATE '{day}'")
    assert 0 < partial_feed.count() < feed.count()
    update_rating_counts(ratings, partial_feed, str(tmp_path))
    for _ in range(2):
        counts = update_rating_counts(ratings.limit(0), feed, str(tmp_path))
        assert_same_table(
            counts.toArrow(), run_duckdb(awkward_dir, MOVIE_STAR_COUNTS_SQL)
        )


def test_evaluation_summary_matches_published_scores(spark, fitted, tmp_path):
    _, test = read_split(spark, fitted.data_dir)
    tables = evaluate(fitted.model, test, str(tmp_path))
    scored = [
        row[2:] for row in rows(PublishedTable(spark, f"{tmp_path}/scored").read())
    ]
    confusion_matrix = Counter(
        (rating, int(min(5, max(1, prediction)))) for rating, prediction in scored
    )
    n_test = collect_multiset(test.select("rating"))
    n_scored = Counter(rating for rating, _ in scored)
    summary = rows(build_evaluation_summary(tables, test))
    assert sorted(row[0] for row in summary) == [1, 2, 3, 4, 5]
    for rating, *counts, rmse, accuracy in summary:
        assert counts[:2] == [n_test[(rating,)], n_scored[rating]]
        assert counts[2:] == [
            confusion_matrix[rating, predicted] for predicted in range(1, 6)
        ]
        assert rmse == pytest.approx(
            brute_force.root_mean_square(r - p for r, p in scored)
        )
        assert accuracy == pytest.approx(
            sum(confusion_matrix[r, r] for r in range(1, 6)) / len(scored)
        )
    assert dict(rows(tables["quartiles"].select("rating", "n"))) == n_scored


def test_published_recommendations_match_published_model(spark, fitted, tmp_path):
    ratings, movies = read_tables(spark, fitted.data_dir, "ratings", "movies")
    publish_recommendations(fitted.model, ratings, movies, str(tmp_path), n=3)
    recommendations = publish_recommendations(
        fitted.model, ratings, movies, str(tmp_path), n=2
    )
    factors = brute_force.vectors_of(FactorModel.load(spark, f"{tmp_path}/model"))
    rated_pairs = set(rows(ratings.select("customer_id", "movie_id")))
    titles = dict(rows(movies.select("movie_id", "movie_title")))
    assert collect_multiset(recommendations) == Counter(
        (c, rank, m, titles[m], score)
        for c, rank, m, score in brute_force.compute_top_n(*factors, rated_pairs, 2)
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
def test_retrain_publishes_model_with_lower_rmse(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    tables = read_tables(spark, data_dir, "ratings", "movies", "rating_feed")
    report = retrain_and_publish(*tables, date(2006, 3, 1), str(tmp_path)).collect()
    history = read_usable_ratings(data_dir)
    train_events, holdout_events = (
        query_rows(
            data_dir,
            f"""SELECT customer_id, movie_id, rating
            FROM (SELECT DISTINCT * FROM rating_feed) JOIN movies USING (movie_id)
            WHERE customer_id IS NOT NULL AND rating BETWEEN 1 AND 5
                AND received_at {comparison} '2006-03-01'""",
        )
        for comparison in ("<", ">=")
    )
    holdout_events = brute_force.scorable(history, holdout_events)
    assert [row[:3] for row in report] == [
        ("current", len(history), len(holdout_events)),
        ("retrained", len(history) + len(train_events), len(holdout_events)),
    ]
    (published_row,) = [row for row in report if row.published]
    assert published_row.rmse == min(row.rmse for row in report)
    for path in ("serving", f"candidates/{published_row.model}"):
        u, v = brute_force.vectors_of(FactorModel.load(spark, f"{tmp_path}/{path}"))
        rmse = brute_force.root_mean_square(
            u[c] @ v[m] - rating for c, m, rating in holdout_events
        )
        assert rmse == pytest.approx(published_row.rmse)


def test_end_to_end_job_resumes_and_recomputes_only_on_input_change(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    ratings = [
        (c, m, 1 + (c + m) % 5) for m in range(12) for c in rng.sample(range(30), 15)
    ]
    blocks = tmp_path / "blocks.txt"
    titles = tmp_path / "titles.csv"
    output = tmp_path / "out"
    blocks.write_text(
        "".join(f"{m}:\n{c},{rating},2005-01-01\n" for c, m, rating in ratings)
    )
    titles.write_text("".join(f"{movie},2000,Title {movie}\n" for movie in range(12)))

    def run_job(customer):
        settings = AlsSettings(rank=3, iterations=2)
        paths = map(str, (blocks, titles, output))
        return rows(end_to_end.run_end_to_end(spark, *paths, customer, 3, settings))

    def get_published_versions():
        outputs = ["delivery", "reports/month", "profiles", "model", "evaluation/error"]
        return {
            PublishedFolder(spark, f"{output}/{name}").current().number
            for name in outputs
        }

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "evaluate", interrupt)
        run_job(1)
    customer_factors, movie_factors = brute_force.vectors_of(
        FactorModel.load(spark, f"{output}/model")
    )
    train, test = brute_force.split(ratings)
    scored = brute_force.scorable(train, test)
    rmse = brute_force.root_mean_square(
        customer_factors[c] @ movie_factors[m] - r for c, m, r in scored
    )
    top_n = brute_force.compute_top_n(
        customer_factors, movie_factors, {row[:2] for row in ratings}, 3
    )
    for customer in (1, 2):
        assert run_job(customer) == [
            (rank, m, f"Title {m}", score, len(train), len(scored), pytest.approx(rmse))
            for c, rank, m, score in top_n
            if c == customer
        ]
        assert get_published_versions() == {1}
    blocks.write_text(blocks.read_text() + "99,5,2005-01-01\n")
    run_job(2)
    assert get_published_versions() == {2}
