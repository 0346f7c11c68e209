"""Test analytics jobs with no SQL equivalent against brute-force results, exact values or holdout accuracy."""

import math
import os
import random
from collections import Counter, defaultdict
from statistics import fmean, pvariance

import numpy as np
import pytest

from tests.by_hand.graphs import components, edit_distance, stationary_distribution
from tests.support import (
    assert_same_rows,
    read_table,
    collect_dicts,
    run_duckdb_query,
    collect_tuples,
    write_tables,
)
from vereda.analytics import jobs
from vereda.analytics.sql import CORRIDORS
from vereda.clean.sql import TYPED_STOCK
from vereda.extract import sql as extract_sql


@pytest.fixture
def large_sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_country_suggestions_match_brute_force(spark, data):
    countries = {
        row["country_id"]: row["name"].strip().lower()
        for row in read_table(data, "countries")
    }
    name_counts = Counter(
        (row[column] or "").strip().lower()
        for row in read_table(data, "migrant_stock")
        for column in ("origin", "destination")
    )
    expected = []
    for name in name_counts.keys() - {"", *countries.values()}:
        candidates = [
            (edit_distance(name, country_name), -country_id)
            for country_id, country_name in countries.items()
            if abs(len(country_name) - len(name)) <= 2
        ]
        distance, negated_id = min(candidates, default=(3, 0))
        suggestion = (
            {"country_id": -negated_id, "distance": distance}
            if distance <= 2
            else dict.fromkeys(["country_id", "distance"])
        )
        expected.append({"name": name, "mentions": name_counts[name], **suggestion})
    assert_same_rows(jobs.suggest_country_matches(spark, data), expected)


def test_alias_groups_match_connected_components(spark, data):
    alias_rows = run_duckdb_query(
        data,
        f"""SELECT request_key AS code, request_name AS name FROM api_responses
        UNION SELECT iso, name FROM ({extract_sql.EXTRACT_COUNTRIES})
        UNION SELECT iso, country FROM ({extract_sql.EXTRACT_NET_MIGRATION})
        UNION SELECT iso_origin, origin FROM ({extract_sql.EXTRACT_DEMOGRAPHICS})""",
    )
    pairs = [
        (row["code"].strip().upper(), (row["name"] or "").strip().lower())
        for row in alias_rows
    ]
    expected = [
        {
            "alias_kind": kind,
            "alias": alias,
            "group_code": min(group)[1],
            "group_size": len(group),
        }
        for group in components(
            (("code", code), ("name", name)) for code, name in pairs if code and name
        )
        for kind, alias in group
    ]
    assert_same_rows(jobs.place_alias_groups(spark, data), expected)


def test_centrality_approximates_stationary_distribution(spark, data):
    latest_corridors = run_duckdb_query(
        data, f"SELECT * FROM ({CORRIDORS}) QUALIFY year = max(year) OVER ()"
    )
    edges = [
        (row["origin"], row["destination"], row["stock"])
        for row in latest_corridors
        if row["stock"] and row["origin"] != row["destination"]
    ]
    scores = jobs.corridor_centrality(spark, data).collect()
    assert {row.place: row.score for row in scores} == pytest.approx(
        stationary_distribution(edges), rel=1e-3
    )
    assert all(
        row.inbound
        == sum(stock for _, destination, stock in edges if destination == row.place)
        for row in scores
    )


def test_approx_distinct_migrants_are_within_tolerance(spark, large_sample, awkward):
    for folder in (large_sample, awkward):
        exact_counts = run_duckdb_query(
            folder,
            """SELECT c.name, p.year, count(*) AS moves, count(DISTINCT migrant_id) AS people FROM migrations
            JOIN countries c ON country_id = destination_country_id
            JOIN catalog_entries p ON kind = 'period' AND entry_id = period_id AND p.year IS NOT NULL
            GROUP BY GROUPING SETS ((c.name, p.year), (c.name))""",
        )
        estimates = {
            row[:2]: row[2:]
            for row in jobs.approx_distinct_migrants(spark, folder).collect()
        }
        assert estimates == {
            (row["name"], row["year"]): (
                row["moves"],
                pytest.approx(row["people"], rel=0.05, abs=2),
            )
            for row in exact_counts
        }


def test_approx_quantiles_are_within_rank_error_bound(spark, large_sample, awkward):
    for folder in (large_sample, awkward):
        query = f"""SELECT year, list(trunc(abs(total))) AS sizes FROM ({TYPED_STOCK})
            WHERE year + total IS NOT NULL GROUP BY 1"""
        sizes_by_year = {
            row["year"]: np.sort(row["sizes"])
            for row in run_duckdb_query(folder, query)
        }
        estimates = jobs.approx_stock_quantiles(spark, folder).collect()
        assert sorted(row.year for row in estimates) == sorted(sizes_by_year)
        for row in estimates:
            sizes = sizes_by_year[row.year]
            assert (row.lines, row.smallest, row.largest) == (
                len(sizes),
                sizes[0],
                sizes[-1],
            )
            for value, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
                ranks = np.flatnonzero(sizes == value) + 1
                assert (
                    np.abs(ranks - quantile * len(sizes)).min()
                    <= 0.001 * len(sizes) + 1
                )


def test_return_model_outperforms_base_rate(spark, sample):
    answers = read_table(sample, "survey_answers")
    base_rate = fmean(
        row["cond_resid"] == 2
        for row in answers
        if row["p4_8"] in range(15, 23) and row["cond_resid"] in (1, 2)
    )
    predictions = jobs.predict_return(spark, sample).collect()
    assert sorted(row.answer_id for row in predictions) == sorted(
        row["answer_id"] for row in answers if row["p4_8"] in (23, 24)
    )
    labeled_rows = [row for row in predictions if row.returned is not None]
    assert fmean(
        (row.probability - row.returned) ** 2 for row in labeled_rows
    ) < 0.9 * fmean((base_rate - row.returned) ** 2 for row in labeled_rows)


def test_return_model_has_no_target_leakage(spark, awkward, tmp_path):
    answers = read_table(awkward, "survey_answers")
    altered_answers = [
        row | {"p4_10_2": 5} | ({"cond_resid": 2} if row["p4_8"] in (23, 24) else {})
        for row in answers[::-1]
    ]
    scores = [
        dict(
            collect_tuples(
                jobs.predict_return(spark, folder), "answer_id", "probability"
            )
        )
        for folder in (awkward, write_tables(tmp_path, survey_answers=altered_answers))
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-3)
    assert all(0 <= probability <= 1 for probability in scores[0].values())


@pytest.mark.parametrize(
    ("outcomes", "probability"),
    [([], 0.5), ([1, 1], 0.0), ([2], 1.0), ([1, 1, 1, 2], 0.25)],
)
def test_return_model_falls_back_to_base_rate_without_training_signal(
    spark, tmp_path, outcomes, probability
):
    answers = [
        {"answer_id": answer_id, "p4_8": 20, "cond_resid": outcome}
        for answer_id, outcome in enumerate(outcomes)
    ]
    folder = write_tables(
        tmp_path, survey_answers=[*answers, {"answer_id": 99, "p4_8": 24, "p4_6": 1}]
    )
    assert collect_tuples(jobs.predict_return(spark, folder)) == [
        (99, None, probability)
    ]


def test_age_imputation_outperforms_mean_baseline(spark, sample, tmp_path):
    migrants = read_table(sample, "migrants")
    holdout_ages = {
        row["migrant_id"]: row["age"]
        for row in random.Random(0).sample(migrants, 2000)
        if row["age"] in range(121)
    }
    masked_migrants = [
        row | {"age": None} if row["migrant_id"] in holdout_ages else row
        for row in migrants
    ]
    rows = jobs.impute_migrant_age(
        spark, write_tables(tmp_path, migrants=masked_migrants)
    ).collect()
    squared_errors = [
        (row.predicted_age - holdout_ages[row.migrant_id]) ** 2
        for row in rows
        if row.migrant_id in holdout_ages
    ]
    assert fmean(squared_errors) < 0.9 * pvariance(holdout_ages.values())
    assert fmean(
        row.predicted_age - row.known_age for row in rows if not row.imputed
    ) == pytest.approx(0, abs=0.01)
    assert all(
        row.age
        == (math.floor(row.predicted_age + 0.5) if row.imputed else row.known_age)
        for row in rows
    )


def test_identical_features_yield_same_age_in_valid_range(spark, awkward):
    predicted_ages = dict(
        collect_tuples(
            jobs.impute_migrant_age(spark, awkward), "migrant_id", "predicted_age"
        )
    )
    ages_by_features = defaultdict(set)
    for row in read_table(awkward, "migrants"):
        ages_by_features[
            row["sex"], row["origin_country_id"], row["socioeconomic_level_id"]
        ].add(predicted_ages[row["migrant_id"]])
    assert all(
        len(ages) == 1 and 0 <= min(ages) <= 120 for ages in ages_by_features.values()
    )


def test_age_imputation_uses_default_when_no_ages_are_known(spark, tmp_path):
    folder = write_tables(tmp_path, migrants=[(1, 999, "Male"), (2, None, "Other")])
    assert collect_tuples(jobs.impute_migrant_age(spark, folder)) == [
        (1, None, True, 28.0, 28),
        (2, None, True, 28.0, 28),
    ]


def test_clustering_is_deterministic_and_assigns_nearest_centroid(spark, data):
    feature_cols = ["economic", "political", "security", "social"]
    rows = collect_dicts(jobs.cluster_destinations(spark, data))
    assert_same_rows(jobs.cluster_destinations(spark, data), rows)
    fraction_exprs = ", ".join(
        f"avg((lower(c.name) = '{name}')::INT) AS {name}" for name in feature_cols
    )
    profiles_query = f"""SELECT country_id, {fraction_exprs} FROM migrations JOIN countries ON country_id = destination_country_id
        JOIN catalog_entries m ON m.kind = 'motive' AND m.entry_id = motive_id
        JOIN catalog_entries c ON c.kind = 'category' AND c.entry_id = m.parent_id
        WHERE c.name IN ('Economic', 'Political', 'Security', 'Social') GROUP BY 1"""
    assert_same_rows(
        [{name: row[name] for name in ("country_id", *feature_cols)} for row in rows],
        run_duckdb_query(data, profiles_query),
    )

    points = np.array([[row[name] for name in feature_cols] for row in rows])
    labels = np.array([row["cluster"] for row in rows])
    assert set(labels) == set(range(min(4, len(set(map(tuple, points))))))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    for row, point in zip(rows, points):
        distances = np.linalg.norm(centroids - point, axis=1)
        assert (
            row["distance"]
            == pytest.approx(distances[row["cluster"]])
            == pytest.approx(distances.min())
        )
