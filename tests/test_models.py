"""Test that models match their closed-form solutions or outperform their baselines on held-out rows."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import index_by_key, build_jobs_and_skills_dfs, values
from vacancylens.models import adverts, pay, segments, suggestions, weights
from vacancylens.models.linear import is_held_out
from vacancylens.sources.dataset import read_jobs_and_skills


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return read_jobs_and_skills(spark, data_dir)


@pytest.fixture(scope="module")
def local_jobs(sample):
    return sample[0].toPandas().set_index("id")


@pytest.fixture(scope="module")
def baskets(sample, local_jobs):
    job_skills_pdf = sample[1].toPandas()
    return (
        job_skills_pdf[job_skills_pdf["job_id"].isin(local_jobs.index)]
        .groupby("job_id")["skill"]
        .agg(frozenset)
    )


def random_jobs(countries):
    rng = random.Random(13)
    return [
        {
            "country": rng.choice(countries),
            "is_junior": rng.random() < 0.3,
            "is_remote": rng.random() < 0.2,
            "salary_eur": rng.choice(
                [None, math.nan, 300.0, 10_000.0, *[rng.uniform(2e4, 9e4)] * 4]
            ),
            "skills": rng.choices(
                ["sql", "sql", "excel", "git", "a:b"], k=rng.randrange(4)
            )
            + ["rare"] * (n < 9),
        }
        for n in range(400)
    ]


def auc(scores, is_positive):
    ranks = scores.rank()[is_positive]
    return (ranks.sum() - len(ranks) * (len(ranks) + 1) / 2) / (
        len(ranks) * (~is_positive).sum()
    )


@pytest.mark.parametrize("countries", [["gb", "gb", "fr", "it"], ["it"]])
def test_adjusted_premium_matches_ridge_solution(spark, countries):
    rows = [
        *random_jobs(countries),
        *[{"country": "at", "skills": ["unsalaried"]} for _ in range(50)],
    ]
    train_rows = [
        row for row in rows if 10_000 <= (row.get("salary_eur") or 0) <= 500_000
    ]
    features = {("intercept", "intercept"): [1] * len(train_rows)}
    features |= {
        ("country", name): [row["country"] == name for row in train_rows]
        for name in countries
    }
    features |= {
        ("flag", name): [row[name] for row in train_rows]
        for name in ("is_junior", "is_remote")
    }
    for name in ("sql", "excel", "git", "a:b", "unsalaried"):
        features["skill", name] = [name in row["skills"] for row in train_rows]
    x = np.array(list(features.values()), dtype=float).T
    y = np.log([row["salary_eur"] for row in train_rows])
    coefficients = np.linalg.solve(
        x.T @ x + np.diag([0] + [1] * (len(features) - 1)), x.T @ y
    )

    actual = index_by_key(
        pay.adjusted_skill_premium(*build_jobs_and_skills_dfs(spark, rows)),
        "kind",
        "name",
    )
    assert {key: row.n_rows for key, row in actual.items()} == {
        key: sum(column) for key, column in features.items()
    }
    assert [actual[key].factor for key in features] == pytest.approx(
        np.exp(coefficients), rel=1e-9
    )


def test_weights_match_row_level_raking(spark):
    rows = [*random_jobs(["gb", "gb", "fr", "it"]), {"country": "at"}]
    rows.append(
        {"country": "nl", "is_junior": False, "is_remote": False, "salary_eur": 1.0}
    )
    rows.append(
        {"country": "nl", "is_junior": True, "is_remote": False, "salary_eur": None}
    )
    population = [row for row in rows if row["country"] != "at"]
    salaried = [
        row
        for row in population
        if row["salary_eur"] is not None and math.isfinite(row["salary_eur"])
    ]
    row_weights = np.ones(len(salaried))
    for margin in weights.MARGINS * 20:
        for value, n in Counter(row[margin] for row in population).items():
            has_value = np.array([row[margin] == value for row in salaried])
            row_weights[has_value] *= n / row_weights[has_value].sum()

    cells = index_by_key(
        weights.salary_coverage_weights(build_jobs_and_skills_dfs(spark, rows)[0]),
        *weights.MARGINS,
    )
    expected = {
        tuple(row[margin] for margin in weights.MARGINS): w
        for row, w in zip(salaried, row_weights)
    }
    assert {key: cell.weight for key, cell in cells.items()} == pytest.approx(
        expected, rel=1e-12
    )
    mean = np.average([row["salary_eur"] for row in salaried], weights=row_weights)
    assert [cell.weighted_mean_salary_eur for cell in cells.values()] == pytest.approx(
        [mean] * len(cells), rel=1e-12
    )


def test_salary_model_outperforms_country_median_without_label_leakage(
    sample, local_jobs
):
    jobs_df, job_skills_df = sample
    predictions_df = pay.predict_missing_salaries(jobs_df, job_skills_df)
    scored_pdf = predictions_df.toPandas().join(local_jobs, on="id")
    held_out_pdf = scored_pdf[scored_pdf["held_out"]]
    train_pdf = scored_pdf[scored_pdf["labelled"] & ~scored_pdf["held_out"]]
    model_mae = (
        (held_out_pdf["predicted_salary_eur"] - held_out_pdf["salary_eur"]).abs().mean()
    )
    baseline_predictions = held_out_pdf["country"].map(
        train_pdf.groupby("country")["salary_eur"].median()
    )
    baseline_mae = (baseline_predictions - held_out_pdf["salary_eur"]).abs().mean()
    assert (
        len(scored_pdf) == len(local_jobs)
        and (scored_pdf["predicted_salary_eur"] > 0).all()
    )
    assert 0.15 <= len(held_out_pdf) / scored_pdf["labelled"].sum() <= 0.25
    assert model_mae <= 0.8 * baseline_mae
    report = pay.salary_model_error(jobs_df, predictions_df).first()
    assert report[:3] == pytest.approx((len(held_out_pdf), model_mae, baseline_mae))
    assert report.converged and report.n_iterations > 1

    altered_df = jobs_df.withColumn(
        "salary_eur", F.when(is_held_out(), 400_000).otherwise(F.col("salary_eur"))
    )
    rerun_df = pay.predict_missing_salaries(altered_df.repartition(3), job_skills_df)
    assert dict(values(rerun_df, "id", "predicted_salary_eur")) == dict(
        zip(scored_pdf["id"], scored_pdf["predicted_salary_eur"])
    )


def test_contract_model_ranks_held_out_part_time_postings_higher(sample, local_jobs):
    predictions_df = adverts.predict_contract_time(sample[0])
    scored_pdf = predictions_df.toPandas().join(local_jobs, on="id")
    held_out_pdf = scored_pdf[scored_pdf["held_out"]]
    held_out_auc = auc(
        held_out_pdf["p_part_time"], held_out_pdf["contract_time"] == "part_time"
    )
    assert (
        0.15 <= len(held_out_pdf) / scored_pdf["labelled"].sum() <= 0.25
        and held_out_auc >= 0.8
    )
    report = adverts.contract_model_quality(predictions_df).first()
    assert (
        report.auc == pytest.approx(held_out_auc)
        and report.converged
        and report.n_iterations > 1
    )
    predicted = np.where(scored_pdf["p_part_time"] >= 0.5, "part_time", "full_time")
    assert (
        scored_pdf["contract_time_filled"]
        == scored_pdf["contract_time"].where(scored_pdf["labelled"], predicted)
    ).all()


def test_junior_model_uses_neither_titles_nor_held_out_labels(sample, local_jobs):
    scored_pdf = (
        adverts.detect_untitled_juniors(sample[0])
        .toPandas()
        .join(local_jobs["description"], on="id")
    )
    held_out_pdf = scored_pdf[scored_pdf["held_out"]]
    assert auc(held_out_pdf["junior_score"], held_out_pdf["is_junior"]) >= 0.85
    assert scored_pdf.groupby("description")["junior_score"].nunique().max() == 1
    assert (
        scored_pdf["likely_missed"]
        == (~scored_pdf["is_junior"] & (scored_pdf["junior_score"] >= 0.5))
    ).all()

    altered_df = sample[0].withColumns(
        {"title": F.lit(""), "is_junior": F.col("is_junior") != is_held_out()}
    )
    rerun_df = adverts.detect_untitled_juniors(altered_df)
    assert dict(values(rerun_df, "id", "junior_score")) == dict(
        zip(scored_pdf["id"], scored_pdf["junior_score"])
    )


def test_models_use_rare_predictive_word_in_large_vocabulary(spark):
    def build_description(index, *extra_words):
        return " ".join(
            [*(f"word{word}" for word in range(index % 5, 3_000, 5)), *extra_words]
        )

    majority_fields = {
        "contract_time": "full_time",
        "salary_eur": 60_000,
        "salary_is_predicted": False,
    }
    minority_fields = {
        **majority_fields,
        "contract_time": "part_time",
        "salary_eur": 15_000,
        "is_junior": True,
    }
    rows = [
        {"description": build_description(index), **majority_fields}
        for index in range(150)
    ]
    jobs_df, job_skills_df = build_jobs_and_skills_dfs(
        spark,
        rows
        + [
            {"description": build_description(n, "rare"), **minority_fields}
            for n in range(10)
        ],
    )
    for predictions_df, score_col, sign in [
        (adverts.predict_contract_time(jobs_df), "p_part_time", 1),
        (adverts.detect_untitled_juniors(jobs_df), "junior_score", 1),
        (
            pay.predict_missing_salaries(jobs_df, job_skills_df),
            "predicted_salary_eur",
            -1,
        ),
    ]:
        scores = dict(values(predictions_df, "id", score_col))
        assert (scores["150"] / scores["0"]) ** sign > 1.3


def test_models_score_every_row_with_degenerate_training_data(spark):
    jobs_df, job_skills_df = build_jobs_and_skills_dfs(
        spark, [{"contract_time": "part_time"}] * 8 + [{}]
    )
    contracts_df = adverts.predict_contract_time(jobs_df)
    salaries_df = pay.predict_missing_salaries(jobs_df, job_skills_df)
    assert set(values(contracts_df, "p_part_time", "contract_time_filled")) == {
        (1.0, "part_time")
    }
    assert set(values(adverts.detect_untitled_juniors(jobs_df), "junior_score")) == {
        0.0
    }
    assert all(estimate > 0 for estimate in values(salaries_df, "predicted_salary_eur"))


def test_suggestions_outperform_popularity_baseline(sample, baskets):
    suggestions_df = suggestions.suggest_missing_skills(*sample)
    rows = index_by_key(suggestions_df, "id")
    visible_skills = {
        job_id: baskets[job_id] - {row.hidden_skill} for job_id, row in rows.items()
    }
    support = Counter(skill for basket in visible_skills.values() for skill in basket)
    ranked_skills = sorted(support, key=lambda skill: (-support[skill], skill))
    hits = []
    for job_id, row in rows.items():
        suggested_skills = {row.suggestion_1, row.suggestion_2, row.suggestion_3}
        assert len(
            suggested_skills - visible_skills[job_id] - {None}
        ) == 3 and row.n_skills == len(baskets[job_id])
        if row.hidden_skill is not None:
            baseline = [
                skill for skill in ranked_skills if skill not in visible_skills[job_id]
            ][:3]
            hits.append(
                (row.hidden_skill in suggested_skills, row.hidden_skill in baseline)
            )
    hit_rate, baseline_rate = np.mean(hits, axis=0)
    assert (
        len(rows) == len(baskets)
        and 0.12 <= len(hits) / (baskets.map(len) > 1).sum() <= 0.28
    )
    assert hit_rate >= baseline_rate + 0.05
    assert suggestions.suggestion_hit_rates(suggestions_df).first() == pytest.approx(
        (len(hits), hit_rate, baseline_rate)
    )


def test_suggestions_are_null_only_when_no_candidates_remain(spark):
    suggestions_df = suggestions.suggest_missing_skills(
        *build_jobs_and_skills_dfs(spark, [{"skills": [skill]} for skill in "abb"])
    )
    assert values(suggestions_df.orderBy("id"), "suggestion_1", "suggestion_2") == [
        ("b", None),
        ("a", None),
        ("a", None),
    ]


def test_segments_explain_variance_and_are_independent_of_partitioning(sample, baskets):
    segments_df = segments.market_segments(*sample)
    segments_pdf = segments_df.toPandas().set_index("id").loc[baskets.index]
    vectors = pd.DataFrame(
        [dict.fromkeys(basket, 1.0) for basket in baskets], index=baskets.index
    ).fillna(0)
    distances = (
        (vectors - vectors.groupby(segments_pdf["segment"]).transform("mean")) ** 2
    ).sum(axis=1)
    assert (
        set(segments_pdf["segment"]) == set(range(6))
        and segments_pdf["segment"].groupby(baskets).nunique().max() == 1
    )
    assert segments_pdf["squared_distance"].to_numpy() == pytest.approx(
        distances.to_numpy()
    )
    assert distances.sum() <= 0.7 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()

    for profile in segments.segment_profiles(segments_df).collect():
        members = vectors[segments_pdf["segment"] == profile.segment]
        shares = 100 * members.mean()
        assert profile.n_postings == len(members)
        assert profile.skill_shares == pytest.approx(
            shares[shares > 0].to_dict(), abs=0.051
        )
    rerun_df = segments.market_segments(*[df.repartition(5) for df in sample])
    assert dict(values(rerun_df, "id", "segment")) == segments_pdf["segment"].to_dict()


@pytest.mark.parametrize("kinds", [["a", "b"], ["a", "b", "ab", "abc", "c", "bc"]])
def test_few_distinct_baskets_get_one_segment_each(spark, kinds):
    rows = [{"skills": list(basket)} for basket in kinds + kinds[:1] * 20]
    assignments = values(
        segments.market_segments(*build_jobs_and_skills_dfs(spark, rows)),
        "segment",
        "squared_distance",
    )
    assert set(assignments) == {(segment_id, 0.0) for segment_id in range(len(kinds))}
