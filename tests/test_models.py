"""Tests for model quality on held-out data and for data leakage."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skilltide.models import salary
from skilltide.functions.roles import DEFAULT_RULES, RoleRule, RoleRules
from skilltide.plans.learning import queries
from skilltide.sources.readers import read_table, table_path
from skilltide.sources.schemas import JOBS, SKILLS, USAGE_LOGS
from tests.support import (
    at,
    job,
    log_row,
    iso_date,
    sample_tables_dir,
    run_sql_specification,
    collect_tuples,
    write_tables,
)

EARLY = iso_date("2023-12-01")
LATE = iso_date("2024-01-15")


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def load_sample_rows(scale: str, table) -> list[dict]:
    return pq.read_table(table_path(sample_tables_dir(scale), table)).to_pylist()


def read_model_metrics(model_dir: str) -> dict:
    [metrics_path] = Path(model_dir, "quality").glob("*.json")
    return json.loads(metrics_path.read_text())


def test_role_classifier_learns_from_descriptions_and_reuses_saved_model(
    spark, tmp_path
):
    tables_dir = sample_tables_dir("sf0.01")
    saved_model_dir = str(tmp_path / "saved")
    scored = as_pandas(
        queries.role_from_description(spark, tables_dir, model_folder=saved_model_dir)
    )
    held_out = scored[~scored.is_training & (scored.rule_role != "other")]
    accuracy = (held_out.predicted_role == held_out.rule_role).mean()
    assert accuracy > held_out.rule_role.value_counts(normalize=True).max() + 0.4
    assert read_model_metrics(saved_model_dir)["postings"] == len(held_out)
    assert read_model_metrics(saved_model_dir)["accuracy"] == pytest.approx(accuracy)
    assert scored.confidence.between(0, 1).all()

    untitled_jobs = [{**row, "title": ""} for row in load_sample_rows("sf0.01", JOBS)]
    tables_dir = write_tables(tmp_path, {JOBS: untitled_jobs})
    rescored_df = queries.role_from_description(
        spark, tables_dir, model_folder=saved_model_dir
    )
    expected = sorted(zip(scored.external_id, scored.predicted_role))
    assert collect_tuples(rescored_df, "external_id", "predicted_role") == expected


def test_salary_estimates_beat_median_baseline_and_ignore_held_out_salaries(
    spark, tmp_path
):
    saved_model_dir = str(tmp_path / "saved")
    scored = as_pandas(
        queries.salary_estimate(
            spark, sample_tables_dir("sf0.01"), model_folder=saved_model_dir
        )
    )
    held_out = scored[~scored.is_training].dropna()
    median_error = (held_out.estimated_pay - held_out.stated_pay).abs().median()
    baseline_pay = scored[scored.is_training].stated_pay.median()
    assert median_error < 0.5 * (held_out.stated_pay - baseline_pay).abs().median()
    assert read_model_metrics(saved_model_dir)["median_error"] == pytest.approx(
        median_error, rel=0.05
    )
    assert scored.estimated_pay.between(1e4, 1e6).all()

    jobs = load_sample_rows("sf0.01", JOBS)
    held_out_ids = set(held_out.external_id)
    altered_jobs = [
        {**row, "salary_min": 1} if row["external_id"] in held_out_ids else row
        for row in jobs
    ]
    unlabeled_jobs = [{**row, "salary_min": None} for row in jobs]
    expected = pytest.approx(dict(zip(scored.external_id, scored.estimated_pay)))
    for name, rows, model_dir in (
        ("altered", altered_jobs, None),
        ("unpaid", unlabeled_jobs, saved_model_dir),
    ):
        tables_dir = write_tables(tmp_path / name, {JOBS: rows})
        rescored_df = queries.salary_estimate(spark, tables_dir, model_folder=model_dir)
        assert (
            dict(collect_tuples(rescored_df, "external_id", "estimated_pay"))
            == expected
        )


@pytest.mark.parametrize(
    ("day", "role", "pay"), [(EARLY, "devops", pytest.approx(15.0)), (LATE, None, None)]
)
def test_models_fit_one_training_row_and_predict_null_without_any(
    spark, tmp_path, day, role, pay
):
    labeled_job = job(
        1, "SRE", currency="USD", salary_min=10, salary_max=20, scraped_at=day
    )
    tables_dir = write_tables(
        tmp_path, {JOBS: [labeled_job, job(2, "", description="go")]}
    )
    assert (
        collect_tuples(
            queries.role_from_description(spark, tables_dir), "predicted_role"
        )
        == [(role,)] * 2
    )
    assert (
        collect_tuples(queries.salary_estimate(spark, tables_dir), "estimated_pay")
        == [(pay,)] * 2
    )


def test_rare_word_and_employer_drive_predictions_at_high_cardinality(spark, tmp_path):
    def make_posting(
        external_id, title: str, description: str, company: str, pay: int, day=EARLY
    ) -> dict:
        fields = {
            "currency": "USD",
            "salary_min": pay,
            "salary_max": pay,
            "scraped_at": day,
        }
        return job(
            external_id, title, description=description, company=company, **fields
        )

    title_pay_pairs = [("Backend", 60), ("Backend", 140), ("SRE", 100)] * 3000
    jobs = [
        make_posting(n, title, f"w{n % 1500}", f"c{n % 1500}", pay)
        for n, (title, pay) in enumerate(title_pay_pairs)
    ]
    jobs += [make_posting(f"rare-{n}", "SRE", "pager", "Rare", 200) for n in range(5)]
    jobs += [
        make_posting(name, "SRE", name, name, 1, LATE) for name in ("pager", "rare")
    ]
    tables_dir = write_tables(tmp_path, {JOBS: jobs})
    held_out_filter = "not is_training"
    roles_df = queries.role_from_description(spark, tables_dir).where(held_out_filter)
    expected = [("pager", "devops"), ("rare", "backend engineer")]
    assert collect_tuples(roles_df, "external_id", "predicted_role") == expected
    estimates = collect_tuples(
        queries.salary_estimate(spark, tables_dir).where(held_out_filter),
        "external_id",
        "estimated_pay",
    )
    assert dict(estimates) == pytest.approx({"pager": 100, "rare": 170}, rel=0.15)


def make_salary_examples(spark, num_postings: int, employers: int):
    """Generate synthetic postings whose salary depends on title, location and employer."""
    cardinalities = {"title": 7, "location": 11, "company": employers}
    category_ids = {
        feature: F.pmod(F.xxhash64("id", F.lit(feature)), count)
        for feature, count in cardinalities.items()
    }
    category_ids["company"] = F.col("id") % employers
    features = F.array(
        F.lit(""),
        *(
            F.concat_ws("=", F.lit(feature), value)
            for feature, value in category_ids.items()
        ),
    )
    pay = F.exp(
        11
        + category_ids["title"] / 10
        + category_ids["location"] / 50
        + category_ids["company"] % 2 / 2
    )
    df = spark.range(num_postings).select(
        F.lit(None).cast("string"), pay, F.lit(True), features
    )
    return df.toDF("external_id", "stated_pay", "is_training", "traits")


def test_backfitting_approximates_exact_ridge_regression(spark):
    examples_df = make_salary_examples(spark, 2000, employers=200)
    examples = as_pandas(examples_df)
    design_matrix = (
        examples.traits.str.join("|").str.get_dummies().assign(everyone=1).to_numpy()
    )
    penalties = np.diag([salary.RIDGE_PENALTY] * (design_matrix.shape[1] - 1) + [0])
    exact_coefficients = np.linalg.solve(
        design_matrix.T @ design_matrix + penalties,
        design_matrix.T @ np.log(examples.stated_pay),
    )
    scored_df = salary.score(
        salary.train(examples_df, joint_traits=19, sweeps=3), examples_df
    )
    log_estimates = np.sort(np.log(as_pandas(scored_df).estimated_pay))
    assert (
        np.abs(log_estimates - np.sort(design_matrix @ exact_coefficients)).max()
        < 0.002
    )


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_fits_separate_effect_for_each_of_300_000_employers(spark):
    model = salary.train(
        make_salary_examples(spark, 300_000, employers=300_000), sweeps=1
    )
    employer_effects_df = model.table.where(F.col("trait").startswith("company"))
    is_high_paying = F.substring_index("trait", "=", -1).cast("int") % 2 == 1
    assert (
        employer_effects_df.agg(
            F.count_if(is_high_paying == (F.col("effect") > 0))
        ).first()[0]
        == 300_000
    )


def test_segments_have_low_inertia_and_distances_use_exact_centroids(spark, tmp_path):
    tables_dir = sample_tables_dir("sf0.01")
    output_dir = str(tmp_path / "segments")
    assignments = as_pandas(
        queries.posting_segments(spark, tables_dir, output_dir)
    ).set_index("external_id")
    skills = (
        run_sql_specification("extract_skills", tables_dir)
        .to_pandas()
        .set_index("external_id")
        .skills
    )
    vectors = skills[skills.str.len() > 0].str.join("|").str.get_dummies()
    assert sorted(assignments.index) == sorted(vectors.index)

    assignments = assignments.loc[vectors.index]
    squared_distances = (
        (vectors - vectors.groupby(assignments.segment).transform("mean")) ** 2
    ).sum(axis=1)
    assert np.allclose(assignments.distance, squared_distances)
    assert (
        squared_distances.sum()
        < 0.7 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )
    assert assignments.segment.between(0, 11).all()
    assert assignments.segment.groupby(skills.str.join("|")).nunique().max() == 1
    segment_sizes = collect_tuples(
        spark.read.parquet(output_dir), "segment", "postings"
    )
    assert dict(segment_sizes) == assignments.segment.value_counts().to_dict()


def test_identical_postings_form_one_segment(spark, tmp_path):
    jobs = [job(1, description="go"), job(2, description="Go!"), job(3)]
    segments_df = queries.posting_segments(spark, write_tables(tmp_path, {JOBS: jobs}))
    assert collect_tuples(segments_df) == [("1", 1, 0, 0.0), ("2", 1, 0, 0.0)]


def test_churn_scores_rank_churned_keys_higher_and_ignore_future_data(spark, tmp_path):
    saved_model_dir = str(tmp_path / "saved")
    scored = as_pandas(
        queries.key_churn_scores(
            spark, sample_tables_dir("sf0.1"), model_folder=saved_model_dir
        )
    )
    scores = scored.churn_score.to_numpy()
    churned_scores = scores[scored.churned]
    retained_scores = scores[~scored.churned]
    assert (
        np.sign(np.subtract.outer(churned_scores, retained_scores)).mean() + 1
    ) / 2 > 0.7
    assert scored.churn_score.between(0, 1).all()

    logs = load_sample_rows("sf0.1", USAGE_LOGS)
    pre_cutoff_logs = [
        row
        for row in logs
        if row["timestamp"] and row["timestamp"] < queries.CHURN_CUTOFF
    ]
    tables_dir = write_tables(tmp_path, {USAGE_LOGS: pre_cutoff_logs})
    for model_dir in (None, saved_model_dir):
        rescored_df = queries.key_churn_scores(
            spark, tables_dir, model_folder=model_dir
        )
        assert collect_tuples(rescored_df, "key_id", "churn_score") == sorted(
            zip(scored.key_id, scores)
        )


@pytest.mark.parametrize("older_calls", [[], [log_row(9, at("2023-10-01"))]])
def test_churn_windows_are_start_inclusive_and_end_exclusive(
    spark, tmp_path, older_calls
):
    timestamps_by_key = {
        1: ("2023-11-15", "2024-01-14"),
        2: ("2023-12-14T23:59:59.999999", "2023-12-15"),
    }
    calls = [
        log_row(key_id, at(ts))
        for key_id, timestamps in timestamps_by_key.items()
        for ts in timestamps
    ]
    tables_dir = write_tables(tmp_path, {USAGE_LOGS: calls + older_calls})
    scored_df = queries.key_churn_scores(spark, tables_dir).where(
        "churn_score BETWEEN 0 AND 1"
    )
    assert collect_tuples(scored_df, "key_id", "recent_calls", "churned") == [
        (1, 1, True),
        (2, 1, False),
    ]


def test_forecast_beats_naive_baseline_and_ignores_future_data(spark, tmp_path):
    skill_counts = load_sample_rows("sf0.01", SKILLS)
    last_day = queries.LAST_KNOWN_DAY
    last_day_counts = {
        (row["skill"], row["role"]): row["count"]
        for row in skill_counts
        if row["day"] == last_day
    }
    forecasts = collect_tuples(
        queries.skill_demand_forecast(spark, sample_tables_dir("sf0.01"))
    )
    total_error = sum(abs(actual - forecast) for *_, actual, forecast in forecasts)
    assert total_error < 0.75 * sum(
        abs(row[3] - (last_day_counts.get(row[:2]) or 0)) for row in forecasts
    )

    historical_counts = [row for row in skill_counts if row["day"] <= last_day]
    rerun_forecasts = collect_tuples(
        queries.skill_demand_forecast(
            spark, write_tables(tmp_path, {SKILLS: historical_counts})
        )
    )
    assert [row[-1] for row in rerun_forecasts] == pytest.approx(
        [row[-1] for row in forecasts]
    )


def test_series_of_null_counts_is_forecast_as_zero(spark, tmp_path):
    skill_counts = [("go", "other", None, LATE), ("old", "other", 5, EARLY)]
    forecast_df = queries.skill_demand_forecast(
        spark, write_tables(tmp_path, {SKILLS: skill_counts})
    )
    assert (
        collect_tuples(forecast_df, "skill", "actual", "forecast")
        == [("go", 0, 0.0)] * 14
    )


def test_only_technical_titles_map_to_existing_roles(spark):
    proposals_df = queries.role_rule_discovery(spark, sample_tables_dir("sf0.1"))
    role_by_pattern = dict(collect_tuples(proposals_df, "pattern", "role"))
    assert role_by_pattern["warehouse developer"] == "data engineer"
    assert role_by_pattern["statistician"] == "data scientist"
    assert all(
        role_by_pattern[title] == title
        for title in ("bookkeeper", "copywriter", "account executive")
    )


def test_proposed_rules_cover_most_unclassified_postings_in_unseen_data(spark):
    proposals_df = queries.role_rule_discovery(spark, sample_tables_dir("sf0.01"))
    rules = [
        RoleRule(*row)
        for row in collect_tuples(proposals_df, "rule_no", "role", "pattern")
    ]
    role_by_pattern = {rule.pattern: rule.role for rule in rules}
    assert role_by_pattern.keys().isdisjoint(
        {"senior", "lead", "team", "engineer", "developer"}
    )
    assert role_by_pattern["api developer"] == "backend engineer"
    assert role_by_pattern["copywriter"] == "copywriter"

    jobs_df = read_table(spark, sample_tables_dir("sf0.1"), JOBS)
    unclassified_before, unclassified_after = (
        jobs_df.where(RoleRules(active_rules).classify("title") == "other").count()
        for active_rules in (DEFAULT_RULES, (*DEFAULT_RULES, *rules))
    )
    assert unclassified_after < 0.15 * unclassified_before
