"""Evaluate the trained models on held-out data or against simple baselines that they must beat."""

import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest

from meterworks.errors import ConvergenceError
from meterworks.models import log_templates, segments
from meterworks.plans import inputs, learning
from meterworks.queries import billing, jobs, sql
from meterworks.sources import TableFolder
from tests import brute_force
from tests.support import assert_same_rows, read_rows, run_sql, make_summary_row

TRAINED_AT = datetime(2024, 3, 4, 9)


def area_under_curve(scored: list[tuple[float, bool]]) -> float:
    positives, negatives = (
        np.array([risk for risk, outcome in scored if outcome == label])
        for label in (True, False)
    )
    return float((np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2)


def test_scores_every_run_after_training_cutoff(spark, data_dir):
    scored = jobs.job_failure_risk(spark, data_dir).collect()
    expected = [
        (log.path, log.job_id, log.failed)
        for log in brute_force.logs(data_dir)
        if log.modified_at >= TRAINED_AT
    ]
    assert_same_rows([row[:3] for row in scored], expected)
    assert all(0 <= row.risk <= 1 for row in scored)


def test_risk_model_beats_last_outcome_baseline_on_held_out_runs(spark, data_dirs):
    baseline = []
    for history in brute_force.group_logs_by_job(data_dirs["small"]).values():
        for log in (log for log in history if log.modified_at >= TRAINED_AT):
            prior_outcomes = [
                prior_log.failed
                for prior_log in history
                if prior_log.modified_at < log.modified_at
            ]
            baseline.append(
                (float(bool(prior_outcomes) and prior_outcomes[-1]), log.failed)
            )
    scored = [
        (row.risk, row.failed)
        for row in jobs.job_failure_risk(spark, data_dirs["small"]).collect()
    ]
    assert area_under_curve(scored) > area_under_curve(baseline) + 0.03


def test_risk_has_no_leakage_from_current_or_future_logs(
    spark, data_dirs, source_of, output
):
    logs = read_rows(data_dirs["odd"], "job_logs")
    cutoff = Counter(
        log.modified_at for log in logs if log.modified_at >= TRAINED_AT
    ).most_common(1)[0][0]
    masked_source = source_of(
        job_logs=[
            vars(log) | ({"xml": ""} if log.modified_at >= cutoff else {})
            for log in logs
        ]
    )
    paths = {log.path for log in logs if log.modified_at <= cutoff}

    def collect_risks(scored_df) -> dict:
        return {row.path: row.risk for row in scored_df.collect() if row.path in paths}

    expected = collect_risks(jobs.job_failure_risk(spark, data_dirs["odd"]))
    assert (
        expected
        and collect_risks(
            learning.score_failure_risk(masked_source, TRAINED_AT, output)
        )
        == expected
    )


def squared_distances(vectors: np.ndarray, labels: np.ndarray) -> dict:
    return {
        label: ((vectors - vectors[labels == label].mean(0)) ** 2).sum(1)
        for label in set(labels)
    }


@pytest.mark.parametrize("tables", ["tiny", "small", "odd"])
def test_segments_converge_and_match_or_beat_top_rate_code_baseline(
    spark, data_dirs, output, tables
):
    spend_query = """
        SELECT account_code, rate_code, sum(money_value) FROM summaries
        WHERE account_code IS NOT NULL AND rate_code IS NOT NULL AND money_value > 0 GROUP BY ALL"""
    _, totals = run_sql(data_dirs[tables], sql.prepend_shared_ctes(spend_query))
    amounts = {(account, code): amount for account, code, amount in totals}
    codes = sorted({code for _, code in amounts})
    rows = learning.segment_accounts(
        TableFolder(spark, data_dirs[tables]), output
    ).collect()
    assert sorted(row.account_code for row in rows) == sorted(
        {account for account, _ in amounts}
    )
    assert all(
        row.money == sum(amounts.get((row.account_code, code), 0) for code in codes)
        for row in rows
    )

    vectors = np.array(
        [
            [
                float(amounts.get((row.account_code, code), 0) / row.money)
                for code in codes
            ]
            for row in rows
        ]
    )
    labels = np.array([row.segment for row in rows])
    distances = np.array([row.distance for row in rows])
    sq_dists = squared_distances(vectors, labels)
    assert sorted(sq_dists) == list(range(len(sq_dists))) and len(sq_dists) <= 6
    assert distances == pytest.approx(
        [sq_dists[label][i] ** 0.5 for i, label in enumerate(labels)], abs=1e-7
    )
    assert (
        distances <= np.sqrt(np.min(list(sq_dists.values()), axis=0)) + 1e-6
    ).mean() >= 0.98

    top_codes = vectors.argmax(1)
    most_common_codes = sorted(
        set(top_codes), key=lambda code: (-(top_codes == code).sum(), code)
    )[:5]
    baseline_labels = np.where(np.isin(top_codes, most_common_codes), top_codes, -1)
    baseline_sq_dists = squared_distances(vectors, baseline_labels)
    assert (distances**2).sum() <= sum(
        baseline_sq_dists[label][i] for i, label in enumerate(baseline_labels)
    ) + 1e-9

    for mean in spark.read.parquet(f"{output}/segment_means").collect():
        assert mean.mean_share == pytest.approx(
            vectors[labels == mean.segment, codes.index(mean.rate_code)].mean()
        )


def test_segments_do_not_depend_on_partitioning(spark, data_dirs, settings):
    expected = sorted(
        billing.account_usage_segments(spark, data_dirs["small"]).collect()
    )
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        sorted(billing.account_usage_segments(spark, data_dirs["small"]).collect())
        == expected
    )


def test_accounts_with_equal_proportions_share_a_segment(spark, source_of, data_dirs):
    spend_by_account = {"a": ("0.1", "0.2"), "b": ("1", "2"), "c": ("7", "14")}
    rows = [
        make_summary_row(account, code, date(2024, 2, 1), "1", "1", amount)
        for account, amounts in spend_by_account.items()
        for code, amount in zip("xy", amounts)
    ]
    segmentation = segments.segment_accounts(
        inputs.load_summary(source_of(bill_summary=rows))
    )
    assert {(row.segment, row.distance) for row in segmentation.accounts.collect()} == {
        (0, 0.0)
    }
    assert billing.account_usage_segments(spark, data_dirs["empty"]).isEmpty()


def test_separates_clusters_with_same_top_rate_code_or_raises_convergence_error(
    source_of,
):
    rows = [
        make_summary_row(
            f"{secondary_code}{i}", code, date(2024, 2, 1), "1", "1", amount
        )
        for secondary_code in "abc"
        for i in range(3)
        for code, amount in (("main", "6"), (secondary_code, "4"))
    ]
    summary_df = inputs.load_summary(source_of(bill_summary=rows))
    accounts = segments.segment_accounts(summary_df).accounts.collect()
    assert (
        len({row.segment for row in accounts})
        == len({(row.account_code[0], row.segment) for row in accounts})
        == 3
    )
    with pytest.raises(ConvergenceError):
        segments.segment_accounts(summary_df, max_passes=1)


def test_recovers_templates_and_flags_unknown_messages(spark):
    rng = random.Random(0)

    def make_word() -> str:
        return "".join(rng.choices("abcdefghij", k=5))

    # The messages are synthetic test data.
    generators = {
        "Read <*> records in <*> ms": lambda: f"Read {rng.randrange(999)} records  in {rng.randrange(99)} ms",
        "User <*> opened the file <*>": lambda: f"User {make_word()} opened the file /{make_word()}",
        "Job started": lambda: "Job started",
        "Job finished": lambda: "Job finished",
        "Stopped at <*>": lambda: "Stopped"
        + "".join(f"\n  at step{line}" for line in range(rng.randrange(1, 60))),
    }
    known = [
        (generate(), template)
        for template, generate in generators.items()
        for _ in range(60)
    ]
    unknown = [
        ("Job exploded", None),
        ("The moon is made of cheese", None),
        (None, None),
    ]
    messages_df = log_templates.with_shape(
        spark.createDataFrame(known + unknown, ["message_text", "expected"])
    )
    matched = log_templates.match_templates(
        messages_df, log_templates.learn_templates(messages_df)
    ).collect()
    assert len(matched) == len(known) + len(unknown)
    assert all(
        row.expected == (None if row.unknown else row.template) for row in matched
    )


def test_every_message_gets_one_template(spark, data_dir):
    rows = jobs.log_template_mining(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [row[:2] for row in brute_force.job_log_messages(data_dir)],
    )
    template_counts = Counter(row.template for row in rows)
    assert all(row.template_messages == template_counts[row.template] for row in rows)
    assert len(template_counts) <= 40 and sum(
        row.unknown for row in rows
    ) <= 0.01 * len(rows)
