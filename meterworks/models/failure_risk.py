"""Estimate the probability that a job run fails, given the outcome of its previous run.

The model is a Markov chain with partial pooling. The failure rate after each outcome is computed across all jobs,
and each job's rate is shrunk toward that pooled rate, less so as its own history grows. The model is stored as a
table, so training and scoring scale to any number of jobs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from meterworks.operators.joins import lookup_join
from meterworks.operators.sequences import with_previous_row

# The prior assumes a run is five times as likely to fail if the previous run failed.
_PRIOR_AFTER_FAILURE, _PRIOR_OTHERWISE = 0.5, 0.1
# Pseudo-counts: the weight of the prior against pooled counts, and of the pooled rate against per-job counts.
_PRIOR_RUNS, _POOLED_RUNS = 2, 100


def with_previous_outcome(outcomes: DataFrame) -> DataFrame:
    """Add `after`, the outcome of the job's latest strictly earlier run, breaking ties by greatest path."""
    status = (
        when(col("malformed"), "malformed")
        .when(col("errors") > 0, "error")
        .when(col("warnings") > 0, "warning")
        .otherwise("clean")
    )
    join_keys = ["job_id", "modified_at"]
    statuses = outcomes.groupBy(*join_keys).agg(max_by(status, "path").alias("ending"))
    previous_statuses = with_previous_row(
        statuses, ["job_id"], "modified_at", ["ending"]
    ).select(*join_keys, coalesce("previous.ending", lit("nothing")).alias("after"))
    return lookup_join(outcomes, previous_statuses, join_keys)


def train(runs: DataFrame) -> DataFrame:
    """Count runs and failures by previous outcome, both per job and across all jobs (rows with a null job id)."""
    return runs.groupingSets([["job_id", "after"], ["after"]], "job_id", "after").agg(
        count("*").alias("runs"), count_if("failed").alias("failures")
    )


def score(runs: DataFrame, model: DataFrame) -> DataFrame:
    """Add `risk`, the probability that the run fails. Jobs and outcomes unseen in training are also scored."""
    prior = when(
        col("after").isin("error", "malformed"), _PRIOR_AFTER_FAILURE
    ).otherwise(_PRIOR_OTHERWISE)
    levels = [
        (model.filter(isnull("job_id")).drop("job_id"), ["after"], _PRIOR_RUNS),
        (model.filter(isnotnull("job_id")), ["job_id", "after"], _POOLED_RUNS),
    ]
    scored = runs.withColumn("risk", prior)
    for counts, join_keys, weight in levels:
        posterior = (col("failures") + weight * col("risk")) / (col("runs") + weight)
        joined = lookup_join(scored, counts, join_keys, "left")
        scored = joined.select(*runs.columns, coalesce(posterior, "risk").alias("risk"))
    return scored
