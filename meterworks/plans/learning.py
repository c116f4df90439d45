"""Train and save models, then score with the saved models."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterworks.functions.times import timestamp_literal
from meterworks.models import failure_risk, log_templates, segments
from meterworks.operators.job_history import get_run_outcomes
from meterworks.operators.job_logs import extract_log_messages
from meterworks.plans import inputs
from meterworks.session import materialize
from meterworks.sinks.tables import replace_table
from meterworks.sources import Source


def score_failure_risk(
    source: Source, train_before: datetime, output: str
) -> DataFrame:
    """Train on logs before `train_before`, save to `<output>/failure_risk_model`, and score the remaining runs."""
    outcomes = materialize(get_run_outcomes(inputs.job_logs(source)))
    runs = materialize(failure_risk.with_previous_outcome(outcomes))
    is_training = col("modified_at") < timestamp_literal(train_before)
    model = replace_table(
        failure_risk.train(runs.filter(is_training)), f"{output}/failure_risk_model"
    )
    return failure_risk.score(runs.filter(~is_training), model).select(
        "path", "job_id", "failed", "risk"
    )


def mine_log_templates(source: Source, output: str) -> DataFrame:
    """Learn `<output>/log_templates` from all logs, and return each message with its template or flagged as unknown."""
    messages = extract_log_messages(inputs.job_logs(source)).filter(~col("malformed"))
    messages = messages.select(
        "path", "position", "job_id", "message_type", "message_text"
    )
    messages_with_shape = materialize(log_templates.with_shape(messages))
    templates = replace_table(
        log_templates.learn_templates(messages_with_shape), f"{output}/log_templates"
    )
    return log_templates.match_templates(messages_with_shape, templates)


def segment_accounts(source: Source, output: str, max_segments: int = 6) -> DataFrame:
    """Divide the accounts into at most `count` segments, storing each one's mean in `<output>/segment_means`."""
    segmentation = segments.segment_accounts(inputs.load_summary(source), max_segments)
    replace_table(segmentation.means, f"{output}/segment_means")
    return segmentation.accounts
