"""Installation-specific configuration."""

from collections.abc import Sequence
from dataclasses import dataclass

from meterworks.operators.deliveries import DELIVERY_PROCESSES
from meterworks.operators.job_logs import JOB_NAMESPACE
from meterworks.operators.records import REQUIRED_METADATA


@dataclass(frozen=True)
class Installation:
    """An installation's job XML namespace, required record metadata, and processes expected to deliver daily files."""

    job_namespace: str = JOB_NAMESPACE
    required_metadata: Sequence[str] = REQUIRED_METADATA
    delivery_processes: Sequence[str] = DELIVERY_PROCESSES
