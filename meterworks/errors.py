"""Exceptions that fail a job. Invalid rows never raise: they are reported as findings or quarantined."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger("meterworks")


class MeterworksError(Exception):
    """Base class for all errors that the library raises explicitly."""


class InvalidArgument(MeterworksError, ValueError):
    """An argument is not a valid date, mode or range."""


class MissingInput(MeterworksError):
    """A required table, folder or file does not exist."""


class InvalidConfiguration(MeterworksError):
    """A configuration document or session setting is missing or invalid."""


class ConfigurationNotFound(InvalidConfiguration):
    """A configuration document does not exist, as opposed to being unreadable."""


class ConvergenceError(MeterworksError):
    """An iterative algorithm did not converge within its iteration limit."""


class SchemaMismatch(MeterworksError):
    """A source table column is missing or has an unexpected type."""


class ControlTotalMismatch(MeterworksError):
    """The control totals of a copy do not match its source."""


class StageFailed(MeterworksError):
    """A named stage of a job failed; the original exception is chained as the cause."""

    def __init__(self, name: str, cause: Exception):
        super().__init__(f"stage '{name}' failed: {cause}")
        self.stage = name


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Log the start and end of a job stage, and wrap any exception in `StageFailed` with the stage name."""
    log.info("stage '%s' started", name)
    try:
        yield
    except Exception as error:
        raise StageFailed(name, error) from error
    log.info("stage '%s' finished", name)
