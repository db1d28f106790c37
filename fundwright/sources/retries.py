"""Driver-side retries for writes that fail despite Spark's task retries."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Retries:
    """Maximum attempts and initial delay for exponential backoff. The delay doubles each retry."""

    attempts: int = 3
    wait_seconds: float = 10.0

    def run(self, action: Callable[[], None]) -> None:
        """Run an idempotent action with retries. Analysis and data errors are not retried."""
        for attempt in range(1, self.attempts):
            try:
                return action()
            except (Py4JJavaError, PySparkException, OSError) as error:
                if isinstance(error, AnalysisException) or is_data_error(error):
                    raise
                logger.warning(
                    "Attempt %d of %d failed: %s", attempt, self.attempts, error
                )
                time.sleep(self.wait_seconds * 2 ** (attempt - 1))
        return action()


def is_data_error(error: Exception) -> bool:
    """Return whether this is a data exception (SQLSTATE class 22), which would recur on retry."""
    return isinstance(error, PySparkException) and (
        error.getSqlState() or ""
    ).startswith("22")
