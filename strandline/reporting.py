"""Helpers to tag rows with a drop reason and count them without an extra pass over the data."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, lit, when

log = logging.getLogger("strandline")


def first_matching_reason(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first condition that is true, or null if none is."""
    reasons = [when(condition, name) for name, condition in conditions.items()]
    return coalesce(*reasons, lit(None).cast("string"))


def get_observed_metrics(observation: Observation) -> dict:
    """Return a completed observation's metrics, or ``{}`` if Spark pruned its stage as empty."""
    return observation.get if observation._jo.getRow().length() else {}


class DropReport:
    """Filters out rows with a ``reason`` and counts them while the remaining rows are written."""

    def __init__(self, label: str, reasons: Iterable[str]):
        self._what = label
        self._reasons = list(reasons)
        self._observation = Observation()

    def keep_rest(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``reason`` is null, observing the drop count for each reason."""
        counts = [count_if(col("reason") == name).alias(name) for name in self._reasons]
        observed_df = df.observe(self._observation, *counts) if counts else df
        return observed_df.where(col("reason").isNull())

    def log(self) -> None:
        """Log the drop counts. Call this after an action has run on the result of ``keep_rest``."""
        counts = get_observed_metrics(self._observation) if self._reasons else {}
        summary = ", ".join(
            f"{name}={count}" for name, count in counts.items() if count
        )
        if summary:
            log.warning("%s: %s", self._what, summary)
