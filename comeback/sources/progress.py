"""Checkpoint markers that let a long-running daily job resume after an interruption."""

from datetime import date

from pyspark.sql import SparkSession

from comeback.functions.dates import DayRange
from comeback.sources.folders import create_marker, list_names

PREPARED, FINISHED = "prepared", "finished"


class Progress:
    """Track whether the current job run has prepared its input and which days it has committed.

    If the last run in ``folder`` did not finish, it is resumed and its committed days are preserved.
    Otherwise a new run starts from scratch, so a rerun reprocesses everything.
    """

    def __init__(self, spark: SparkSession, folder: str):
        runs = list_names(spark, folder)
        should_resume = bool(runs) and FINISHED not in list_names(
            spark, f"{folder}/{runs[-1]}"
        )
        self._spark = spark
        self._folder = (
            f"{folder}/{runs[-1]}" if should_resume else f"{folder}/run-{len(runs):06d}"
        )
        markers = list_names(spark, self._folder)
        self._done = [
            DayRange.of(*name.split("_")) for name in markers if name != PREPARED
        ]
        self.is_prepared = PREPARED in markers

    def mark_prepared(self) -> None:
        """Record that the input shared by all days has been written."""
        create_marker(self._spark, f"{self._folder}/{PREPARED}")
        self.is_prepared = True

    def is_done(self, day: date) -> bool:
        """Return whether this run has committed ``day``."""
        return any(day in day_range for day_range in self._done)

    def mark_done(self, day_range: DayRange) -> None:
        """Record that the output for ``day_range`` is committed."""
        create_marker(self._spark, f"{self._folder}/{day_range}")
        self._done.append(day_range)

    def finish(self) -> None:
        """Mark the run as finished."""
        create_marker(self._spark, f"{self._folder}/{FINISHED}")
