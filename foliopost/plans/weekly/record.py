"""Metadata that a weekly run persists for restarts and downstream jobs."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from foliopost.folders import escape_glob, exists, is_write_complete, touch
from foliopost.run import Run
from foliopost.sinks.batches import BatchTable
from foliopost.sinks.partitioned import date_partition_path, read_back, write_dated

_CAUGHT_UP_SCHEMA = (
    "account string, ucc string, product string, item string, occurrence long"
)


class RunManifest:
    """The selected exports, run settings and completion marker for one run date.

    All are stored in that date's partition of ``out/sheets``, so a rerun overwrites them together and starts unfinished.
    """

    def __init__(self, spark: SparkSession, out: str, day: date) -> None:
        self._spark = spark
        self._out = out
        self._day = day
        self._folder = date_partition_path(f"{out}/sheets", day)

    def start(self, validated_sheets: DataFrame, run: Run) -> DataFrame:
        """Write the validated sheets under a new ``run_id`` and return them as read back from storage.

        Once a catch-up has confirmed items for this date, a rerun can't add date formats or purchase types, because
        its outbox would contain duplicate confirmations. Such a rerun is rejected before anything is overwritten.
        """
        self._refuse_repeats(run)
        validated_sheets = validated_sheets.withColumns(
            {"run_id": lit(uuid4().hex), "settings": lit(run.to_json())}
        )
        write_dated(validated_sheets, f"{self._out}/sheets", self._day, partition_by=())
        return read_back(self._spark, self._folder, validated_sheets.schema)

    def name_skipped(self, validated_sheets: DataFrame) -> None:
        """Record each missing, corrupt or invalid report that causes its account to be skipped."""
        invalid_sheets = validated_sheets.filter(isnotnull("problem"))
        invalid_sheets = invalid_sheets.select(
            "account", "report", "path", "problem", "missing_headers", "error"
        )
        write_dated(
            invalid_sheets, f"{self._out}/skipped_accounts", self._day, partition_by=()
        )

    def finish(self) -> None:
        """Write the marker indicating that all of the run's tables are complete."""
        touch(self._spark, f"{self._folder}/_FINISHED")

    def is_finished(self) -> bool:
        """Return whether the most recently started run has completed."""
        return exists(self._spark, f"{self._folder}/_FINISHED")

    def sheets(self) -> DataFrame | None:
        """Return the exports selected by the most recently started run, or None if no run has started."""
        return (
            self._spark.read.parquet(escape_glob(self._folder))
            if is_write_complete(self._spark, self._folder)
            else None
        )

    def settings(self) -> Run | None:
        """Return the latest run's settings, or None if there is no run or it had no accounts."""
        sheets = self.sheets()
        first_row = sheets and sheets.select("settings").first()
        return first_row and Run.from_json(first_row.settings)

    def caught_up(self) -> BatchTable:
        """Return the items confirmed by this date's catch-ups, one batch per completed catch-up. Reruns preserve them."""
        return BatchTable(
            self._spark,
            date_partition_path(f"{self._out}/catch_up/confirmed", self._day),
            _CAUGHT_UP_SCHEMA,
        )

    def _refuse_repeats(self, run: Run) -> None:
        confirmed_table = self.caught_up()
        if not confirmed_table.batches() or not (previous_run := self.settings()):
            return
        added_values = {*run.date_formats, *run.purchase_types} - {
            *previous_run.date_formats,
            *previous_run.purchase_types,
        }
        if added_values and not confirmed_table.read().isEmpty():
            raise ValueError(
                f"a catch-up has confirmed items of {self._day}: rerun without {sorted(added_values)}, then catch up again"
            )
