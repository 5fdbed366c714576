"""An alert table and the JSON log derived from it."""

from pyspark.sql import DataFrame

from driftwatch.sources.alert_log import BATCH_SIZE, log_lines
from driftwatch.sources.tables import Commit, StoredTable, empty_dataframe

_LOGGABLE_TAG_PREFIX = "alerts-"


class AlertStore:
    """Writes alerts to the table and then to the log, exactly once each.

    Every log write is tagged with the table commit it covers. If a run stops between the two writes,
    the unlogged commits can be identified from the directory names, and the next run logs them.
    """

    def __init__(self, table: StoredTable, log_path: str):
        self.table = table
        self.log = StoredTable(
            table.spark,
            log_path,
            "value string",
            file_format="text",
            write_options={"maxRecordsPerFile": BATCH_SIZE},
        )

    def publish(self, alerts: DataFrame, step: str, widen: bool = False) -> DataFrame:
        """Store and log the alerts that ``step`` raised, and return them."""
        alerts = self.store(alerts, step, widen)
        self.log_pending()
        return alerts

    def store(self, alerts: DataFrame, step: str, widen: bool = False) -> DataFrame:
        """Append alerts to the table without logging them. ``widen`` allows new columns."""
        return self.table.append_if_any(alerts, _LOGGABLE_TAG_PREFIX + step, widen)

    def appends(self) -> list[Commit]:
        """Return the commits made by `store`, in this run and earlier ones."""
        return [
            commit
            for commit in self.table.changes()
            if commit.tag.startswith(_LOGGABLE_TAG_PREFIX)
        ]

    def log_pending(self) -> None:
        """Log all stored alerts that are not yet logged, oldest sample first, one file per batch."""
        logged_tags = {commit.tag for commit in self.log.changes()}
        for commit in self.appends():
            tag = f"of-{commit.number}-{commit.attempt}"
            if tag not in logged_tags:
                self.log.append(log_lines(self.table.read_changes(commit)), tag)

    def read_log(self) -> DataFrame:
        """Return the ``payload`` and ``logged_at`` timestamp of each log entry."""
        if not self.log.changes():
            return empty_dataframe(
                self.log.spark, "payload string, logged_at timestamp"
            )
        return self.log.read().selectExpr(
            "value AS payload", "_metadata.file_modification_time AS logged_at"
        )
