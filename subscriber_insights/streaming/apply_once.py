"""The events a stream applied, each once, and their ledger.

The apply query of :mod:`.staged` hands over events known to arrive for the first time.
Each trigger's events, and then their ledger rows, go to a folder named after the trigger
that overwrites any earlier attempt, so replaying a trigger after a failure or restart
changes nothing. Summaries and alerts follow from these events (:mod:`.summaries`,
:mod:`.alert_stream`).
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from .. import schema as S
from ..operators import dedup
from .change_log import ChangeLog


class ApplyOnce:
    """Writes applied events to `events/` and their ids to `ledger/` under `root`.

    start_ledger:  ids applied before this job started (None: empty).
    write_ledger:  whether the ids are wanted as a table; the job itself remembers them in its state.
    """

    def __init__(self, root: str, start_ledger: DataFrame | None = None, write_ledger: bool = True):
        self.root = root.rstrip("/")
        self.start_ledger = start_ledger
        self.write_ledger = write_ledger
        self.event_log = ChangeLog(f"{self.root}/events", "batch", S.EVENT)
        self.ledger_log = ChangeLog(f"{self.root}/ledger", "batch", S.LEDGER)

    def apply(self, applied: DataFrame, trigger: int) -> None:
        """Store the events of one trigger; its ledger rows come last and make it count as applied."""
        self.event_log.write(applied.select(*S.EVENT_COLUMNS), trigger)
        if self.write_ledger:
            stored = applied.sparkSession.read.schema(S.EVENT).parquet(f"{self.root}/events/batch={trigger}")
            self.ledger_log.write(dedup.ledger_entries(stored, datetime.now(timezone.utc)), trigger)

    def events(self, spark: SparkSession) -> DataFrame:
        return self.event_log.rows(spark)

    def ledger(self, spark: SparkSession) -> DataFrame:
        """Every applied id, those from before the job included."""
        return self.ledger_log.rows(spark, self.start_ledger)
