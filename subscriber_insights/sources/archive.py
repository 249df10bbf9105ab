"""The daily event archive: reading, measuring and compacting its `year=/month=/day=` folders.

Continuous archiving leaves many small files in each day. Compaction rewrites such days
under `_compact/`, which plain readers of the archive pass over. The newest version there
names, for each rewritten day, its new folder and the old files that this one replaces, so a
day switches from old to new at once. A day whose events were all removed has no new folder. Events that arrive later still go to the day's old
folder, and count beside the new one.
"""

import uuid
from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from .versions import Versions

DAY = r"year=(\d+)/month=(\d+)/day=(\d+)/[^/]+$"
TARGET_BYTES = 256 * 1024 * 1024
REPORT = "event_day date, files_before bigint, files_after bigint"


def _listed(spark: SparkSession, path: str) -> DataFrame:
    """Data files below `path`: day, name, path and bytes. Only the listing is read, not the files."""
    part = lambda k: F.regexp_extract("path", DAY, k)
    listed = spark.read.format("binaryFile").load(path).select("path", F.col("length").alias("bytes"))
    return listed.where(F.col("path").rlike(DAY)).select(
        F.concat_ws("-", part(1), part(2), part(3)).alias("day"), F.substring_index("path", "/", -1).alias("name"), "path", "bytes"
    )


def with_slots(events: DataFrame, plan: list[tuple]) -> DataFrame:
    """The events of the planned days with the number of their new file, `slot`.

    The plan holds year, month, day, first slot and number of slots. It has a row for each day and
    is sent to every task, as a join by day would put all events of a day into one.
    """
    table = events.sparkSession.createDataFrame(plan, "year string, month string, day string, first int, count int")
    slot = F.col("first") + F.pmod(F.xxhash64("event_id", "seq"), F.col("count")).cast("int")
    return events.join(F.broadcast(table), ["year", "month", "day"]).withColumn("slot", slot)


class DailyArchive:
    """An archive written by `archive_events`, with the days that were compacted."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.versions = Versions(spark, f"{self.path}/_compact")

    def _read(self, base: str, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(S.ARCHIVE).option("basePath", base)
        return reader.parquet(*paths).select(*S.ARCHIVE.fieldNames())

    def files(self) -> DataFrame:
        """The files that hold the archive's events now: day, name, path, bytes and compact (whether rewritten)."""
        _, days = self.versions.latest()
        listed = _listed(self.spark, self.path).withColumn("compact", F.lit(False))
        if not days:
            return listed
        replaced = [(day, name) for day, x in days.items() for name in x["replaced"]]
        kept = listed.join(self.spark.createDataFrame(replaced, "day string, name string"), ["day", "name"], "left_anti")
        new = _listed(self.spark, f"{self.path}/_compact/days").withColumn("compact", F.lit(True))
        runs = self.spark.createDataFrame([(day, x["run"]) for day, x in days.items() if x["run"]], "day string, run string")
        new = new.withColumn("run", F.regexp_extract("path", "/run=([^/]+)/", 1)).join(runs, ["day", "run"], "left_semi")
        return kept.select(*listed.columns).unionByName(new.select(*listed.columns))

    def events(self) -> DataFrame:
        """Every archived event with year, month and day; filters on these prune whole days."""
        _, days = self.versions.latest()
        plain = self._read(self.path, self.path)
        if not days:
            return plain
        day = F.concat_ws("-", "year", "month", "day")
        base = f"{self.path}/_compact/days"
        found = plain.where(~day.isin(*days))
        rewritten = [f"{base}/run={x['run']}/{self._folder(d)}" for d, x in days.items() if x["run"]]
        if rewritten:
            found = found.unionByName(self._read(base, *rewritten))
        late = [x.path for x in self.files().where(~F.col("compact") & F.col("day").isin(*days)).collect()]
        return found.unionByName(self._read(self.path, *late)) if late else found

    @staticmethod
    def _folder(day: str) -> str:
        return "year={}/month={}/day={}".format(*day.split("-"))

    def report(self) -> DataFrame:
        """Events, files and bytes of each day that holds an event."""
        day = F.to_date("day")
        stored = self.files().groupBy(day.alias("event_day")).agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
        events = self.events().groupBy(F.to_date(F.concat_ws("-", "year", "month", "day")).alias("event_day"))
        return events.agg(F.count("*").alias("events")).join(stored, "event_day").select("event_day", "events", "files", "bytes")

    def compact(self, target_bytes: int = TARGET_BYTES) -> DataFrame:
        """Rewrite each day that has more files than its size needs; days already compact stay as they are.

        All days are rewritten in one job, with a task for each new file, and switch together
        when the new version is written. Old files stay where they are, for readers that have
        already begun; they may be removed once the report's days are no longer read from
        them. Returns the files of each rewritten day before and after.
        """
        live = self._live_days()
        chosen = live.where(F.col("loose") & (F.col("files") > F.greatest(F.lit(1), F.ceil(F.col("bytes") / target_bytes)))).collect()
        if not chosen:
            return self.spark.createDataFrame([], REPORT)
        target = self._rewrite(chosen, self.events(), target_bytes)
        before = self.spark.createDataFrame([(x.day, x.files) for x in chosen], "day string, files_before bigint")
        after = _listed(self.spark, target).groupBy("day").agg(F.count("*").alias("files_after"))
        return before.join(after, "day").select(F.to_date("day").alias("event_day"), "files_before", "files_after")

    def remove(self, unwanted: Column, target_bytes: int = TARGET_BYTES) -> int:
        """Remove the events for which `unwanted` is true, and return how many there were.

        Only days that hold such an event are rewritten, and all of them switch together. The
        files they had stay in storage, passed over by readers, until its retention rule takes them.
        """
        unwanted = F.coalesce(unwanted, F.lit(False))
        day = F.concat_ws("-", "year", "month", "day").alias("day")
        found = {x["day"]: x["count"] for x in self.events().where(unwanted).groupBy(day).count().collect()}
        if found:
            chosen = self._live_days().where(F.col("day").isin(*found)).collect()
            self._rewrite(chosen, self.events().where(~unwanted), target_bytes)
        return sum(found.values())

    def _live_days(self) -> DataFrame:
        """Per day: its current files and bytes, whether it has loose files, and their names."""
        return self.files().groupBy("day").agg(
            F.count("*").alias("files"), F.sum("bytes").alias("bytes"), F.bool_or(~F.col("compact")).alias("loose"),
            F.collect_list(F.when(~F.col("compact"), F.col("name"))).alias("names"),
        )

    def _rewrite(self, chosen: list[Row], events: DataFrame, target_bytes: int) -> str:
        """Let the chosen days consist of their rows in `events`, written to the folder that is returned."""
        version, days = self.versions.latest()
        run, slots, plan = uuid.uuid4().hex[:12], 0, []
        for x in chosen:
            count = max(1, ceil(x.bytes / target_bytes))
            plan.append((*x.day.split("-"), slots, count))
            slots += count
        target = f"{self.path}/_compact/days/run={run}"
        (
            with_slots(events, plan).repartitionById(slots, F.col("slot")).sortWithinPartitions("year", "month", "day", "seq")
            .select(*S.ARCHIVE.fieldNames()).write.partitionBy("year", "month", "day").parquet(target)
        )
        written = {x.day for x in _listed(self.spark, target).select("day").distinct().collect()}
        new = {
            x.day: {"run": run if x.day in written else None, "replaced": sorted({*days.get(x.day, {}).get("replaced", []), *x.names})}
            for x in chosen
        }
        self.versions.commit(days | new, after=version)
        return target
