"""Taking over an old event archive that doesn't tell in which order its events arrived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .. import schema as S
from ..functions.columns import day_parts, parse_instant
from ..sources import tables
from .platform import in_arrival_order

FIELDS = [x for x in S.EVENT.fields if x.name != "seq"]
STORED = StructType([StructField(x.name, StringType()) if x.name == "event_time" else x for x in FIELDS])


def import_history(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Type and order the JSON lines below `old`, and store them by UTC day of the event at `new`.

    The old folders are read whatever they are called, and stay as they are. `seq` stands in
    for the lost arrival order: it rises with event_time and event_id, and lines that are
    equal in all fields share one. They are counted before sorting, so a line that was
    delivered very often is one row until it is written.
    """
    lines = spark.read.schema(STORED).option("recursiveFileLookup", "true").json(old)
    typed = lines.withColumn("event_time", parse_instant(F.col("event_time")))
    lines = typed.groupBy(*[x.name for x in FIELDS]).agg(F.count("*").alias("copies"))
    ordered = in_arrival_order(lines, ["event_time", "event_id"])
    rows = ordered.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*S.EVENT_COLUMNS, *day_parts(F.col("event_time")))
    rows.write.partitionBy("year", "month", "day").parquet(new)
    return tables.read_history(spark, new)
