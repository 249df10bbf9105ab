"""Jobs started with command-line options write what the library calls return."""

import pytest
from compare import same_rows, spark_rows

from subscriber_insights.operators import insights
from subscriber_insights.run_job import parser, run
from subscriber_insights.sources import tables


def test_insights_train_and_score(spark, sf001, scratch):
    history = tables.table_path(sf001, "event_archive")

    def start(job, *options):
        common = ["--history", history, "--output", f"{scratch}/{job}", "--serving", f"{scratch}/serving"]
        run(spark, parser().parse_args([job, *common, *options]))

    start("insights")
    volume = spark.read.parquet(f"{scratch}/serving/analytics_event_volume")
    assert same_rows(spark_rows(volume), spark_rows(insights.event_volume(tables.read_history(spark, history))))
    start("train", "--model", f"{scratch}/model", "--segments", "3")
    everyone = spark.read.parquet(f"{scratch}/train")
    assert everyone.select("segment").distinct().count() == 3
    start("score", "--model", f"{scratch}/model", "--cutoff", "1970-01-01T00:00:00Z")
    rescored = spark.read.parquet(f"{scratch}/serving/customer_segment_scores")
    columns = ["customer_id", "segment"]
    assert same_rows(spark_rows(rescored.select(*columns)), spark_rows(everyone.select(*columns)))


def test_a_serving_target_is_required():
    with pytest.raises(SystemExit):
        parser().parse_args(["insights", "--history", "in", "--output", "out"])
