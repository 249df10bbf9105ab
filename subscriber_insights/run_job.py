"""Start a scheduled job from the command line, with its paths and targets as options."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from subscriber_insights import schema as S
from subscriber_insights.operators import segmentation, validation
from subscriber_insights.plans import jobs
from subscriber_insights.plans.erasure import erase_customers
from subscriber_insights.plans.platform import run_platform
from subscriber_insights.session import accept_repeated_json_keys, use_utc
from subscriber_insights.sources import tables
from subscriber_insights.sources.archive import DailyArchive
from subscriber_insights.sources.serving_database import ServingDatabase
from subscriber_insights.sources.versions import PartedTables
from subscriber_insights.streaming import jobs as streams
from subscriber_insights.streaming.sources import table_stream, topic_messages


def parser() -> argparse.ArgumentParser:
    main = argparse.ArgumentParser(prog="run_job", description=__doc__)
    commands = main.add_subparsers(dest="job", required=True)

    def command(name: str, about: str) -> argparse.ArgumentParser:
        job = commands.add_parser(name, help=about, description=about)
        job.add_argument("--output", required=True, help="folder for the results")
        return job

    batch = [
        command("insights", "Event volume, payment failure rate and usage by service."),
        command("train", "Fit the customer segments, save the model and score every customer."),
        command("score", "Score customers from events after a cutoff with a saved model."),
        command("risk", "Learn which payments fail, save the model and rate every customer; the output folder must be new."),
    ]
    for job in batch:
        job.add_argument("--history", required=True, help="event archive")
        job.add_argument("--format", default="parquet", choices=["parquet", "json"], help="format of the archive")
        target = job.add_mutually_exclusive_group(required=True)
        target.add_argument("--jdbc-url", help="database for the serving tables")
        target.add_argument("--serving", help="folder for the serving tables, instead of a database")
    for job in batch[1:]:
        job.add_argument("--model", required=True, help="folder of the saved model")
    batch[1].add_argument("--segments", type=int, default=4)
    batch[2].add_argument("--cutoff", required=True, help="ISO-8601 instant; later events count")
    batch[3].add_argument("--cutoff", required=True, help="ISO-8601 instant; later payments test the model")

    platform = command("platform", "Turn an activity feed into events, and derive state, insights and segments from them.")
    platform.add_argument("--activity", required=True, help="activity feed")
    platform.add_argument("--customers", required=True, help="customer master")
    platform.add_argument("--centres", required=True, help="table of segment centres")
    platform.add_argument("--brokers", help="publish events to these brokers instead of a folder")
    platform.add_argument("--topic", default="telecom-events")
    target = platform.add_mutually_exclusive_group(required=True)
    target.add_argument("--jdbc-url", help="database for the serving tables")
    target.add_argument("--serving", help="folder for the serving tables, instead of a database")

    compact = commands.add_parser("compact", help="Rewrite the many small files of each archived day into few.")
    compact.add_argument("--archive", required=True, help="daily event archive")
    compact.add_argument("--target-mb", type=int, default=256, help="size of the new files")

    erase = commands.add_parser("erase", help="Remove customers from the archive, the stored tables and the serving tables.")
    erase.add_argument("--archive", required=True, help="daily event archive")
    erase.add_argument("--tables", required=True, help="folder of the stored tables")
    erase.add_argument("--customers", required=True, type=int, nargs="+", help="customer ids")
    target = erase.add_mutually_exclusive_group(required=True)
    target.add_argument("--jdbc-url", help="database with the serving tables")
    target.add_argument("--serving", help="folder with the serving tables, instead of a database")

    streams = [
        command("operations", "Keep customer summaries and alerts current from a message topic."),
        command("ingest", "Validate, publish, archive and quarantine raw messages as they arrive."),
    ]
    for job in streams:
        source = job.add_mutually_exclusive_group(required=True)
        source.add_argument("--brokers", help="brokers of the topic to read")
        source.add_argument("--messages", help="folder of message files to read instead of a topic")
        job.add_argument("--topic", default="telecom-events")
        job.add_argument("--interval", default="1 minute", help="time between triggers")
        job.add_argument("--max-messages", type=int, default=1_000_000, help="messages per trigger at most")
        job.add_argument("--once", action="store_true", help="read what is there and stop")
    streams[0].add_argument("--jdbc-url", help="keep the tables in this database instead of the output folder")
    streams[0].add_argument("--jdbc-driver", help="driver class of the database")
    return main


def options(arguments: list[str] | None = None) -> argparse.Namespace:
    """The parsed command line; a database for operations needs its driver."""
    main = parser()
    args = main.parse_args(arguments)
    if args.job == "operations" and args.jdbc_url and not args.jdbc_driver:
        main.error("--jdbc-url needs --jdbc-driver")
    return args


def messages_of(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.messages:
        return table_stream(spark, args.messages, S.MESSAGE)
    return topic_messages(spark, args.brokers, args.topic, args.max_messages)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    use_utc(spark)
    if args.job in ("operations", "ingest"):
        accept_repeated_json_keys(spark)
        messages = messages_of(spark, args)
        if args.job == "ingest":
            streams.run_ingest(messages, args.output, available_now=args.once, interval=args.interval)
            if not args.once:
                spark.streams.awaitAnyTermination()
            return
        events = validation.ingest_events(messages).drop("key")
        if args.jdbc_url:
            database = ServingDatabase(spark, args.jdbc_url, {"driver": args.jdbc_driver})
            streams.operations_to_database(events, database, f"{args.output}/checkpoint", args.once, args.interval).awaitTermination()
            return
        job = streams.Operations(args.output)
        if args.once:
            job.run(events)
        else:
            job.keep_running(events, args.interval)
        return
    if args.job == "compact":
        DailyArchive(spark, args.archive).compact(args.target_mb * 1024 * 1024).show(1000, truncate=False)
        return
    if args.job == "erase":
        serving = jobs.Serving(jdbc_url=args.jdbc_url, root=args.serving)
        archive, store = DailyArchive(spark, args.archive), PartedTables(spark, args.tables)
        erase_customers(archive, store, serving, args.customers).show(truncate=False)
        return
    if args.job == "platform":
        centres = segmentation.load_centres(tables.read_centroids(spark, args.centres))
        activity, master = tables.read_activity(spark, args.activity), tables.read_customer_master(spark, args.customers)
        serving = jobs.Serving(jdbc_url=args.jdbc_url, root=args.serving)
        run_platform(spark, activity, master, centres, args.output, serving, brokers=args.brokers, topic=args.topic)
        return
    history = tables.read_history(spark, args.history, args.format)
    serving = jobs.Serving(jdbc_url=args.jdbc_url, root=args.serving)
    if args.job == "insights":
        jobs.batch_insights(spark, history, args.output, serving)
    elif args.job == "train":
        jobs.train_segmenter(spark, history, args.model, args.output, serving, k=args.segments)
    elif args.job == "risk":
        jobs.predict_failed_payments(history, args.model, args.output, serving, cutoff=args.cutoff)
    else:
        centres = segmentation.saved_model_centres(args.model)
        jobs.score_new_activity(spark, history, centres, args.output, serving, cutoff=args.cutoff)


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), options())
