"""Command-line interface. Run with ``python -m hearthcast COMMAND`` or through ``spark-submit``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from pathlib import PurePosixPath
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from hearthcast import plans
from hearthcast.functions.times import HOUR_MS
from hearthcast.models.fitting import DEFAULT_SETTINGS, ForestSettings
from hearthcast.models.forest import Forest
from hearthcast.models.scoring import score
from hearthcast.models.training import train_on_table
from hearthcast.operators.columns import with_clean_names
from hearthcast.plans.deployment import Service
from hearthcast.plans.pricing import price_files
from hearthcast.plans.publishing import (
    requests_from_district_csv,
    requests_from_house_csv,
)
from hearthcast.plans.training import train_on_csv
from hearthcast.profiles import DISTRICT, HOUSE
from hearthcast.sources.csv_files import read_csv, read_lines, stage_lines
from hearthcast.sources.model_files import load_first_model
from hearthcast.sources.model_store import ModelStore
from hearthcast.sources.retention import RetainedTopic
from hearthcast.sources.topics import (
    EARLIEST,
    LATEST,
    DEFAULT_PARTITIONS,
    FolderTopic,
    open_topic,
)
from hearthcast.streaming.consumers import ConsumerGroup
from hearthcast.streaming.launches import GRACE_SECONDS, Launches, Status
from hearthcast.streaming.monitors import Dashboard, ErrorMonitor
from hearthcast.streaming.runs import Schedule
from hearthcast.streaming.scorer import Scorer, with_errors, with_prices

log = logging.getLogger("hearthcast")

PROFILES = {profile.store: profile for profile in (HOUSE, DISTRICT)}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in :mod:`hearthcast.plans` that take ``spark`` and ``data_dir`` first."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                jobs_by_name[name] = function
    return jobs_by_name


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = jobs()[args.job]
    output_kwargs = (
        {"out_dir": args.out} if "out_dir" in inspect.signature(job).parameters else {}
    )
    result = job(spark, args.tables, **output_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _read_input_lines(spark: SparkSession, path: str, folder: str | None) -> DataFrame:
    lines = read_lines(spark, path)
    return lines if folder is None else lines.filter(col("folder") == folder)


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    stage_lines(_read_input_lines(spark, args.source, args.folder), args.target).show(
        truncate=40
    )


def _build_service(spark: SparkSession, args: argparse.Namespace) -> Service:
    profile = PROFILES.get(args.kind or args.store, HOUSE)
    return Service(
        ModelStore(spark, args.root, args.tables),
        replace(profile, store=args.store or profile.store),
    )


def _price_files(spark: SparkSession, args: argparse.Namespace) -> None:
    price_files(
        _read_input_lines(spark, args.source, args.folder),
        ModelStore(spark, args.root, args.tables),
        args.output,
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = ForestSettings(args.trees, args.depth, args.seed)
    if args.root:
        if not args.csv:
            raise ValueError("A version for a store is trained on --csv files.")
        _build_service(spark, args).release(
            _read_input_lines(spark, args.csv, args.folder), settings
        )
    elif args.table:
        train_on_table(spark.read.parquet(args.table), args.model, args.key, settings)
    else:
        train_on_csv(
            _read_input_lines(spark, args.csv, args.folder), args.model, settings
        ).show(truncate=False)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    to_requests = (
        requests_from_house_csv
        if args.kind == HOUSE.store
        else requests_from_district_csv
    )
    requests = to_requests(
        _read_input_lines(spark, args.source, args.folder), args.limit
    )
    open_topic(spark, args.topic).append(requests, sequence="id")
    log.info("Published %d requests", requests.count())


def _model(spark: SparkSession, args: argparse.Namespace) -> Forest:
    model = load_first_model(spark, args.model)
    if args.inputs in PROFILES:
        return model.renamed(PROFILES[args.inputs].wire_fields)
    return model.renamed(args.inputs.split(",")) if args.inputs else model


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    input_df = (
        spark.read.parquet(args.table) if args.table else read_csv(spark, args.csv)
    )
    scored_df = score(with_clean_names(input_df), _model(spark, args))
    observation = Observation()
    counts = count("*").alias("rows"), count("prediction").alias("priced")
    scored_df.observe(observation, *counts).write.parquet(args.output)
    log.info("Priced %(priced)d of %(rows)d rows", observation.get)


def _build_schedule(args: argparse.Namespace) -> Schedule:
    return Schedule(follow=args.follow, seconds=args.seconds, max_messages=args.batch)


def _build_scorer(spark: SparkSession, args: argparse.Namespace) -> Scorer:
    return Scorer(
        spark,
        open_topic(spark, args.input),
        open_topic(spark, args.output),
        args.progress,
        args.start,
    )


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    build_replies = (with_errors if args.labelled else with_prices)(_model(spark, args))
    _build_scorer(spark, args).run(build_replies, _build_schedule(args), args.console)


def _launch(spark: SparkSession, args: argparse.Namespace) -> None:
    _build_service(spark, args).launch(
        _build_scorer(spark, args), _build_schedule(args), args.release
    )


def _print_status(status: Status | None) -> None:
    print(json.dumps(asdict(status)) if status else "No scorer is running.")


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    _print_status(Launches(spark, args.progress).status())


def _stop(spark: SparkSession, args: argparse.Namespace) -> None:
    _print_status(Launches(spark, args.progress).stop(args.grace))


def _create_topic(spark: SparkSession, args: argparse.Namespace) -> None:
    topic = FolderTopic(spark, args.topic)
    log.info(
        "Created %s" if topic.create(args.partitions) else "%s is already there",
        args.topic,
    )
    topic.offset_ranges().show()


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    topic = RetainedTopic(spark, args.topic)
    topic.expire(retention_ms=round(args.hours * HOUR_MS)).drop("n_lost").show()
    for row in topic.expired_files().toLocalIterator():
        print(f"{topic.path}/{row.file}")


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    topic = open_topic(spark, args.input)
    monitor = args.monitor(spark, args.progress)
    if args.group:
        if not args.commits:
            raise ValueError("--group needs --commits.")
        topic_name = args.topic_name or PurePosixPath(
            urlsplit(args.input).path
        ).name.removesuffix(".parquet")
        group = ConsumerGroup(
            monitor,
            topic,
            spark.read.parquet(args.commits),
            args.group,
            topic_name,
            args.start,
        )
        group.resume(_build_schedule(args))
    else:
        monitor.run(
            _build_schedule(args).stream(topic, args.progress, args.start),
            schedule=_build_schedule(args),
        )


def _add_data_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--csv", help="CSV files with a header")
    source_group.add_argument("--table", help="a Parquet table")


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--model",
        nargs="+",
        required=True,
        help="model folders; the first complete one is used",
    )
    parser.add_argument(
        "--inputs",
        help="other names for the model's inputs, in its order: a list with commas, 'house' or 'district'",
    )


def _add_stream_options(
    parser: argparse.ArgumentParser, default_start: str, has_output: bool = True
) -> None:
    parser.add_argument(
        "--input", required=True, help="a topic: a folder, or kafka://host:port/name"
    )
    if has_output:
        parser.add_argument("--output", required=True, help="the topic for the replies")
    parser.add_argument(
        "--progress",
        required=True,
        help="shared folder for the stream's progress and state",
    )
    parser.add_argument(
        "--start",
        choices=[EARLIEST, LATEST],
        default=default_start,
        help="where the first run starts",
    )
    parser.add_argument(
        "--follow", action="store_true", help="keep waiting for new messages"
    )
    parser.add_argument("--seconds", type=float, help="stop cleanly after this long")
    parser.add_argument(
        "--batch", type=int, help="at most about this many messages in a micro-batch"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hearthcast", description="Train, serve and monitor house-price models."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable | None, summary: str, **defaults: object
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.set_defaults(action=action, **defaults)
        return command_parser

    add_command("jobs", None, "List the jobs that 'run' knows.")

    run = add_command("run", _run_job, "Run one job on a folder of tables.")
    run.add_argument("job", choices=sorted(jobs()), metavar="JOB")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", help="folder for the job's outputs and progress")
    run.add_argument(
        "--save", help="write the result here as Parquet instead of showing it"
    )

    stage = add_command(
        "stage", _stage, "Copy CSV files to shared storage and verify them."
    )
    stage.add_argument("--source", required=True)
    stage.add_argument("--target", required=True)

    train = add_command("train", _train, "Fit, evaluate and save a forest.")
    _add_data_options(train)
    target_group = train.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--model", help="where to save the model")
    target_group.add_argument(
        "--root",
        help="instead, save it as the next version of a store in this folder, and make it current",
    )
    train.add_argument("--key", help="with --table: an id column, which is no feature")
    train.add_argument("--trees", type=int, default=DEFAULT_SETTINGS.num_trees)
    train.add_argument("--depth", type=int, default=DEFAULT_SETTINGS.max_depth)
    train.add_argument("--seed", type=int, default=DEFAULT_SETTINGS.seed)

    publish = add_command(
        "publish", _publish, "Publish the rows of CSV files as requests, in file order."
    )
    publish.add_argument("--source", required=True)
    publish.add_argument("--topic", required=True)
    publish.add_argument(
        "--kind",
        choices=PROFILES,
        default=DISTRICT.store,
        help="only districts carry id and price",
    )
    publish.add_argument(
        "--limit", type=int, help="send only the first records; 0 means all"
    )

    price = add_command(
        "price-files", _price_files, "Give CSV files back with a price on every line."
    )
    price.add_argument("--source", required=True)
    price.add_argument("--root", help="the folder that holds the stores")
    price.add_argument("--output", required=True)

    for subparser in (stage, train, publish, price):
        subparser.add_argument(
            "--folder", help="use only the CSV files in the folder of this name"
        )

    batch_score = add_command("score", _score, "Score a table and write it as Parquet.")
    _add_data_options(batch_score)
    _add_model_options(batch_score)
    batch_score.add_argument("--output", required=True)

    serve = add_command("serve", _serve, "Score a request topic with a model.")
    _add_model_options(serve)
    _add_stream_options(serve, EARLIEST)
    serve.add_argument(
        "--labelled",
        action="store_true",
        help="reply with the errors against actual_price",
    )
    serve.add_argument("--console", action="store_true", help="also print the replies")

    launch = add_command(
        "launch",
        _launch,
        "Score a request topic with the model that a store should serve.",
    )
    launch.add_argument(
        "--root", required=True, help="the folder that holds the stores"
    )
    launch.add_argument(
        "--release", help="serve this model instead, such as house/models/version_10"
    )
    _add_stream_options(launch, EARLIEST)

    status = add_command(
        "status",
        _status,
        "Tell which scorer runs on a progress folder, and how far it has come.",
    )
    stop = add_command(
        "stop", _stop, "Stop the scorer of a progress folder, wherever it runs."
    )
    stop.add_argument(
        "--grace",
        type=float,
        default=GRACE_SECONDS,
        help="seconds until the stop is forced",
    )
    for subparser in (status, stop):
        subparser.add_argument("--progress", required=True)

    create = add_command(
        "create-topic",
        _create_topic,
        "Set up a folder topic unless it exists, and show its offsets.",
    )
    create.add_argument("--partitions", type=int, default=DEFAULT_PARTITIONS)
    expire = add_command(
        "expire",
        _expire,
        "Expire a folder topic's old messages, and list the files that may go.",
    )
    expire.add_argument(
        "--hours",
        type=float,
        default=24,
        help="keep what is this close to the newest message",
    )
    for subparser in (create, expire):
        subparser.add_argument("--topic", required=True)

    for subparser in (train, launch, price):
        subparser.add_argument(
            "--tables",
            help="folder of the catalog tables, if models are listed there too",
        )
    for subparser in (train, launch):
        subparser.add_argument(
            "--kind",
            choices=PROFILES,
            help="whose requests it answers; by default as the store",
        )
        subparser.add_argument(
            "--store", help="the store's name; by default the kind, else 'house'"
        )

    dashboard = add_command(
        "dashboard",
        _watch,
        "Keep the price summary and feed current.",
        monitor=Dashboard,
    )
    _add_stream_options(dashboard, LATEST, has_output=False)
    monitor = add_command(
        "monitor",
        _watch,
        "Keep the error metrics and chart data current.",
        monitor=ErrorMonitor,
    )
    _add_stream_options(monitor, EARLIEST, has_output=False)
    for subparser in (dashboard, monitor):
        subparser.add_argument(
            "--group",
            help="start from this consumer group's commits; --start rules other partitions",
        )
        subparser.add_argument(
            "--commits",
            help="the Parquet table of commits; new ones go to the progress folder",
        )
        subparser.add_argument(
            "--topic-name",
            help="the topic's name in the commits; by default that of --input",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status, which is 1 if any step failed."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(
            SparkSession.builder.appName(f"hearthcast {args.command}").getOrCreate(),
            args,
        )
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0
