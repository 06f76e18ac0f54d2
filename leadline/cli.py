"""Command-line interface: publish the marts, preview a sprint, or run any other job by name."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from leadline.catalog import BATCH_JOBS, STREAM_JOBS
from leadline.configuration import Configuration, open_store
from leadline.plans.extracts import sprint_preview
from leadline.plans.publish import publish_marts
from leadline.session import build_session
from leadline.sources.folder import Folder
from leadline.sources.targets import publish_table
from leadline.sources.workspace import Workspace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        _print_jobs()
        return
    config = _load_configuration(options)
    if config.source is None:
        parser.error("give --source, or a source in the configuration file")
    if options.command == "publish" and config.target is None:
        parser.error("give --target, or a target in the configuration file")

    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("leadline").setLevel(logging.INFO)
    options.run(spark or build_session(f"leadline {options.command}"), config, options)


def _run_publish(
    spark: SparkSession, config: Configuration, options: argparse.Namespace
) -> None:
    tracker = config.to_tracker(spark)
    warehouse = open_store(config.target)
    totals = publish_marts(
        spark, tracker, config.to_settings(), warehouse, options.preview
    )
    totals.show(truncate=False)


def _run_preview(
    spark: SparkSession, config: Configuration, _: argparse.Namespace
) -> None:
    sprint_preview(spark, config.to_tracker(spark), config.to_settings()).show(
        truncate=False
    )


def _run_batch_job(
    spark: SparkSession, config: Configuration, options: argparse.Namespace
) -> None:
    job = BATCH_JOBS[options.job]
    target = None if config.target is None else open_store(config.target)
    available_kwargs = {
        "settings": config.to_settings(),
        "target": target.root if isinstance(target, Folder) else target,
    }
    job_kwargs = {
        name: available_kwargs[name]
        for name in available_kwargs.keys() & inspect.signature(job).parameters
    }
    with Workspace(spark, options.job):
        result = job(spark, config.to_tracker(spark), **job_kwargs)
        if options.save_to is not None:
            result = publish_table(
                result, f"{options.job}_result", open_store(options.save_to)
            )
        result.show(truncate=60)


def _run_stream_job(
    spark: SparkSession, config: Configuration, options: argparse.Namespace
) -> None:
    job = STREAM_JOBS[options.job](
        config.to_tracker(spark), options.folder, config.to_settings()
    )
    job.start(
        job.arrivals(options.inbox, options.max_batch_bytes), options.every
    ).awaitTermination()
    job.result().show(truncate=60)


def _print_jobs() -> None:
    for command, jobs in (("run", BATCH_JOBS), ("stream", STREAM_JOBS)):
        for name, job in jobs.items():
            print(f"{command:<7}{name:<27}{inspect.getdoc(job).splitlines()[0]}")


def _load_configuration(options: argparse.Namespace) -> Configuration:
    """Load the config file and apply CLI overrides. The current time is read once, here, as the default `as_of`."""

    def get_overrides(*names: str) -> dict[str, object]:
        return {
            name: value
            for name in names
            if (value := getattr(options, name)) is not None
        }

    config = Configuration.load(options.config) if options.config else Configuration()
    settings = {
        "as_of": datetime.now(UTC),
        **config.settings,
        **get_overrides("as_of", "project", "sprint"),
    }
    return replace(config, settings=settings, **get_overrides("source", "target"))


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--config", help="a TOML file with settings and connections"
    )
    common_parser.add_argument(
        "--source", help="the folder or JDBC URL of the tracker's tables"
    )
    common_parser.add_argument(
        "--target", help="the folder or JDBC URL for the tables that a job keeps"
    )
    common_parser.add_argument(
        "--as-of", type=_parse_timestamp, help="the run's clock; by default, now"
    )
    common_parser.add_argument("--project", help="the project key")
    common_parser.add_argument("--sprint", help="the sprint's name")

    parser = argparse.ArgumentParser(prog="leadline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe all jobs")

    publish = subparsers.add_parser(
        "publish", parents=[common_parser], help="replace the three marts"
    )
    publish.add_argument(
        "--preview", action="store_true", help="also log the sprint's first rows"
    )
    publish.set_defaults(run=_run_publish)

    preview = subparsers.add_parser(
        "preview", parents=[common_parser], help="show a sprint's first rows"
    )
    preview.set_defaults(run=_run_preview)

    run = subparsers.add_parser("run", parents=[common_parser], help="run a batch job")
    run.add_argument("job", choices=BATCH_JOBS, metavar="JOB")
    run.add_argument(
        "--save-to", help="a folder or JDBC URL for the result, as table JOB_result"
    )
    run.set_defaults(run=_run_batch_job)

    stream = subparsers.add_parser(
        "stream", parents=[common_parser], help="run a streaming job"
    )
    stream.add_argument("job", choices=STREAM_JOBS, metavar="JOB")
    stream.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--folder", required=True, help="the job's checkpoint and tables"
    )
    stream.add_argument(
        "--every", help="an interval such as '1 minute'; else catch up and stop"
    )
    stream.add_argument(
        "--max-batch-bytes", type=int, help="how much of the inbox one batch takes"
    )
    stream.set_defaults(run=_run_stream_job)
    return parser
