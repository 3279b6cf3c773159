"""Command-line interface. Unlike the job functions, it defaults the run date to today."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from placetally.jobs import Job, find_jobs, open_register, run_job
from placetally.maintenance.current_addresses import CurrentAddresses
from placetally.maintenance.extracts import AddressExtracts
from placetally.maintenance.publishing import AuditedPublisher
from placetally.maintenance.stages import STAGES, StagedRun
from placetally.plans.report import build_report, publish, publish_to_catalog
from placetally.presets import PRESETS
from placetally.session import build_session
from placetally.settings import CHILDREN, AgeRange
from placetally.sources.register import Register
from placetally.streaming import addresses, deaths, geocodes, waits
from placetally.streaming.runner import LiveTable, read_stream

Options = argparse.Namespace
CommandHandler = Callable[[SparkSession, Options], DataFrame]

LIVE_TABLES = (
    "current-addresses",
    "address-intake",
    "death-removals",
    "geocode-quality",
    "population",
    "district-moves",
    "geocode-waits",
)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    result = options.action(build_session(options.master), options)
    if options.save:
        result.write.parquet(options.save)
        result = result.sparkSession.read.parquet(options.save)
    result.show(options.show, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="placetally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    report = _add_command(subparsers, "report", _publish_report)
    _add_register_options(report)
    report.add_argument("--ages", nargs=2, type=int, metavar=("YOUNGEST", "OLDEST"))
    target = report.add_mutually_exclusive_group(required=True)
    target.add_argument("--to", metavar="FOLDER", help="Parquet table to replace")
    target.add_argument("--to-table", metavar="NAME", help="catalog table to replace")
    target.add_argument(
        "--audited", metavar="FOLDER", help="versioned report with its route log"
    )

    stages = _add_command(subparsers, "stages", _run_stages)
    stages.add_argument("mode", choices=["start", "resume"])
    _add_register_options(stages)
    stages.add_argument("--stop-after", choices=list(STAGES))

    load = _add_command(subparsers, "load-extracts", _load_extracts)
    load.add_argument("--inbox", required=True, help="folder of comma-separated files")

    merge = _add_command(subparsers, "merge-addresses", _merge_addresses)
    merge.add_argument(
        "--batch", required=True, help="Parquet file or folder of address rows"
    )

    follow = _add_command(subparsers, "follow", _follow)
    follow.add_argument("live_table", choices=LIVE_TABLES)
    _add_register_options(follow)
    follow.add_argument(
        "--inbox", required=True, help="new files arrive in INBOX/<source table>"
    )
    follow.add_argument(
        "--every", help='e.g. "5 minutes"; without it, catch up and end'
    )
    follow.add_argument("--files-per-batch", type=int)

    for command in (stages, load, merge, follow):
        command.add_argument(
            "--store", required=True, help="folder that the command keeps"
        )

    job_subparsers = subparsers.add_parser(
        "run", help="Run one job by its name."
    ).add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        command = _add_command(
            job_subparsers, name, partial(_run_job, job), job.__doc__
        )
        _add_register_options(command)
        command.add_argument(
            "--to-table", metavar="NAME", help="catalog table to replace"
        )
        for parameter in _job_parameters(job):
            arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=date.fromisoformat if arg_type is date else arg_type,
                default=parameter.default,
            )
    return parser


def _add_command(
    subparsers, name: str, handler: CommandHandler, description: str = ""
) -> argparse.ArgumentParser:
    description = description or handler.__doc__
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(action=handler)
    command.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    command.add_argument(
        "--save", metavar="FOLDER", help="also store the result in a new folder"
    )
    command.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    return command


def _add_register_options(command: argparse.ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group()
    source.add_argument(
        "--data", help="folder of <table>.parquet; without it, the catalog is read"
    )
    source.add_argument(
        "--table", action="append", default=[], metavar="OURS=CATALOG_NAME"
    )
    command.add_argument(
        "--preset", choices=list(PRESETS), help="built-in places, fixes and rules"
    )
    command.add_argument("--run-date", type=date.fromisoformat)


def _resolve_tables(options: Options) -> str | dict[str, str]:
    return options.data or dict(pair.split("=", 1) for pair in options.table)


def _open_register(spark: SparkSession, options: Options) -> Register:
    return open_register(spark, _resolve_tables(options), PRESETS.get(options.preset))


def _job_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return [parameter for parameter in parameters if parameter.name != "run_date"]


def _run_job(job: Job, spark: SparkSession, options: Options) -> DataFrame:
    return run_job(
        spark,
        job.__name__,
        _resolve_tables(options),
        preset=PRESETS.get(options.preset),
        run_date=options.run_date,
        to_table=options.to_table,
        **{
            parameter.name: getattr(options, parameter.name)
            for parameter in _job_parameters(job)
        },
    )


def _publish_report(spark: SparkSession, options: Options) -> DataFrame:
    """Count the cohort by place, sex and age, and overwrite the published report."""
    ages = AgeRange(*options.ages) if options.ages else CHILDREN
    register = _open_register(spark, options)
    if options.audited:
        return AuditedPublisher(spark, options.audited).publish(
            register, options.run_date, ages
        )
    report = build_report(register, options.run_date, ages)
    if options.to:
        return publish(report, options.to)
    return publish_to_catalog(report, options.to_table)


def _run_stages(spark: SparkSession, options: Options) -> DataFrame:
    """Run the report job in checkpointed stages, or resume a stopped run."""
    run = StagedRun(_open_register(spark, options), options.store)
    if options.mode == "start":
        run.start(options.run_date, options.stop_after)
    else:
        run.resume(options.stop_after)
    return run.status()


def _load_extracts(spark: SparkSession, options: Options) -> DataFrame:
    """Load new address history extracts and count quarantined rows by reject reason."""
    extracts = AddressExtracts(spark, options.store)
    extracts.load(options.inbox)
    return extracts.quarantined().groupBy("reject_reason").count()


def _merge_addresses(spark: SparkSession, options: Options) -> DataFrame:
    """Merge a batch into the current addresses table and count rows by outcome."""
    table = CurrentAddresses(spark, options.store)
    version = table.merge(
        Register(spark, lambda _: spark.read.parquet(options.batch)).addresses
    )
    return table.compared_with(version - 1).groupBy("outcome").count()


def _follow(spark: SparkSession, options: Options) -> DataFrame:
    """Stream incoming files into a live table."""
    return _start_live_table(_open_register(spark, options), options).wait()


def _start_live_table(register: Register, options: Options) -> LiveTable:
    def stream(table: str) -> DataFrame:
        return read_stream(
            register.spark, table, f"{options.inbox}/{table}", options.files_per_batch
        )

    kwargs = {"folder": options.store, "every": options.every}
    dated_kwargs = {**kwargs, "run_date": options.run_date}
    match options.live_table:
        case "current-addresses":
            return addresses.track_current_addresses(stream("addresses"), **kwargs)
        case "address-intake":
            return addresses.ingest_addresses(
                stream("addresses"), register.address_rules, **kwargs
            )
        case "death-removals":
            return deaths.track_death_removals(
                stream("mortality"), register.persons, **dated_kwargs
            )
        case "geocode-quality":
            return geocodes.monitor_geocode_quality(
                stream("geocodes"), register, **kwargs
            )
        case "population":
            return geocodes.track_population(
                stream("geocodes"), register, **dated_kwargs
            )
        case "district-moves":
            return geocodes.track_district_moves(
                stream("geocodes"), register, **dated_kwargs
            )
        case _:
            return waits.track_geocode_waits(
                stream("addresses"), stream("geocodes"), **kwargs
            )
