"""Commands for operating a store and running single jobs."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wattfold.jobs import all_jobs
from wattfold.operators.frames import union_by_name
from wattfold.plans.build.marts import register_views
from wattfold.plans.build.user_models import Project, build_project
from wattfold.plans.ingest.history import run_init_raw_store
from wattfold.plans.ingest.landed import ingest_landed_files
from wattfold.plans.ingest.refresh import refresh_sources
from wattfold.session import build_session
from wattfold.settings import LOOKBACK_HOURS, REPORTING_INTERVAL_SECONDS
from wattfold.sources.inputs import read_input, stream_input
from wattfold.sources.landing import city_dimension
from wattfold.sources.schemas import RAW_TABLES
from wattfold.sources.store import Store
from wattfold.streaming.consumer import consume_meter_messages
from wattfold.streaming.runner import AVAILABLE_NOW_TRIGGER, processing_time_trigger
from wattfold.streaming.views import register_live_views

MAX_DISPLAY_ROWS = 40


def init(spark: SparkSession, store: str, data: str | None) -> None:
    """Create the raw tables, and load their history and the cities if a data folder is given."""
    for table in RAW_TABLES:
        Store(spark, store).raw(table).create()
    if data:
        Store(spark, store).raw_named("cities").replace(
            read_input(spark, data, "cities")
        )
        _write_or_show(run_init_raw_store(spark, data, store))


def refresh(
    spark: SparkSession, store: str, data: str | None, landing: str | None, hours: float
) -> None:
    """Ingest the grid pulls and weather answers of a data folder or of a landing folder."""
    target = Store(spark, store)
    if landing:
        known = target.raw_named("cities")
        cities = known.read() if known.exists() else city_dimension(spark)
        _write_or_show(ingest_landed_files(target, landing, cities, hours))
    else:
        _write_or_show(
            union_by_name(
                *(load.counts() for load in refresh_sources(target, data, hours))
            )
        )


def consume(
    spark: SparkSession, store: str, data: str, interval: float, once: bool
) -> None:
    """Append the meter stream to the raw tables."""
    messages = stream_input(spark, data, "meter_messages")
    trigger = AVAILABLE_NOW_TRIGGER if once else processing_time_trigger(interval)
    query = consume_meter_messages(
        Store(spark, store), messages, trigger=trigger, report=print
    )
    query.awaitTermination()


def build(
    spark: SparkSession, store: str, project: str | None, interval: float
) -> None:
    """Check the raw tables and publish the marts that pass. Fails if any is blocked."""
    own_models = (
        Project.load(project, {"interval_seconds": interval}) if project else Project()
    )
    outcomes = build_project(
        Store(spark, store), own_models, interval_seconds=interval
    ).outcomes()
    _write_or_show(outcomes)
    if not outcomes.filter("status = 'blocked'").isEmpty():
        raise SystemExit(
            "failed checks blocked some marts; see the table check_results"
        )


def compact(spark: SparkSession, store: str) -> None:
    """Rewrite each day that several writes have added to as one, clustered by entity."""
    for table in Store(spark, store).tables():
        print(f"{table.path}: {len(table.compact())} days rewritten")


def sql(spark: SparkSession, store: str, query: str, output: str | None) -> None:
    """Query the staging views, the published tables and the results of merges and streams."""
    register_views(Store(spark, store))
    register_live_views(Store(spark, store))
    _write_or_show(spark.sql(query), output)


def run(
    spark: SparkSession, job: str, data: str, store: str | None, output: str | None
) -> None:
    """Run one job on a data folder or, unless it is a stream, on a store given in its place."""
    function = all_jobs()[job]
    writes = "store_dir" in inspect.signature(function).parameters
    _write_or_show(
        function(spark, data, store_dir=store) if writes else function(spark, data),
        output,
    )


def _write_or_show(result: DataFrame, output: str | None = None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattfold", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    folders = {
        "store": "root folder of the store",
        "data": "folder with the input tables as NAME.parquet",
        "landing": "folder with the fetchers' CSV and JSON files",
        "project": "folder with SQL models and checks of your own",
        "output": "new folder for the whole result as Parquet; without it, some rows are shown",
    }

    def command(
        action: Callable, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(action.__name__, help=action.__doc__)
        options.set_defaults(action=action)
        for name in f"{required} {optional}".split():
            options.add_argument(
                f"--{name}", required=name in required, help=folders[name]
            )
        return options

    command(init, "store", "data")
    refreshing = command(refresh, "store")
    origin = refreshing.add_mutually_exclusive_group(required=True)
    for name in ("data", "landing"):
        origin.add_argument(f"--{name}", help=folders[name])
    refreshing.add_argument(
        "--hours",
        type=float,
        default=LOOKBACK_HOURS,
        help="hours to keep of each grid pull",
    )
    consuming = command(consume, "store data")
    consuming.add_argument(
        "--interval",
        type=float,
        default=REPORTING_INTERVAL_SECONDS,
        help="seconds per batch",
    )
    consuming.add_argument(
        "--once", action="store_true", help="stop when nothing is left"
    )
    command(build, "store", "project").add_argument(
        "--interval",
        type=float,
        default=REPORTING_INTERVAL_SECONDS,
        help="seconds per reading",
    )
    command(compact, "store")
    command(sql, "store", "output").add_argument("query")

    jobs = all_jobs()
    running = command(run, "data", "store output")
    running.add_argument("job", choices=jobs, metavar="JOB")
    running.formatter_class = argparse.RawDescriptionHelpFormatter
    running.epilog = "\n".join(f"{name}: {job.__doc__}" for name, job in jobs.items())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that `argv`, by default the command line, names."""
    arguments = vars(_build_parser().parse_args(argv))
    action = arguments.pop("action")
    action(SparkSession.getActiveSession() or build_session(), **arguments)
