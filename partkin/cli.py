"""Command-line interface: one subcommand per job, plus ``query`` for the predefined queries."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import SparkSession

from partkin.jobs import (
    audience,
    catalog,
    direct,
    files,
    groups,
    models,
    stores,
    studies,
    two_hop,
)
from partkin.queries import Query, discover_queries
from partkin.session import get_session
from partkin.sources.named import write_named_table
from partkin.sources.results import Report, finish, require_new_output
from partkin.streaming import follow_ups, links, searches, sessions, spikes

JOBS = (
    catalog.extract_catalog,
    direct.label_direct_pairs,
    direct.label_direct_pairs_from_groups,
    direct.drop_categories,
    direct.attach_first_manufacturer,
    direct.attach_second_manufacturer,
    two_hop.two_hop_pairs,
    two_hop.label_two_hop_pairs,
    studies.direct_study,
    studies.two_hop_study,
    groups.parse_equivalence_groups,
    groups.expand_equivalence_groups,
    audience.unique_users_per_part,
    audience.unique_users_without_robots,
    audience.build_related_parts,
    files.load_related_lines,
    files.export_search_log,
    files.recompress_text,
    models.train_equivalence_model,
    models.score_pairs,
    models.predict_missing_classes,
    models.recommend_parts,
    stores.start_link_summary,
    stores.upsert_links,
    stores.start_catalog,
    stores.merge_catalog_export,
    stores.load_search_batch,
    stores.start_labels,
    stores.relabel_from_groups,
    stores.start_study,
    stores.refresh_study_links,
    stores.refresh_study_catalog,
    stores.export_store,
    searches.ingest_searches,
    searches.count_unique_users,
    searches.publish_hourly_demand,
    sessions.track_sessions,
    follow_ups.detect_follow_ups,
    spikes.alert_on_spikes,
    spikes.close_open_days,
    links.label_arriving_links,
    links.announce_two_hop_pairs,
)

_NUMBER_TYPES = {"int": int, "int | None": int, "float": float}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="partkin", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        _add_subcommand(subparsers.add_parser, job).set_defaults(job=job)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query and write it as Parquet."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for function in discover_queries().values():
        command = _add_subcommand(query_subparsers.add_parser, function)
        command.add_argument("output")
        command.set_defaults(job=_write_query, query=function)
    return parser


def _add_subcommand(
    add_parser: Callable[..., argparse.ArgumentParser], function: Callable[..., object]
) -> argparse.ArgumentParser:
    """Add a subcommand with the function's paths as positionals and its keywords as options."""
    description = inspect.getdoc(function)
    name = function.__name__.replace("_", "-")
    command = add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        option = f"--{parameter.name.replace('_', '-')}"
        arg_type = _NUMBER_TYPES.get(parameter.annotation, str)
        if parameter.kind is not parameter.KEYWORD_ONLY:
            command.add_argument(parameter.name)
        elif parameter.annotation == "bool":
            command.add_argument(option, action="store_true")
        elif parameter.default is parameter.empty:
            command.add_argument(option, type=arg_type, required=True)
        else:
            default = parameter.default
            command.add_argument(
                option, type=arg_type, default=default, help=f"default: {default}"
            )
    return command


def _write_query(
    spark: SparkSession, query: Query, data_dir: str, output: str, **settings: object
) -> Report:
    require_new_output(spark, output)
    return finish(
        spark,
        output,
        rows=write_named_table(query(spark, data_dir, **settings), output),
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and print its report as JSON."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    try:
        report = job(spark or get_session(), **arguments)
    except (
        ValueError,
        FileExistsError,
        FileNotFoundError,
        SparkRuntimeException,
    ) as error:
        print(f"partkin: error: {error}", file=sys.stderr)
        return 2
    print(json.dumps(report))
    return 0
