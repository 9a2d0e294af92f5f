"""Command-line interface. Each command's arguments are derived from its function's signature."""

import argparse
import datetime
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

import adprism
from adprism.jobs import (
    audience,
    forecasting,
    harvest,
    history,
    holdout,
    publishing,
    quality,
    ranking,
    refits,
    scoring,
    sync,
    validation,
)
from adprism.plans.catalog import QUERIES
from adprism.session import build_session
from adprism.sources.tables import stage_table
from adprism.streaming import downloads
from adprism.streaming import harvest as harvest_streams
from adprism.streaming import panel as panel_streams
from adprism.streaming import totals as total_streams


def query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a named query on a directory of raw tables, optionally saving the result as a table."""
    if name not in QUERIES:
        raise SystemExit(f"no query is called {name}; the command `queries` lists them")
    result = QUERIES[name](spark, data_dir)
    return stage_table(result, output_dir, name) if output_dir else result


COMMANDS = (
    history.extract_ad_daily,
    history.extract_attributed_orders,
    history.extract_from_database,
    sync.sync_monthly_facts,
    quality.repair_ad_days,
    history.build_ads_master,
    quality.reconcile_ad_orders,
    harvest.append_ad_files,
    harvest.pending_creative_batches,
    harvest.next_creative_batch,
    harvest.append_creative_files,
    harvest.plan_creative_harvest,
    history.build_ads_with_copy,
    history.build_copy_table,
    history.rebuild_copy_history,
    publishing.publish_history,
    publishing.history_version,
    publishing.compare_history_versions,
    forecasting.forecast_launch_returns,
    ranking.backtest_copy_ranker,
    holdout.explain_copy_ranker,
    holdout.holdout_within_offering_win_rate,
    holdout.backtest_draft_verdicts,
    ranking.train_copy_ranker,
    ranking.export_blind_pairs,
    validation.validate_panel_against_model,
    validation.validate_vote_files,
    validation.recalibrate_persona_panel,
    audience.discover_buyer_segments,
    audience.place_new_buyers,
    audience.profile_discovered_segments,
    audience.learned_segment_personas,
    refits.track_segments_across_refits,
    audience.audit_segments,
    audience.forecast_segment_drift,
    scoring.score_drafts_with_model,
    scoring.judge_copy_drafts,
    scoring.pick_drafts_by_segment,
    downloads.start_downloads,
    downloads.trace_downloads,
    harvest_streams.start_ad_map,
    harvest_streams.start_creative_backlog,
    total_streams.start_ad_totals,
    total_streams.start_buyer_totals,
    panel_streams.start_vote_tallies,
    panel_streams.start_draft_scores,
    panel_streams.start_group_leaders,
    query,
)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adprism", description=adprism.__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for function in COMMANDS:
        name = function.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(function),
            description=inspect.getdoc(function),
        )
        subparser.set_defaults(function=function)
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        function=None
    )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
        return
    kwargs_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        int: {"type": int},
        datetime.date: {"type": datetime.date.fromisoformat},
    }
    value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    option = f"--{parameter.name.replace('_', '-')}"
    type_kwargs = kwargs_by_type.get(value_type, {})
    parser.add_argument(
        option, default=parameter.default, help="default: %(default)s", **type_kwargs
    )


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    function = arguments.pop("function")
    if function is None:
        for name, named_query in QUERIES.items():
            print(f"{name}: {_get_docstring_summary(named_query)}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(adprism.__name__).setLevel(logging.INFO)
    match function(build_session(), **arguments):
        case DataFrame() as result_df:
            result_df.show(truncate=40)
        case dict() as result_dict:
            print(json.dumps(result_dict))
        case StreamingQuery() as stream:
            stream.awaitTermination()
