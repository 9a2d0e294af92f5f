import datetime

import pytest

from adprism import cli
from adprism.jobs.history import rebuild_copy_history
from tests.support import read_table


def test_options_are_derived_from_function_signature():
    args = cli.build_parser().parse_args(
        ["rebuild-copy-history", "raw", "out", "--no-resume"]
    )
    assert vars(args) == {
        "function": rebuild_copy_history,
        "data_dir": "raw",
        "output_dir": "out",
        "resume": False,
    }
    assert (
        cli.build_parser()
        .parse_args(["export-blind-pairs", "in", "out", "--count", "7"])
        .count
        == 7
    )
    publish_args = cli.build_parser().parse_args(
        ["publish-history", "raw", "out", "--as-of", "2026-07-04"]
    )
    assert publish_args.as_of == datetime.date(2026, 7, 4)
    assert (
        cli.build_parser()
        .parse_args(["history-version", "out", "--number", "2"])
        .number
        == 2
    )


def test_queries_command_lists_names_and_descriptions(capsys):
    cli.main(["queries"])
    assert (
        "offering_breakdown: The ten offering types with the most spend.\n"
        in capsys.readouterr().out
    )


def test_query_command_prints_and_writes_result(spark, awkward_dir, folder, capsys):
    cli.main(["query", "copy_coverage", awkward_dir, "--output-dir", folder])
    assert "reliable" in capsys.readouterr().out
    assert read_table(spark, folder, "copy_coverage").count() == 2
    with pytest.raises(SystemExit, match="no query is called"):
        cli.main(["query", "unheard_of", awkward_dir])
