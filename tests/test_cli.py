"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from lacuna.cli import main
from lacuna.jobs import discover_jobs


def test_list_prints_job_summaries(capsys):
    main(["list"])
    assert "labelled_taxon_count: Count all taxons" in capsys.readouterr().out


def test_describe_prints_option_defaults(capsys):
    main(["describe", "near_name_pairs"])
    assert 'languages=["en", "es"]\nmin_length=5' in capsys.readouterr().out


def test_catalogue_lists_every_job():
    catalogue = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert set(re.findall(r"\[`(\w+)`\]", catalogue)) == discover_jobs().keys()


def test_run_passes_options_to_job_and_saves_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "links")
    main(
        [
            "run",
            "resolved_link_labels",
            awkward_dir,
            "-o",
            'languages=["de"]',
            "--save",
            output_path,
        ]
    )
    assert {
        row.target_language for row in spark.read.parquet(output_path).collect()
    } == {"de", None}


def test_run_prints_result_without_save_flag(spark, awkward_dir, capsys):
    main(["run", "taxon_population_coverage", awkward_dir, "-o", "as_of=2024-03-01"])
    assert "2024-03-01" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["no_such_job", "data"], "there is no job called no_such_job"),
        (
            ["labelled_taxon_count", "data", "-o", "lang=es"],
            "no option lang; it takes: class_id, language",
        ),
        (["labelled_taxon_count", "data", "-o", "language"], "expected NAME=VALUE"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
    assert message in capsys.readouterr().err
