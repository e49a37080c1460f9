"""Tests for the command-line interface."""

import pytest

from shelfscore import cli
from shelfscore.sources.stored import read_table
from tests.small_library import CATALOG
from tests.support import assert_same_rows, data_folder, read_text_files, write_text


def _dump_options(dump_paths, output_dir):
    return [
        "--rating-lines",
        dump_paths[0],
        "--metadata-lines",
        dump_paths[1],
        "--output",
        str(output_dir),
    ]


def test_build_then_search(spark, small_dump, tmp_path, capsys):
    assert cli.main(["build-catalog", *_dump_options(small_dump, tmp_path)]) == 0
    assert_same_rows(read_table(spark, f"{tmp_path}/catalog"), CATALOG)
    current_version_path = (
        capsys.readouterr().out.strip().rpartition("current version: ")[2]
    )
    assert_same_rows(spark.read.parquet(current_version_path), CATALOG)
    search_args = [
        "search-catalog",
        "--catalog",
        f"{tmp_path}/catalog",
        "--output",
        str(tmp_path),
    ]
    assert cli.main([*search_args, "--author", "John", "--rating-min", "4,5"]) == 0
    status, folder = capsys.readouterr().out.strip().split(": ")
    assert (status, read_text_files(folder)) == (
        "ok",
        ['["8",5.0,1,"One Reader","john alder",2004]'],
    )


def test_failures_return_distinct_exit_codes(small_dump, tmp_path, capsys):
    inverted_range = ["--rating-min", "4", "--rating-max", "3"]
    assert (
        cli.main(
            ["books-by-rating", *_dump_options(small_dump, tmp_path), *inverted_range]
        )
        == cli.EXIT_REJECTED_SEARCH
    )
    assert "inverted_range" in capsys.readouterr().err
    malformed_dump = write_text(["not a rating"], tmp_path / "faulty"), small_dump[1]
    assert (
        cli.main(["build-catalog-strict", *_dump_options(malformed_dump, tmp_path)])
        == cli.EXIT_FAULTY_INPUT
    )


def test_runs_report_by_name(spark, tmp_path):
    options = ["--data-dir", data_folder("sf0.001"), "--output", str(tmp_path)]
    assert cli.main(["report", "--name", "weighted_book_ranking", *options]) == 0
    assert read_table(spark, f"{tmp_path}/weighted_book_ranking").count() > 0


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert "--output" in capsys.readouterr().out
