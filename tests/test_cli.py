"""Tests for the command-line interface."""

import pytest

from corpusmill import cli
from corpusmill.sources.versions import current_version_path
from tests.support import collect_sorted_rows, word_rows, write_table


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and "--output OUTPUT" in capsys.readouterr().out


def test_job_prints_published_version_path(spark, tmp_path, capsys):
    (tmp_path / "plots.tsv").write_text("0\t1\tThe red fox and the red fox\n1\t\t\n")
    lexicon_path = write_table(tmp_path, "lexicon", word_rows("stop", "the and"))
    output_path = str(tmp_path / "output")
    cli.main(
        [
            "plot-phrases",
            f"--plots={tmp_path}/plots.tsv",
            f"--lexicon={lexicon_path}",
            f"--output={output_path}",
            "--top=1",
        ]
    )

    version_path = capsys.readouterr().out.strip()
    assert version_path == current_version_path(spark, output_path)
    assert collect_sorted_rows(spark.read.parquet(f"{version_path}/ngrams/size=2")) == [
        (1, "red fox", 2)
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{version_path}/word_cloud")) == [
        (1, "fox", 2, 1.0),
        (2, "red", 2, 1.0),
    ]


def test_raw_files_can_be_imported_and_queried(spark, tmp_path):
    (tmp_path / "plots.txt").write_text("7\tA fox met a fox\n")
    import_args = [
        "import",
        "--table=plots",
        f"--source={tmp_path}/plots.txt",
        f"--output={tmp_path}/tables",
    ]
    cli.main(import_args)
    cli.main(
        [
            "query",
            "--name=first_plots",
            f"--tables={tmp_path}/tables",
            f"--output={tmp_path}/out",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(current_version_path(spark, f"{tmp_path}/out"))
    ) == [(0, 0, 7, "A fox met a fox", 5)]
    with pytest.raises(FileExistsError):
        cli.main(import_args)
