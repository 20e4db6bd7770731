"""Tests for the command-line interface."""

import pytest

from staycast import cli


@pytest.mark.parametrize("job", [None, *cli.JOBS])
def test_help_is_available(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"] if job else ["--help"])
    assert exc_info.value.code == 0
    assert ("data_dir" if job else "build_dataset") in capsys.readouterr().out


def test_list_options_are_passed_to_job(spark, odd_dir, tmp_path):
    cli.main(
        [
            "window_length_sweep",
            odd_dir,
            "--lengths",
            "3",
            "4",
            "--save_as",
            str(tmp_path / "sweep"),
        ]
    )
    assert sorted(
        row.window_length
        for row in spark.read.parquet(str(tmp_path / "sweep")).collect()
    ) == [3, 4]
