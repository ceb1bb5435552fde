"""Tests for the command-line interface."""

import pytest

from lowmark.cli import main
from tests.support.workbooks import drop


@pytest.fixture
def lowmark(spark, capsys):
    def run(*arguments) -> str:
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run


def test_invalid_arguments_exit_with_error_message(lowmark, tmp_path, capsys):
    missing_dir_args = ["--levels", tmp_path / "nowhere", "--deliveries", tmp_path]
    for arguments, message in [
        (["reset", "--store", tmp_path], "--yes"),
        (["validate", "--store", tmp_path, *missing_dir_args], "nowhere"),
        (
            ["query", "last_delivery", "--tables", tmp_path, "--threshold", 5],
            "has no threshold",
        ),
    ]:
        with pytest.raises(SystemExit) as exc_info:
            lowmark(*arguments)
        assert exc_info.value.code != 0
        assert message in capsys.readouterr().err


def test_lists_queries_with_descriptions(lowmark):
    lines = lowmark("queries").splitlines()
    assert "daily_run" in [line.split()[0] for line in lines]
    assert all(line.endswith(".") for line in lines)
