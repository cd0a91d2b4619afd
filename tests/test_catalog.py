"""Tests that every built-in query is listed and documented."""

from pathlib import Path

from mutuals import cli
from mutuals.plans.catalog import all_queries


def test_readme_lists_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in all_queries() if f"`{name}`" not in readme] == []


def test_list_command_prints_one_line_per_query(capsys):
    assert cli.main(["list"]) == 0
    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed == {name: query.__doc__ for name, query in all_queries().items()}
