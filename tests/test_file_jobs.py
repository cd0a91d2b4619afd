"""Tests for readers, writers and jobs using text files on disk."""

import gzip
from pathlib import Path

import pytest

from mutuals import (
    MalformedLineError,
    cli,
    links_of,
    read_friend_file,
    read_profile_file,
    recommend_from_files,
)
from mutuals.jobs import files
from mutuals.sources import text
from tests.support import awkward
from tests.support.frames import frame, links_frame, rows_of, settings

FRIENDS = "1 2, 3\n2 4\n3 4, 5\n"
PROFILES = "1 0, 30, 1, 0\n4 1, 35, 2, 0\n"


@pytest.fixture
def file_with(tmp_path):
    def write(content, name="friends.txt"):
        (tmp_path / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
        return str(tmp_path / name)

    return write


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def read_output_lines(*folders):
    parts = (part for folder in folders for part in Path(folder).glob("part-*"))
    return sorted(line for part in parts for line in part.read_text().splitlines())


def test_friend_reader_accepts_format_variations(spark, file_with):
    path = file_with("1 2,3\r\n-1 +2\n\n \t\n7\n8 \t\n009  3 ,\t03,9")
    expected = [(-1, [2]), (1, [2, 3]), (7, []), (8, []), (9, [3, 3, 9])]
    assert rows_of(read_friend_file(spark, path)) == expected


def test_profile_reader_accepts_format_variations(spark, file_with):
    path = file_with("1 0, 18, 0, 0, extra\n\n2 0,-18,0,\t+1 \n")
    assert rows_of(read_profile_file(spark, path)) == [
        (1, 0, 18, 0, 0),
        (2, 0, -18, 0, 1),
    ]


@pytest.mark.parametrize(
    "parse, lines",
    [
        (text.parse_friend_lines, awkward.MALFORMED_FRIEND_LINES),
        (text.parse_profile_lines, awkward.MALFORMED_PROFILE_LINES),
    ],
)
def test_flags_malformed_lines(spark, parse, lines):
    parsed = parse(frame(spark, text.LINE_SCHEMA, [(line,) for line in lines]))
    assert dict(rows_of(parsed.select("line_text", "malformed"))) == dict.fromkeys(
        lines, True
    )


def test_reads_long_gzipped_line_without_truncation(spark, file_with):
    friends = list(range(200_000))
    path = file_with(
        gzip.compress(f"1 {', '.join(map(str, friends))}".encode()), "friends.gz"
    )
    assert rows_of(read_friend_file(spark, path)) == [(1, friends)]


@pytest.mark.parametrize(
    "score, give_profiles, line",
    [(True, True, "1 4, 0.3"), (True, False, "1 4"), (False, True, "1 4")],
)
def test_scoring_requires_flag_and_profiles(
    spark, file_with, output, score, give_profiles, line
):
    profiles_path = file_with(PROFILES, "profiles.txt") if give_profiles else None
    results = recommend_from_files(
        spark, file_with(FRIENDS), output, profiles_path=profiles_path, score=score
    )
    assert read_output_lines(*results.live_folders()) == [line]


def test_rerun_after_interrupted_write_replaces_results_and_rejects(
    spark, file_with, output
):
    rejects = text.text_table(spark, f"{output}/{files.REJECTED_FRIEND_LINES}")
    results = recommend_from_files(spark, file_with(FRIENDS + "6 x\n"), output, n=None)
    # Simulate the partial output of an interrupted write.
    partial_dir = Path(results.path, "000002-full")
    partial_dir.mkdir()
    (partial_dir / "part-00000.txt").write_text("9 9\n")
    assert (rows_of(results.read()), rows_of(rejects.read())) == (
        [("1 4",), ("1 5",)],
        [("6 x",)],
    )

    recommend_from_files(spark, file_with(FRIENDS), output)
    assert (rows_of(results.read()), rows_of(rejects.read())) == ([("1 4",)], [])


def test_strict_mode_reports_malformed_line_and_writes_nothing(
    spark, file_with, output
):
    profiles_path = file_with(PROFILES + "5 0, 18\n", "profiles.txt")
    with pytest.raises(MalformedLineError, match="'5 0, 18'"):
        recommend_from_files(
            spark,
            file_with(FRIENDS),
            output,
            profiles_path=profiles_path,
            score=True,
            strict=True,
        )
    assert not Path(output).exists()


@pytest.mark.parametrize("split_long_lists", [False, True])
def test_exported_files_round_trip(spark, output, tiny_slices, split_long_lists):
    links = links_frame(spark, {-1: range(100), 2: [awkward.LARGEST]})
    complete = (1, 0, -5, 3, 2)
    incomplete = (2, 0, None, 3, 2)
    profiles = frame(spark, "profiles", [complete, incomplete])
    exported = files.export_files(links, profiles, output, split_long_lists)

    lists = read_friend_file(spark, *exported.friends.live_folders())
    assert rows_of(links_of(lists)) == rows_of(links)
    assert (lists.count() > 2) == split_long_lists
    assert rows_of(read_profile_file(spark, *exported.profiles.live_folders())) == [
        complete
    ]
    assert rows_of(spark.read.parquet(f"{output}/incomplete_profiles/*")) == [
        incomplete
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, file_with):
    lines = [f"{-number} {number}" if number % 7 else "" for number in range(1, 500)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        numbered = files.read_numbered_lines(spark, file_with("\n".join(lines)))
    assert rows_of(numbered) == list(enumerate(lines, 1))


def test_cli_prints_result_directory(spark, file_with, output, capsys):
    profiles_path = file_with(PROFILES, "profiles.txt")
    scoring_args = ["--profiles", profiles_path, "--score", "--reading", "as_coded"]
    assert (
        cli.main(["recommend", file_with(FRIENDS), output, "-n", "all", *scoring_args])
        == 0
    )
    assert read_output_lines(capsys.readouterr().out.strip()) == [
        "1 4, 0.30000000000000004",
        "1 5, 0.1",
    ]


def test_cli_reports_malformed_line(spark, file_with, output, capsys):
    assert cli.main(["recommend", file_with("1 2 3"), output, "--strict"]) == 1
    assert "'1 2 3'" in capsys.readouterr().err


def test_cli_validates_files(spark, file_with, output):
    cli.main(
        [
            "validate",
            file_with("1 2\n\n1 x\n"),
            file_with(PROFILES, "profiles.txt"),
            output,
        ]
    )
    findings = spark.read.parquet(f"{output}/findings/*")
    assert rows_of(findings) == [("friends", 3, "malformed", "1 x")]
