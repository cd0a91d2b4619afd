"""Queries that run the file jobs on the dataset's friend and profile lines, staged as text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mutuals.functions.lines import parse_leading_id
from mutuals.jobs import files
from mutuals.operators.links import links_of
from mutuals.plans import FULL_LIST
from mutuals.reading import Reading
from mutuals.sources import text
from mutuals.sources.dataset import read_table, read_tables
from mutuals.sources.scratch import new_scratch_path


def _stage_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    staging_dir = new_scratch_path(spark, table)
    text.write_lines(read_table(spark, data_dir, table), staging_dir)
    return staging_dir


def _run_file_job(
    spark: SparkSession, data_dir: str, n: int, reading: Reading, score: bool
) -> DataFrame:
    result_file = files.recommend_from_files(
        spark,
        _stage_text_files(spark, data_dir, "friend_lines"),
        new_scratch_path(spark, "file-job"),
        profiles_path=(
            _stage_text_files(spark, data_dir, "profile_lines") if score else None
        ),
        score=score,
        n=n,
        reading=reading,
    )
    results = text.parse_results(result_file.read())
    return results if score else results.drop("probability")


def recommend_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file job and return each user's top candidate by mutual friend count."""
    return _run_file_job(spark, data_dir, 1, Reading.DOCUMENTED, score=False)


def recommend_file_job_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file job and return each user's top 10 by the legacy sum of mutual friend ids."""
    return _run_file_job(spark, data_dir, FULL_LIST, Reading.AS_CODED, score=False)


def scored_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file job and return each user's top 10, scored by the documented rules."""
    return _run_file_job(spark, data_dir, FULL_LIST, Reading.DOCUMENTED, score=True)


def scored_file_job_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file job and return each user's top candidate, using legacy ranking and scoring."""
    return _run_file_job(spark, data_dir, 1, Reading.AS_CODED, score=True)


def ingest_friend_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the friend file into a typed table with one row per well-formed line."""
    path = _stage_text_files(spark, data_dir, "friend_lines")
    return files.load_friend_file(spark, path, new_scratch_path(spark, "friend-table"))


def friend_file_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the friend file into one link per list entry, keeping duplicates and self-links."""
    path = _stage_text_files(spark, data_dir, "friend_lines")
    return links_of(
        text.read_friend_file(spark, path, new_scratch_path(spark, "rejects"))
    )


def ingest_profile_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the profile file into a typed table with one row per well-formed line."""
    path = _stage_text_files(spark, data_dir, "profile_lines")
    return files.load_profile_file(
        spark, path, new_scratch_path(spark, "profile-table")
    )


def validate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines in either input file that would fail a run or distort its result."""
    lines = read_tables(spark, data_dir, "friend_lines", "profile_lines")
    return files.validate_files(*lines, new_scratch_path(spark, "validation"))


def export_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored links and profiles as the two input files and read them back."""
    links, profiles = read_tables(spark, data_dir, "friendships", "profiles")
    exported = files.export_files(links, profiles, new_scratch_path(spark, "export"))
    user_id = parse_leading_id(col("line_text")).alias("user_id")
    friends, profiles = (
        file.read().select(lit(name).alias("file_name"), user_id, "line_text")
        for name, file in exported._asdict().items()
    )
    return friends.union(profiles)
