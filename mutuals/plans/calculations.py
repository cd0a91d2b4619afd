"""Queries that process calculation requests, each against its own uploaded files."""

from pyspark.sql import DataFrame, SparkSession

from mutuals.jobs.calculations import CalculationStore, calculate_from_folder
from mutuals.reading import Reading
from mutuals.sources.dataset import read_table, read_tables
from mutuals.sources.scratch import new_scratch_path
from mutuals.sources.uploads import (
    ID,
    load_upload_folder,
    store_upload_lines,
    write_upload_folder,
)
from mutuals.streaming.replay import build_load_filters, replay_feeds
from mutuals.streaming.upkeep import CalculationStream


def _stage_upload_folder(spark: SparkSession, data_dir: str) -> str:
    upload_dir = new_scratch_path(spark, "uploads")
    write_upload_folder(
        *read_tables(spark, data_dir, "calc_requests", "upload_lines"), upload_dir
    )
    return upload_dir


def ingest_upload_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a folder of uploads and return its lines, numbered and validated per file."""
    upload_dir = _stage_upload_folder(spark, data_dir)
    path = new_scratch_path(spark, "upload-lines")
    lines = load_upload_folder(spark, upload_dir, path).read()
    return lines.select(
        ID, "file_role", "file_name", "line_no", "line_text", "line_form"
    )


def calculation_folder_job_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each calculation on its text files with the legacy rules and return the result lines."""
    requests = read_table(spark, data_dir, "calc_requests")
    upload_dir = _stage_upload_folder(spark, data_dir)
    path = new_scratch_path(spark, "calculations")
    return calculate_from_folder(
        requests, upload_dir, path, Reading.AS_CODED
    ).result_lines()


def fetch_calculation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and stored result lines for every id that has a request or an upload."""
    requests, uploads = read_tables(spark, data_dir, "calc_requests", "upload_lines")
    store = CalculationStore(spark, new_scratch_path(spark, "calculations"))
    store.serve(requests, uploads)
    return store.fetch(requests.select(ID).union(uploads.select(ID)))


def calculation_batch_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all calculations in one batch and return their recommendations."""
    store = CalculationStore(spark, new_scratch_path(spark, "calculations"))
    store.serve(*read_tables(spark, data_dir, "calc_requests", "upload_lines"))
    return store.pairs()


def calculation_batch_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the older half of the requests, resume with all of them and return the statuses."""
    requests, uploads = read_tables(spark, data_dir, "calc_requests", "upload_lines")
    path = new_scratch_path(spark, "calculations")
    first_batch_filter = build_load_filters([requests], "submitted_at", loads=2)[0]
    CalculationStore(spark, path).serve(requests.where(first_batch_filter), uploads)

    resumed_store = CalculationStore(spark, path)
    resumed_store.serve(requests, uploads)
    return resumed_store.statuses(requests)


def stream_calculation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all calculation requests in submission order and return the result lines."""
    requests, lines = read_tables(spark, data_dir, "calc_requests", "upload_lines")
    uploads = store_upload_lines(lines, new_scratch_path(spark, "upload-lines"))
    job = CalculationStream(spark, new_scratch_path(spark, "calculations"), uploads)
    replay_feeds(job.start, "submitted_at", calc_requests=requests)
    return job.store.result_lines()
