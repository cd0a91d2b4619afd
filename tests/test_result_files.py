"""Calculation results share a small number of files and remain retrievable by ID."""

from mutuals import CalculationStore
from mutuals.jobs.calculations import calculate_from_folder
from mutuals.sources.uploads import write_upload_folder
from tests.support.frames import at, frame, rows_of
from tests.support.spies import plan, tables_written

# Synthetic IDs containing the delimiters and escape sequences of the storage format.
SPECIAL_CHARACTER_IDS = ["", "a\tb", "a\nb", "a+b c", "%41", "é/="]


def calculations(spark, ids):
    """Build requests and uploads so that the n-th calculation suggests user n + 2 to user 0."""
    requests = [(name, at(), "f", None, False, 1) for name in ids]
    lines = [(name, "base", 1, "0 1") for name in ids]
    lines += [(name, "base", 2, f"1 {n + 2}") for n, name in enumerate(ids)]
    return frame(spark, "calc_requests", requests), frame(spark, "upload_lines", lines)


def test_uploads_are_scanned_once_and_results_share_files(spark, tmp_path):
    ids = [f"c{n:03}" for n in range(300)]
    upload_dir = str(tmp_path / "uploads")
    requests, uploads = calculations(spark, ids)
    write_upload_folder(requests, uploads, upload_dir)
    with tables_written("slices", plan) as plans:
        store = calculate_from_folder(requests, upload_dir, str(tmp_path / "store"))
    assert plans and not any("FileScan text" in query_plan for query_plan in plans)
    assert len(list((tmp_path / "store").rglob("*.txt"))) <= 64
    assert rows_of(store.result_lines()) == [
        (name, f"0 {n + 2}") for n, name in enumerate(ids)
    ]
    result_df = store.result_lines("c007")
    assert len(result_df.inputFiles()) == 1 and rows_of(result_df) == [("c007", "0 9")]


def test_results_partitioned_by_calculation_id_remain_readable(spark, tmp_path):
    partition_dir = tmp_path / "lines/run=old/calculate_id=c"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0.txt").write_text("0 2\n")
    store = CalculationStore(spark, str(tmp_path))
    entry = ("c", False, "completed", None, None, 1, "old")
    store.ledger.append(frame(spark, store.ledger.schema, [entry]))
    assert (
        rows_of(store.result_lines())
        == rows_of(store.result_lines("c"))
        == [("c", "0 2")]
    )


def test_batches_have_bounded_file_count_and_no_duplicate_results(spark, tmp_path):
    ids = [f"c{n:03}" for n in range(300)]
    requests, uploads = calculations(spark, ids)
    CalculationStore(spark, str(tmp_path)).serve(
        requests.where("calculate_id < 'c150'"), uploads
    )
    restarted = CalculationStore(spark, str(tmp_path))
    assert restarted.serve(requests, uploads) == 150
    assert len(list(tmp_path.rglob("*.txt"))) <= 2 * 64
    assert rows_of(restarted.result_lines()) == [
        (name, f"0 {n + 2}") for n, name in enumerate(ids)
    ]


def test_fetch_reads_few_files_and_distinguishes_special_character_ids(spark, tmp_path):
    ids = [*SPECIAL_CHARACTER_IDS, *map(str, range(300))]
    requests, uploads = calculations(spark, ids)
    store = CalculationStore(spark, str(tmp_path))
    store.serve(requests, uploads)
    fetched_df = store.fetch(requests)
    assert sum(file.endswith(".txt") for file in fetched_df.inputFiles()) <= 64
    expected = [(name, "completed", f"0 {n + 2}") for n, name in enumerate(ids)]
    assert rows_of(fetched_df) == sorted(expected)
