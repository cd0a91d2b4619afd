"""Tests for running calculations on uploaded text files and fetching results and statuses."""

from mutuals import CalculationStore
from mutuals.jobs.calculations import calculate_from_folder
from mutuals.sources.uploads import read_upload_folder, write_upload_folder
from tests.support.frames import at, frame, rows_of, settings


def test_lines_are_numbered_per_file_across_input_splits(spark, tmp_path):
    lines = [f"{number} {number + 1}" for number in range(1, 3_001)]
    (tmp_path / "base_file_a1_my_list +1.txt").write_text("\r\n".join(lines))
    (tmp_path / "secondary_file_a1_empty").touch()
    (tmp_path / "notes.txt").write_text("not an upload")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4_000}):
        assert rows_of(read_upload_folder(spark, str(tmp_path))) == [
            *(("a1", "base", "my_list +1.txt", *line) for line in enumerate(lines, 1)),
            ("a1", "secondary", "empty", 0, None),
        ]


def test_uploaded_files_produce_legacy_results_and_statuses(spark, tmp_path):
    graph = ["1 2, 3, 100", "2 4", "3 4", "100 5"]
    files = {"done": graph, "bad": ["1 x"], "empty": []}
    requests = [(name, at(), "друзья.gz", "p.txt", name == "done", 1) for name in files]
    uploads = [
        (name, "base", *line) for name in files for line in enumerate(files[name])
    ]
    profiles = ["1 0, 20, 1, 0", "5 0, 27, 2, 0"]
    uploads += [("done", "secondary", *line) for line in enumerate(profiles)]
    requests = frame(spark, "calc_requests", requests)
    upload_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_upload_folder(
        requests, frame(spark, "upload_lines", uploads), str(upload_dir)
    )
    assert (
        upload_dir / "secondary_file_done_p.txt"
    ).read_text() == "1 0, 20, 1, 0\n5 0, 27, 2, 0\n"

    store = calculate_from_folder(
        requests, str(upload_dir), str(output_dir), "as_coded"
    )
    store.submit(frame(spark, "calculate_id STRING", [("later",)]))
    ids = frame(
        spark, "calculate_id STRING", list(zip([*files, "later", "DONE", "done"]))
    )
    assert rows_of(CalculationStore(spark, str(output_dir)).fetch(ids)) == [
        ("DONE", "not_found", None),
        ("bad", "failed", None),
        ("done", "completed", "1 5, 0.30000000000000004"),
        ("empty", "completed", None),
        ("later", "pending", None),
    ]
