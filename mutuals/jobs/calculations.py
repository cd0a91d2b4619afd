"""Batch processing of many submitted calculations, each with its own uploads, in one set of jobs.

The calculation id is an extra key in every join and aggregation, so cost scales with the total row
count, whether it comes from a thousand small uploads or a single large one.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    pmod,
    substring_index,
    url_decode,
    url_encode,
    xxhash64,
)

from mutuals.operators.links import PAIR_KEYS, links_of
from mutuals.operators.recommend import recommend
from mutuals.operators.scoring import score_pairs
from mutuals.operators.skew import find_hot_keys, lookup_join, repartition_for_fanout
from mutuals.reading import Reading
from mutuals.sources import folders, text
from mutuals.sources.dataset import ATTRIBUTES
from mutuals.sources.scratch import materialize, materialize_with_count, scratch_block
from mutuals.sources.stored import StoredTable, empty_dataframe
from mutuals.sources.uploads import ID, IS_SCORED, read_upload_folder

_LEDGER_SCHEMA = (
    f"{ID} STRING, scored BOOLEAN, status STRING, bad_file STRING, bad_line_no BIGINT, "
    "line_count BIGINT, run STRING"
)
_PAIR_SCHEMA = (
    f"{ID} STRING, user_id BIGINT, candidate_id BIGINT, rank INT, probability DOUBLE"
)
_TABLE_FORMATS = {
    "pairs": ("parquet", f"{_PAIR_SCHEMA}, run STRING"),
    "results": ("text", "entry STRING, run STRING, bucket INT"),
    # Legacy layout with one folder per calculation, still read for backward compatibility.
    "lines": ("text", f"result_line STRING, run STRING, {ID} STRING"),
}
_NO_LIMIT = 2**31 - 1

# A run's text output is hash-partitioned by id, so reading one calculation scans a single bucket.
_RESULT_BUCKETS = 64


class CalculationStore:
    """Store for calculation results under ``path``, with a ledger of their final statuses.

    A run writes ``results/run=<run>/bucket=<n>/``, where each line is a URL-encoded id, a tab and a
    result line, and only then commits its calculations to the ledger. Readers go through the
    ledger, so the files of an interrupted run are never visible, and its calculations are
    reprocessed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        reading: Reading | str = Reading.DOCUMENTED,
    ):
        self._spark = spark
        self._path = path
        self._reading = Reading(reading)
        self.submitted = StoredTable(
            spark, f"{path}/submitted", f"{ID} STRING", bucket_by=ID
        )
        self.ledger = StoredTable(spark, f"{path}/ledger", _LEDGER_SCHEMA, bucket_by=ID)

    def submit(self, requests: DataFrame) -> None:
        """Register the requests so that they are reported as pending until processed."""
        self.submitted.append(requests)
        self.submitted.compact_if_due()

    def serve(self, requests: DataFrame, uploads: DataFrame | StoredTable) -> int:
        """Process the requests that are not yet in the ledger, and return their count.

        A malformed line fails only its own calculation, which then produces no result. For a
        stored ``upload_table``, only the buckets of the pending requests are read.
        """
        with scratch_block(self._spark):
            pending = requests.join(
                self.ledger.read_for(requests), ID, "left_anti"
            ).selectExpr(
                ID, f"{IS_SCORED} AS scored", f"coalesce(top_n, {_NO_LIMIT}) AS top_n"
            )
            pending, request_count = materialize_with_count(
                pending.distinct(), "waiting"
            )
            if not request_count:
                return 0
            self.submit(pending)
            if isinstance(uploads, StoredTable):
                uploads = uploads.read_for(pending)
            lines = materialize(_parse_uploads(pending, uploads), "uploads")
            failures = materialize(_find_first_bad_lines(lines), "failures")
            run_id = uuid4().hex
            pairs = self._write_results(
                lookup_join(lines, failures, [ID], "left_anti"), run_id
            )
            entries = (
                pending.join(failures, ID, "left")
                .join(pairs.groupBy(ID).count(), ID, "left")
                .withColumn(
                    "status", expr("IF(bad_file IS NULL, 'completed', 'failed')")
                )
                .withColumn(
                    "line_count", expr("IF(bad_file IS NULL, coalesce(count, 0), NULL)")
                )
            )
            self.ledger.append(entries.withColumn("run", lit(run_id)))
            self.ledger.compact_if_due()
            return request_count

    def statuses(self, requests: DataFrame) -> DataFrame:
        """Return each request's ledger entry, with status 'pending' if it has none yet."""
        entries = requests.select(ID).join(
            self.ledger.read_for(requests).drop("run"), ID, "left"
        )
        return entries.fillna("pending", ["status"])

    def fetch(self, ids: DataFrame) -> DataFrame:
        """Return the ``status`` of each distinct ``calculate_id``, one row per ``result_line``.

        The status is completed, failed, pending or not_found. An id without result lines gets one
        row with a null line. This is read-only and does not run any calculation.
        """
        ids = materialize(ids.select(ID).distinct(), "wanted-ids")
        submitted = (
            self.submitted.read_for(ids)
            .distinct()
            .withColumn("waiting", lit("pending"))
        )
        entries = ids.join(self.ledger.read_for(ids), ID, "left").join(
            submitted, ID, "left"
        )
        status = coalesce("status", "waiting", lit("not_found")).alias("status")
        entries = materialize(
            entries.select(ID, "run", "line_count", status), "wanted-entries"
        )
        lines = lookup_join(self._lines(), entries, [ID, "run"])
        empty_results = entries.where("coalesce(line_count, 0) = 0").selectExpr(
            ID, "status", "NULL"
        )
        return lines.select(ID, "status", "result_line").union(empty_results)

    def pairs(self) -> DataFrame:
        """Return all completed calculations' suggestions; ``probability`` is null if unscored."""
        return self._of_finished_runs(self._scan("pairs")).select(
            ID, *PAIR_KEYS, "rank", "probability"
        )

    def result_lines(self, calculate_id: str | None = None) -> DataFrame:
        """Read ``calculate_id`` and ``result_line`` from the text output of one or all calculations.

        Use ``fetch`` to find out why a calculation has no lines.
        """
        if calculate_id is None:
            return self._of_finished_runs(self._lines()).select(ID, "result_line")
        id_df = self._spark.range(1).select(lit(calculate_id).alias(ID))
        entries = self.ledger.read_for(id_df).join(id_df, ID).where("line_count > 0")
        entry = entries.select("run", _result_bucket()).first()
        if entry is None:
            return empty_dataframe(self._spark, f"{ID} STRING, result_line STRING")
        lines = self._lines(f"/run={entry.run}", f"/bucket={entry.bucket}")
        return lines.where(col(ID) == calculate_id).select(ID, "result_line")

    def _lines(self, run_subpath: str = "", bucket_subpath: str = "") -> DataFrame:
        results = self._scan("results", run_subpath + bucket_subpath).select(
            substring_index("entry", "\t", -1).alias("result_line"),
            "run",
            url_decode(substring_index("entry", "\t", 1)).alias(ID),
        )
        # Partition folder names do not distinguish an empty id from a null one.
        return results.unionByName(self._scan("lines", run_subpath)).fillna("", [ID])

    def _scan(self, table_name: str, within: str = "") -> DataFrame:
        """Read the stored lines or pairs with their ``run``, including uncommitted runs."""
        (file_format, schema), root = (
            _TABLE_FORMATS[table_name],
            f"{self._path}/{table_name}",
        )
        if not folders.exists(self._spark, root + within):
            return empty_dataframe(self._spark, schema)
        df = self._spark.read.load(root + within, file_format, schema, basePath=root)
        return df if df.inputFiles() else empty_dataframe(self._spark, schema)

    def _of_finished_runs(self, df: DataFrame) -> DataFrame:
        return lookup_join(
            df, self.ledger.read().select("run").distinct(), ["run"], "left_semi"
        )

    def _write_results(self, lines: DataFrame, run_id: str) -> DataFrame:
        _compute_suggestions(lines, self._reading).write.parquet(
            f"{self._path}/pairs/run={run_id}"
        )
        pairs = self._spark.read.schema(_PAIR_SCHEMA).parquet(
            f"{self._path}/pairs/run={run_id}"
        )
        hot_ids, table_stats = find_hot_keys(pairs, [ID], [])
        salted = hot_ids.with_one_slice(pairs, [ID], PAIR_KEYS).select(
            "*", _result_bucket()
        )
        partitioned = repartition_for_fanout(
            salted, "bucket", "_slice", row_count=table_stats.row_count
        )
        sorted_pairs = partitioned.sortWithinPartitions("bucket", ID, "user_id", "rank")
        entry = concat_ws("\t", url_encode(ID), "line_text").alias("entry")
        writer = (
            text.format_results(sorted_pairs)
            .select("bucket", entry)
            .write.partitionBy("bucket")
        )
        writer.text(f"{self._path}/results/run={run_id}")
        return pairs


def calculate_from_folder(
    requests: DataFrame,
    folder: str,
    output_path: str,
    reading: Reading | str = Reading.DOCUMENTED,
) -> CalculationStore:
    """Process the requests from their text files in an upload folder, and return the result store."""
    spark = requests.sparkSession
    store = CalculationStore(spark, output_path, reading)
    with scratch_block(spark):
        store.serve(requests, read_upload_folder(spark, folder))
    return store


def _result_bucket() -> Column:
    return pmod(xxhash64(ID), _RESULT_BUCKETS).alias("bucket")


def _parse_uploads(requests: DataFrame, uploads: DataFrame) -> DataFrame:
    lines = uploads.select(ID, "file_role", "line_no", "line_text").dropna(
        subset="line_text"
    )
    lines = materialize(lookup_join(lines, requests, [ID]), "requested-lines")
    friends = text.parse_friend_lines(lines.where("file_role = 'base'"))
    profiles = text.parse_profile_lines(
        lines.where("file_role = 'secondary' AND scored")
    )
    return friends.unionByName(profiles, allowMissingColumns=True).drop("line_text")


def _find_first_bad_lines(lines: DataFrame) -> DataFrame:
    first_bad_line = expr(
        "min(struct(file_role <> 'base', file_role, line_no)) AS first"
    )
    failures = lines.where("malformed").groupBy(ID).agg(first_bad_line)
    return failures.selectExpr(
        ID, "first.file_role AS bad_file", "first.line_no AS bad_line_no"
    )


def _compute_suggestions(lines: DataFrame, reading: Reading) -> DataFrame:
    scope_cols = [ID, "scored", "top_n"]
    adjacency = lines.where("file_role = 'base' AND top_n > 0").select(
        *scope_cols, "user_id", "friends"
    )
    profiles = lines.where("file_role = 'secondary'").select(ID, "user_id", *ATTRIBUTES)
    suggestions = recommend(links_of(adjacency), col("top_n"), reading, scope_cols)
    return score_pairs(suggestions, profiles, reading, [ID]).selectExpr(
        ID, *PAIR_KEYS, "rank", "IF(scored, probability, NULL) AS probability"
    )
