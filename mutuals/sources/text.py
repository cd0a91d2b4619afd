"""Reading and writing friend, profile and result files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    exists,
    get,
    isnull,
    lit,
    regexp_replace,
    split,
    when,
)

from mutuals.functions import lines as forms
from mutuals.sources import folders
from mutuals.sources.dataset import ATTRIBUTES
from mutuals.sources.scratch import materialize
from mutuals.sources.stored import StoredTable

LINE_SCHEMA = "line_text STRING"

# Line breaks and the byte-order mark do not round-trip as part of a line in a text file.
_UNWRITABLE_CHARS = r"[\r\n\uFEFF]"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


class MalformedLineError(ValueError):
    """Raised in strict mode for a line that is neither blank nor well-formed."""

    def __init__(self, line_text: str):
        super().__init__(f"Malformed line: {line_text!r}")
        self.line_text = line_text


def text_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a stored table of headerless text with the single column ``line_text``."""
    return StoredTable(spark, path, LINE_SCHEMA, file_format="text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless text file, folder, glob or stored text table as ``line_text``.

    Raises ``ValueError`` for a folder that contains only unrelated subfolders or incomplete
    commits, which Spark would silently read as empty.
    """
    lines = spark.read.schema(LINE_SCHEMA).text(path)
    if lines.inputFiles():
        return lines
    if (table := text_table(spark, path)).exists():
        return table.read()
    if any(
        not name.startswith(("_", "."))
        for name in folders.list_child_names(spark, path)
    ):
        raise ValueError(f"{path} holds only sub-folders; name the files to read")
    return lines


def sanitize_line(line: Column) -> Column:
    """Replace line breaks and byte-order marks with the Unicode replacement character.

    This ensures that a malformed line is still a single malformed line when it is read back.
    """
    return regexp_replace(line, _UNWRITABLE_CHARS, _REPLACEMENT_CHAR)


def write_lines(lines: DataFrame, path: str) -> None:
    """Append ``line_text`` to a text folder, exactly one line per row."""
    lines.select(sanitize_line(col("line_text"))).write.mode("append").text(path)


def parse_friend_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add ``user_id``, ``friends`` and a ``malformed`` flag."""
    line = col("line_text")
    parsed = lines.where(~forms.is_blank(line)).withColumns(
        {
            "user_id": forms.parse_leading_id(line),
            "friends": forms.parse_number_list(line),
        }
    )
    numbers = array_prepend("friends", col("user_id"))
    return parsed.withColumn(
        "malformed", _is_malformed(line, forms.FRIEND_LINE, numbers)
    )


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add ``user_id``, the attribute columns and a ``malformed`` flag."""
    line = col("line_text")
    parsed = (
        lines.where(~forms.is_blank(line))
        .withColumns(
            {
                "user_id": forms.parse_leading_id(line),
                "fields": forms.parse_number_list(line),
            }
        )
        .withColumns(
            {name: get("fields", index) for index, name in enumerate(ATTRIBUTES)}
        )
        .drop("fields")
    )
    numbers = array("user_id", *ATTRIBUTES)
    return parsed.withColumn(
        "malformed", _is_malformed(line, forms.PROFILE_LINE, numbers)
    )


def is_malformed_friend_line(line: Column) -> Column:
    """Check whether ``parse_friend_lines`` would flag a non-blank line as malformed."""
    numbers = array_prepend(forms.parse_number_list(line), forms.parse_leading_id(line))
    return _is_malformed(line, forms.FRIEND_LINE, numbers)


def is_malformed_profile_line(line: Column) -> Column:
    """Check whether ``parse_profile_lines`` would flag a non-blank line as malformed."""
    fields = F.slice(forms.parse_number_list(line), 1, len(ATTRIBUTES))
    return _is_malformed(
        line, forms.PROFILE_LINE, array_prepend(fields, forms.parse_leading_id(line))
    )


def _is_malformed(line: Column, pattern: str, numbers: Column) -> Column:
    """Check for a pattern mismatch or a 64-bit overflow, which matches but parses as null."""
    return ~line.rlike(pattern) | exists(numbers, isnull)


def quarantine_malformed(
    parsed: DataFrame, reject_table: StoredTable | None, label: str | None = None
) -> DataFrame:
    """Materialize the parsed lines and return the well-formed rows without their raw text.

    Malformed lines overwrite ``reject_table``, or are appended to it if ``label`` is given. Without
    a reject table, strict mode applies: a malformed line raises ``MalformedLineError``.
    """
    text_if_malformed = when(col("malformed"), col("line_text"))
    parsed = materialize(
        parsed.withColumn("line_text", text_if_malformed), "parsed-lines"
    )
    malformed = parsed.where("malformed").select("line_text")
    if reject_table is None:
        if first_malformed := malformed.first():
            raise MalformedLineError(first_malformed.line_text)
    elif label is None:
        reject_table.replace(malformed)
    else:
        reject_table.append(malformed, label)
    return parsed.where(~col("malformed")).drop("line_text", "malformed")


def read_friend_file(
    spark: SparkSession, path: str, reject_path: str | None = None
) -> DataFrame:
    """Read each line as ``user_id`` and ``friends``. Strict unless ``reject_path`` is set."""
    reject_table = text_table(spark, reject_path) if reject_path else None
    return quarantine_malformed(
        parse_friend_lines(read_lines(spark, path)), reject_table
    )


def read_profile_file(
    spark: SparkSession, path: str, reject_path: str | None = None
) -> DataFrame:
    """Read each line as ``user_id`` and four attributes. Strict unless ``reject_path`` is set."""
    reject_table = text_table(spark, reject_path) if reject_path else None
    return quarantine_malformed(
        parse_profile_lines(read_lines(spark, path)), reject_table
    )


def format_results(pairs: DataFrame) -> DataFrame:
    """Add each pair's result line as ``line_text``, including its ``probability`` if present."""
    probability = col("probability") if "probability" in pairs.columns else lit(None)
    line = forms.result_line(col("user_id"), col("candidate_id"), probability)
    return pairs.withColumn("line_text", line)


def parse_results(lines: DataFrame) -> DataFrame:
    """Parse result lines into ``user_id``, ``candidate_id``, ``probability`` and ``result_line``."""
    fields = split("line_text", ",? ")
    return lines.select(
        fields[0].cast("bigint").alias("user_id"),
        fields[1].cast("bigint").alias("candidate_id"),
        get(fields, 2).cast("double").alias("probability"),
        col("line_text").alias("result_line"),
    )
