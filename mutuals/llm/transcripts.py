"""Parse raw chat transcripts into turns and render turns as canonical training text.

A hidden Markov model tags each line as beginning a role's turn (``B-user``) or continuing one
(``I-user``). Its features are the line's speaker marker, if any, and the line's shape. Viterbi
decoding finds the most likely tag sequence for the whole transcript, so speaker order resolves
unknown names, and a line such as ``Note: ...`` or a quoted marker stays inside its turn.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_remove,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    floor,
    get,
    inline,
    length,
    lit,
    log2,
    lower,
    regexp_extract,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
)

from mutuals.llm.batches import (
    add_columns,
    get_lengths,
    to_list_array,
    lengths_to_offsets,
)
from mutuals.llm.tables import transform_isolated

ROLES = ("system", "user", "assistant")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# An optional timestamp, then a name as in "### Name", "**Name:**", "[Name]", "<|Name|>" or "Name:".
_NAME = r"\p{L}[\p{L}\d]{0,19}(?: [\p{L}\d]{1,19})?"
_MARKER = (
    r"^(?:\[[\d:]{4,8}\] )?"
    rf"(?:#{{1,6}} {_NAME}(?::|$)|\*\*{_NAME}(?::\*\*|\*\*:?)|\[{_NAME}\]:?|<\|?{_NAME}\|?>"
    rf"|{_NAME}:(?= |$)) ?"
)
_FEATURES = ("speaker", "style", "spacing", "length", "ending")
_START = "start"
_LEAST_SIGHTINGS, _SMOOTHING = 3, 0.1


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log-probabilities, where tag ``2 * r`` begins and ``2 * r + 1`` continues role ``r``.

    The last row of ``transitions`` is the initial state distribution. ``emissions`` has one row per
    entry in ``observations``, followed by one out-of-vocabulary row per feature.
    """

    roles: Sequence[str]
    transitions: np.ndarray
    observations: pa.Array
    emissions: np.ndarray

    def likeliest_tags(self, sequences: pa.Array) -> pa.Array:
        """Decode each transcript's tags from a flat list of its line observations."""
        indices = (
            pc.index_in(sequences.flatten(), self.observations).fill_null(-1).to_numpy()
        )
        indices = indices.reshape(-1, len(_FEATURES))
        oov_indices = len(self.observations) + np.arange(len(_FEATURES))
        scores = self.emissions[np.where(indices < 0, oov_indices, indices)].sum(axis=1)
        offsets = lengths_to_offsets(get_lengths(sequences) // len(_FEATURES))
        tags = [
            tag
            for seq_scores in np.split(scores, offsets[1:-1])
            for tag in self.viterbi(seq_scores)
        ]
        return to_list_array(pa.array(tags, pa.int32()), offsets)

    def viterbi(self, scores: np.ndarray) -> list[int]:
        """Return the best tag sequence for per-line emission scores. Ties go to the lower tag."""
        if not len(scores):
            return []
        best_scores = self.transitions[-1] + scores[0]
        backpointers = np.zeros(scores.shape, np.int16)
        for i in range(1, len(scores)):
            candidates = best_scores[:, None] + self.transitions[:-1]
            best_scores, backpointers[i] = candidates.max(axis=0) + scores[
                i
            ], candidates.argmax(axis=0)
        path = [int(best_scores.argmax())]
        for previous_tags in backpointers[:0:-1].tolist():
            path.append(previous_tags[path[-1]])
        return path[::-1]


def fit_transcript_model(
    labelled: DataFrame, roles: Sequence[str] = ROLES, max_observations: int = 10_000
) -> TranscriptModel:
    """Fit the model from counts over all transcripts (``text``) and their per-line ``tags``.

    Speaker names outside the ``max_observations`` most frequent observations, or seen fewer than
    three times, are used to estimate out-of-vocabulary probabilities. Null texts and lines with a
    null or unknown tag are ignored. With no training data, every tagging is equally likely.
    """
    tags = [f"{prefix}-{role}" for role in roles for prefix in "BI"]
    previous_tags = transform(
        array_prepend("tags", _START), lambda tag: _format_observation("after", tag)
    )
    lines = _observed(labelled.select("text", "tags")).select(
        inline(arrays_zip("_observed", "tags", previous_tags.alias("previous")))
    )
    counts = (
        lines.where(col("tags").isin(tags))
        .select(
            "tags", explode(array_append("_observed", col("previous"))).alias("seen")
        )
        .groupBy(substring_index("seen", "=", 1).alias("feature"), "seen")
        .agg(
            *(
                count_if(col("tags") == tag).alias(f"n_{k}")
                for k, tag in enumerate(tags)
            )
        )
    )
    tag_counts = [col(f"n_{k}") for k in range(len(tags))]
    totals = counts.rollup("feature", "seen").agg(
        array(*map(F.sum, tag_counts)).alias("by_tag")
    )
    frequency = aggregate(
        "by_tag", lit(0).cast("bigint"), lambda total, count: total + count
    )
    is_name = (col("feature") == "speaker") & col("seen").isNotNull()
    frequent = (
        totals.where(
            col("feature").isNotNull() & (~is_name | (frequency >= _LEAST_SIGHTINGS))
        )
        .orderBy(is_name, frequency.desc(), "seen")
        .limit(max_observations)
        .select(coalesce("seen", "feature"), "by_tag")
    )
    return _estimate_model(
        {name: np.array(row) for name, row in frequent.collect()}, roles, tags
    )


def parse_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Replace each full ``text`` with ``turns``, an array of (``role``, ``content``) structs.

    A turn's content excludes its opening speaker marker and any leading or trailing blank lines.
    A null or blank text has no turns. Rows are parsed independently, without a shuffle. Other
    columns are preserved, except that an existing ``turns`` column is overwritten.
    """
    return transform_isolated(
        transcripts, ["text", "turns"], lambda df: _with_turns(df, model)
    )


def _with_turns(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    features = (
        _observed(transcripts)
        .drop("text")
        .withColumn("_observed", flatten("_observed"))
    )
    tagged = add_columns(
        features,
        ["_observed"],
        lambda sequences: [model.likeliest_tags(sequences)],
        "_tags ARRAY<INT>",
        keep_inputs=False,
        step=1 << 17,
    )
    turn_starts = array_compact(
        transform("_tags", lambda tag, line: when(tag % 2 == 0, line))
    )

    def build_turn(start: Column, turn_index: Column) -> Column:
        end = coalesce(get("_starts", turn_index + 1), size("_lines"))
        raw_text = array_join(F.slice("_lines", start + 1, end - start), "\n")
        content = substr(raw_text, length(_extract_marker(get("_lines", start))) + 1)
        role = get(lit(list(model.roles)), (get("_tags", start) / 2).cast("int"))
        return struct(role.alias("role"), btrim(content, lit("\n")).alias("content"))

    parsed = tagged.withColumn("_starts", turn_starts).withColumn(
        "turns", transform("_starts", build_turn)
    )
    return parsed.drop("_lines", "_tags", "_starts")


def render_chat(turns: Column) -> Column:
    """Render turns as ChatML, escaping embedded ChatML delimiters to prevent turn injection.

    Null ``turns`` produce an empty string, and a null role or content is treated as empty.
    """

    def render_turn(turn: Column) -> Column:
        parts = (coalesce(turn[name], lit("")) for name in ("role", "content"))
        body = regexp_replace(
            concat_ws("\n", *parts), r"<\|(?=im_(start|end)\|>)", "< |"
        )
        return concat(lit(TURN_START), body, lit(f"{TURN_END}\n"))

    return concat_ws("", transform(turns, render_turn))


def _extract_marker(line: Column) -> Column:
    return regexp_extract(line, _MARKER, 0)


def _marker_style(marker: Column) -> Column:
    return regexp_replace(marker, r"[\p{L}\d ]", "")


def _format_observation(feature: str, *values: Column) -> Column:
    return concat(lit(f"{feature}="), concat_ws(" ", *values))


def _observed(transcripts: DataFrame) -> DataFrame:
    """Split each text into ``_lines`` and add each line's ``_FEATURES`` as ``_observed``."""
    lines = when(col("text").rlike(r"\S"), split("text", r"\r?\n")).otherwise(array())
    first_marker_style = _marker_style(get(array_remove("_markers", ""), 0))
    has_markers = col("_usual_style").isNotNull()

    def extract_features(line: Column, line_index: Column) -> Column:
        marker = get("_markers", line_index)
        speaker = lower(regexp_extract(marker, _NAME, 0))
        starts_paragraph = (line_index == 0) | (
            trim(get("_lines", line_index - 1)) == ""
        )
        length_bucket = floor(log2(length(line) - length(marker) + 1))
        values = (
            [has_markers, speaker],
            [
                when(
                    speaker != "", _marker_style(marker) == col("_usual_style")
                ).otherwise(True)
            ],
            [has_markers, starts_paragraph],
            [length_bucket],
            [regexp_extract(right(line, lit(1)), "[.?!:]", 0)],
        )
        return array(
            *(
                _format_observation(feature, *cols)
                for feature, cols in zip(_FEATURES, values)
            )
        )

    return (
        transcripts.withColumn("_lines", lines)
        .withColumn("_markers", transform("_lines", _extract_marker))
        .withColumn("_usual_style", first_marker_style)
        .withColumn("_observed", transform("_lines", extract_features))
        .drop("_markers", "_usual_style")
    )


def _estimate_model(
    counts: dict[str, np.ndarray], roles: Sequence[str], tags: list[str]
) -> TranscriptModel:
    """Estimate smoothed log-probabilities from per-tag observation and feature counts."""
    zeros = np.zeros(len(tags))
    transition_counts = (
        np.array([counts.get(f"after={tag}", zeros) for tag in (*tags, _START)])
        + _SMOOTHING
    )
    source, target = np.indices(transition_counts.shape)
    is_allowed = (target % 2 == 0) | (target // 2 == source // 2)
    transition_probs = transition_counts / (transition_counts * is_allowed).sum(
        axis=1, keepdims=True
    )

    vocab, known_emissions, oov_emissions = [], [], []
    for feature in _FEATURES:
        feature_vocab = [name for name in counts if name.startswith(f"{feature}=")]
        oov_counts = counts.get(feature, zeros) - sum(
            counts[name] for name in feature_vocab
        )
        smoothed = (
            np.array([*(counts[name] for name in feature_vocab), oov_counts])
            + _SMOOTHING
        )
        *known, oov = np.log(smoothed / smoothed.sum(axis=0))
        vocab = vocab + feature_vocab
        known_emissions = known_emissions + known
        oov_emissions = [*oov_emissions, oov]
    transitions = np.where(is_allowed, np.log(transition_probs), -np.inf)
    observations = pa.array(vocab, pa.string())
    return TranscriptModel(
        roles, transitions, observations, np.array(known_emissions + oov_emissions)
    )
