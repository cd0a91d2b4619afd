"""Candidate credential detection and feature extraction for the secret classifier."""

import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Mapping, Set
from itertools import pairwise
from typing import NamedTuple

_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?"

# Each alternative captures the candidate: a private key, a URL password, the value in an
# assignment, or a long run of characters commonly used in keys.
_CANDIDATE = re.compile(
    rf"(-----BEGIN {_KEY_LABEL}-----(?:-?[^-]++)*+-----END {_KEY_LABEL}-----)"
    r"|://[^\s/:@]+:([^\s/@]+)@"
    r"""|[=:][ \t]{0,8}(?!["']?-----BEGIN )(?:["']([^\s"']{8,})|(?![=:]|//)([^\s"'&,;]{8,}))"""
    r"""|((?<![\w+/-])[\w+/-]{16,}(?:\.[\w+/-]{8,})*(?:={1,2}(?![^\s"',;]|["'][^\s"']{8}))?)""",
    re.ASCII,
)
_PRIVATE_KEY, _URL_PASSWORD = 1, 2

# A value assigned to a credential-like name is a candidate at any length. It ends at its closing
# quote, or else at whitespace, the end of an enclosing string or the next credential assignment.
_CREDENTIAL = (
    r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|credentials?)"
    r"""["']?[ \t]*+(?::=|=>|=(?!=)|:(?!:|//))"""
)
_CREDENTIAL_VALUE = re.compile(
    rf"(?=[AaCcKkPpSsTt])(?>{_CREDENTIAL})[ \t]*+"
    r"""(?:"((?:\\.|[^"\\\n])*+)"|'((?:\\.|[^'\\\n])*+)'|["']?+"""
    rf"""((?:(?![,;]["']|["'][,;)]?(?!\S)|[&,;][\w.-]*?{_CREDENTIAL})\S)++))""",
    re.ASCII,
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|://|@")
_CONTEXT, _NEIGHBOURS, _PREFIX = 48, 3, 3
_SHORTEST_WORD, _LONGEST_WORD = 3, 14
_CHAR_CLASSES = "aA0_"
_CHAR_TO_CLASS = {
    **dict.fromkeys(string.ascii_lowercase, "a"),
    **dict.fromkeys(string.ascii_uppercase, "A"),
    **dict.fromkeys(string.digits, "0"),
}

CUE_ROLES = ("prefix", "name", "before", "after", "path")

# Common words in identifiers, paths and placeholders.
DICTIONARY = frozenset("""
    access account action add address admin all and api app application array auth base buffer build
    cache change check class client code command common config connection content context controller
    core count create current data database date default delete demo dev development dummy element
    enable enter env environ error event example exception factory fake false field file filter find
    for format from function get goes group handle handler header here host http image index info
    input insert instance internal item json key lib list load local log main manager max message
    method model module name new node none not null number object option output page param password
    path placeholder private process production project property provider public query read redacted
    replace request resource response result sample secret server service session set settings size
    source src start state static status storage stream string system table test text the this time
    todo token true type undefined update url user util value version view with write your
    """.split())


class Candidate(NamedTuple):
    """A potential secret, its context on the same line, and its document's path."""

    candidate: str
    before: str
    after: str
    path: str


def iter_candidates(text: str, path: str) -> Iterator[tuple[int, int, Candidate]]:
    """Yield ``(start, end, candidate)`` for each candidate, ordered by start offset.

    A credential's full value may overlap candidates within it, which are yielded as well.
    """
    spans, delimited_starts = set(), set()
    for match in _CANDIDATE.finditer(text):
        spans.add(match.span(match.lastindex))
        if match.lastindex in (_PRIVATE_KEY, _URL_PASSWORD):
            delimited_starts.add(match.start(match.lastindex))
    value_spans = (
        match.span(match.lastindex) for match in _CREDENTIAL_VALUE.finditer(text)
    )
    spans.update(
        (start, end)
        for start, end in value_spans
        if start < end and start not in delimited_starts
    )
    for start, end in sorted(spans):
        before = text[max(start - _CONTEXT, 0) : start].rpartition("\n")[2]
        after = text[end : end + _CONTEXT].partition("\n")[0]
        yield start, end, Candidate(text[start:end], before, after, path)


def cues(candidate: Candidate) -> list[list[str]]:
    """Return the candidate's prefix, context and path tokens, grouped by ``CUE_ROLES``."""
    before, after, path = (_WORD.findall(part) for part in candidate[1:])
    groups = (
        [candidate.candidate[:_PREFIX]],
        before[-1:],
        before[-_NEIGHBOURS:],
        after[:1],
        path,
    )
    return [
        [f"{role} {word.lower()}" for word in words]
        for role, words in zip(CUE_ROLES, groups)
    ]


def describe(
    candidate: Candidate, log_odds: Mapping[str, float], dictionary: Set[str]
) -> list[float]:
    """Extract features: length, character statistics, dictionary coverage and cue log-odds."""
    value = candidate.candidate
    length = max(len(candidate.candidate), 1)
    char_classes = [_CHAR_TO_CLASS.get(character, "_") for character in value]
    transitions = Counter(pairwise(char_classes))
    char_counts = Counter(value)
    features = [
        len(value),
        -sum(
            count / length * math.log2(count / length) for count in char_counts.values()
        ),
        sum(char_counts[digit] for digit in string.hexdigits) / length,
        sum(abs(ord(prev) - ord(curr)) <= 1 for prev, curr in pairwise(value)) / length,
        sum(count for (prev, curr), count in transitions.items() if prev != curr)
        / length,
        *(
            transitions[prev, curr] / length
            for prev in _CHAR_CLASSES
            for curr in _CHAR_CLASSES
        ),
        _count_dictionary_chars(value.lower(), dictionary) / length,
        candidate.before.rstrip("\"' \t").endswith(("=", ":")),
    ]
    for group in cues(candidate):
        group_log_odds = [log_odds.get(cue, 0.0) for cue in group] or [0.0]
        features += min(group_log_odds), max(group_log_odds)
    return [float(feature) for feature in features]


def _count_dictionary_chars(value: str, dictionary: Set[str]) -> int:
    """Count the characters covered by dictionary words, using greedy longest-match."""
    pos = covered = 0
    while pos < len(value):
        sizes = range(min(_LONGEST_WORD, len(value) - pos), _SHORTEST_WORD - 1, -1)
        size = next(
            (size for size in sizes if value[pos : pos + size] in dictionary), 0
        )
        pos, covered = pos + max(size, 1), covered + size
    return covered
