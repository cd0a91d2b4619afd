"""Test helpers and a small edge-case corpus. All texts, secrets and URLs are synthetic."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from mutuals.llm.tables import SCHEMAS
from mutuals.sources.dataset import table_path
from tests.support.frames import arrow_table, frame

TEXT_SCHEMA = "doc_id BIGINT, text STRING"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row key count size shard slot group score strength text_key n_words n_shingles shingles "
    "component_id n_tokens secrets turns host path stack payload record cell distance rank "
    "dotted.name _0 _key _lines _observed _passing_0 _path _slice _starts _tags _word"
).split()

SECRET = "3f9a1c7be2d04856a7c3e91b5d2f60a8c4e7b193"
QUOTED_TEXT = "what is the boiling point of water at the top of a very high mountain"


def prose(seed, words=120):
    """Generate sentences of synthetic words, with little overlap between seeds."""
    rng = Random(seed)
    syllables = "ka lo mi ren sto vu pel dar ish on tra ne".split()
    tokens = [
        (
            rng.choice(["the", "of", "and", "a", "in"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        )
        for _ in range(words)
    ]
    sentences = (" ".join(tokens[start : start + 12]) for start in range(0, words, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def junk(seed):
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    words = prose(seed).split()
    return ["!! ".join(words).upper(), "### ".join(words), " ".join(words[:1] * 100)][
        seed % 3
    ]


def changed(text, *positions, to="other"):
    words = text.split()
    return " ".join(to if i in positions else word for i, word in enumerate(words))


def frame_with_conflicting_columns(spark, schema, rows):
    """Create a DataFrame with extra columns whose names could collide with an operator's."""
    df = frame(spark, SCHEMAS.get(schema, schema), rows)
    extra_columns = (name for name in CONFLICTING_COLUMNS if name not in df.columns)
    return df.withColumns(dict.fromkeys(extra_columns, lit("extra")))


def checks_corpus_query(query, *corpora):
    """Parametrize a test to check the result of ``query(spark, data_dir)`` on each corpus."""
    cases = [
        pytest.param(query, corpus, id=f"{query.__name__}-{corpus}")
        for corpus in corpora
    ]
    return pytest.mark.parametrize("job, corpus", cases)


def write_corpus(data_dir, tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), table_path(data_dir, name)
        )
    return str(data_dir)


def edge_case_tables():
    return {
        "documents": _documents(),
        "labels": [
            *((doc_id, 1, 0) for doc_id in range(60)),
            *((doc_id, 0, 0) for doc_id in range(100, 124)),
            *[(0, 1, 0), (None, 1, 0), (5, None, None), (9999, 0, 0)],
        ],
        "benchmark": [
            *[
                (2, QUOTED_TEXT),
                (2, QUOTED_TEXT),
                (10, QUOTED_TEXT.upper() + "?"),
                (3, "Zebra-crossing"),
            ],
            *[(4, None), (5, " ... "), (None, "nameless item"), (6, "Été İ")],
        ],
        "pages": _pages(),
        "embeddings": _embeddings(),
    }


def _documents():
    texts = [
        *((doc_id, prose(doc_id)) for doc_id in range(60)),
        *((doc_id, junk(doc_id)) for doc_id in range(100, 124)),
        *((doc_id, prose(1)) for doc_id in range(200, 240)),
        *((300 + i, changed(prose(2), 10 * i)) for i in range(1, 9)),
        *((400 + i, changed(prose(3), 50, to=f"field{i}")) for i in range(15)),
        (500, f"{prose(500)} {QUOTED_TEXT.title()}, {prose(501)}"),
        (501, f"{prose(502)} zebra\ncrossing {prose(503)} Nameless item. ÉTÉ İ"),
        (502, f'{prose(504)} token = "{SECRET}" {prose(505)}'),
        (503, prose(506, words=12_000)),
        (504, changed(prose(506, words=12_000), 11_999)),
        *[
            (600, None),
            (601, None),
            (602, ""),
            (603, ""),
            (604, " \t\n"),
            (605, "Été İ 😀\x00"),
        ],
        *[(606, "two words"), (607, "TWO\twords "), (608, "two words more")],
        *[(None, prose(700)), (None, prose(4)), (701, prose(701)), (701, prose(701))],
        *[(702, prose(702)), (702, f"{prose(703)} {QUOTED_TEXT}"), (-7, prose(5))],
    ]
    return [
        (
            doc_id,
            text,
            "en" if i % 7 else None,
            "web" if i % 5 else None,
            len(text or ""),
        )
        for i, (doc_id, text) in enumerate(texts)
    ]


def _pages():
    hosts = "a.example.org", "EXAMPLE.org", "notexample.org"
    paths = "", "/", "/es/x", "/en/1", "/en/12?q=/es/", "/EN/1", "?/es/", "#/es/"
    urls = [
        *(f"https://{host}{path}" for host in hosts for path in paths),
        *["http://com/de/", "http://x.com/de", "http://x.com:80/de/"],
        *["ftp://x.com/fr/é", "x.com/de/"],
        *[
            "http://a.org/go?to=http://b.com/de/",
            "://",
            "",
            None,
            "http://a.org/\r\n\r\nb c",
        ],
    ]
    warc_like_body = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    bodies = ["<p>same</p>", "<p>same</p>", "", None, warc_like_body]
    pages = [(90 - i, url, bodies[i % 5]) for i, url in enumerate(urls)]
    return pages + [
        *[
            (None, "http://x.com/de/a", bodies[0]),
            (None, "http://x.net/", "only nameless"),
        ],
        *[(7, "http://x.net/7", "twice")] * 2,
        (8, "http://a.org/" + "x" * 50_000, prose(8, words=200_000)),
    ]


def _embeddings():
    rng = Random(0)
    vectors = [
        (vec_id, [rng.gauss(0, 1) for _ in range(6)]) for vec_id in range(0, 600, 4)
    ]
    edge_cases = [
        None,
        [1.0, None],
        [float("nan")] * 6,
        [float("inf"), 0.0],
        [],
        [-0.0001],
        [0.0] * 6,
    ]
    vectors += [(1000 + 100 * i, vector) for i, vector in enumerate(edge_cases)]
    vectors += [(vec_id, [2.0] * 6) for vec_id in range(2000, 2060)]
    vectors += [(None, [9.0] * 6), vectors[0], vectors[1], (-100, [1.0] * 6)]
    return [(vec_id, vector, None) for vec_id, vector in vectors]
