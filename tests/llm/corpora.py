"""Small test corpora. All text here is synthetic."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfgap.llm.arrays import GOLDEN_GAMMA, mix64
from shelfgap.llm.words import CASE_SENSITIVE_TABLE, Words

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "label",
        "digest",
        "spans",
        "words",
        "lines",
        "original",
        "row",
        "count",
    ),
    *("component_id", "n_words", "n_removed", "contaminated", "start", "length", "a.b"),
)


def generate_text(seed: int, n_words: int, line_words: int = 12) -> str:
    """Generate random pseudo-words. Texts from different seeds share almost no bigrams."""
    rng = random.Random(seed)
    syllables = [c + v for c in "bdfgklmnprst" for v in "aeiouéö"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]) for i in range(0, n_words, line_words)
    )


@cache
def very_long_text() -> str:
    """Generate 10 MB of text with no duplicate lines and almost no repeated phrases."""
    words = np.random.default_rng(0).choice(
        generate_text(9999, 20_000).split(), (15_000, 100)
    )
    return "\n".join(map(" ".join, words.tolist()))


def replace_words(text: str, *positions: int, seed: int = 0) -> str:
    """Replace the words at the given positions and return the text as a single line."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def find_hash_collision(word: str) -> str:
    """Find another word with the same unseeded hash as ``word``, which must be 16 ASCII chars."""
    (head, tail), spaces = np.frombuffer(word.encode(), "<u8"), np.frombuffer(
        b" " * 8, "<u8"
    )
    allowed_bytes = np.array(
        [code for code in range(33, 127) if not chr(code).isupper()], np.uint8
    )
    heads = np.random.default_rng(0).choice(allowed_bytes, 8_000_000).view("<u8")
    tails = (
        tail
        ^ mix64(head ^ spaces ^ GOLDEN_GAMMA)
        ^ mix64(heads ^ spaces ^ GOLDEN_GAMMA)
    )
    valid_index = (
        np.isin(tails.view(np.uint8), allowed_bytes).reshape(-1, 8).all(axis=1).argmax()
    )
    colliding_word = (
        heads[valid_index].tobytes() + tails[valid_index].tobytes()
    ).decode()
    assert (
        len(
            set(
                Words.split(
                    pa.array([word, colliding_word]), CASE_SENSITIVE_TABLE
                ).hashes
            )
        )
        == 1
    )
    return colliding_word


# Two words crafted to collide, and two whose halves swap values under a hash that sums them.
HASH_COLLISION_WORDS = [
    "sixteen-letters!",
    find_hash_collision("sixteen-letters!"),
    'ya!GuseO"BuAAA!A',
    "za!GuseO!BuAAA!A",
]

# The longest text spans more than one batch.
EDGE_CASE_ROWS: Rows = [
    (9001, None),
    (9002, ""),
    (9003, ""),
    (9004, " \t\r\n\v\f "),
    (9005, "word"),
    (9006, "Ünï cödé 東京 \U0001f600 a\x00b   İ"),
    (9007, "x" * 20_000),
    (9008, generate_text(9008, 101_000)),
    (9009, generate_text(9009, 60)),
    (9009, generate_text(9009, 60)),
    (9010, "a text that sorts first"),
    (9010, "the text that sorts last"),
    (9010, None),
    (-(2**63), generate_text(9011, 60)),
    (2**63 - 1, generate_text(9011, 60)),
    (None, generate_text(9012, 60)),
    (None, None),
]


def documents(spark: SparkSession, rows: Rows, id_column: str = "doc_id") -> DataFrame:
    """Create a DataFrame of ids and texts, with null metadata and the ``CONFLICTING_COLUMNS``."""
    columns = {
        id_column: pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [text and len(text) or None for _, text in rows], pa.int64()
        ),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(2)


def labels(spark: SparkSession, rows: list[tuple[int | None, int | None]]) -> DataFrame:
    """Create a DataFrame of document ids and labels."""
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def get_texts_by_id(rows: Rows) -> dict[int, str]:
    """Map each non-null id to its text, in id order. Duplicate ids keep the text sorting last."""
    sorted_rows = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    return dict(sorted_rows)


def index_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect a DataFrame into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row.pop("doc_id"): row for row in rows}
