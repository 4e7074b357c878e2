"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hushroute.bounded import create_local_df

SYLLABLES = "ka lo mi ne su tra vé zö ban dor eth fil gu hy".split()

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = [
    *(
        "doc",
        "_doc",
        "_DOC_",
        "version",
        "_version",
        "_record",
        "_place",
        "_stays",
        "spans",
    ),
    *(
        "start",
        "end",
        "size",
        "owner",
        "row",
        "count",
        "_count",
        "_law",
        "_first",
        "item",
        "_item",
    ),
    *("a.b", "two words"),
]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(
    seed: object,
    num_words: int,
    per_line: int = 12,
    syllables: Sequence[str] = SYLLABLES,
) -> str:
    """Generate lines of random words. Texts with different seeds share no phrases."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, num_words, per_line)
    )


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for edit_index in range(num_edits):
        position = rng.randrange(len(words))
        new_word = f"edit{seed}x{edit_index}"
        words[position : position + 1] = rng.choice(
            [[new_word], [], [new_word, words[position]]]
        )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text: str | None, width: int = 5) -> list[tuple[str, ...]]:
    words = split_words((text or "").translate(_LOWER))
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def to_contiguous_ranges(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge integer positions into maximal half-open ranges."""
    positions = set(positions)
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with ID, text, ``extra_schema`` and conflicting columns."""
    docs = create_local_df(
        spark,
        rows,
        ", ".join(filter(None, ["doc_id bigint, text string", extra_schema])),
    )
    return docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def collect_and_check_passthrough(result: DataFrame) -> list[dict]:
    """Assert that the conflicting columns are unchanged and return the rows without them."""
    assert len(set(result.columns)) == len(result.columns)
    rows = result.toArrow().to_pylist()
    assert all(row.pop(name) == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def to_span_tuples(spans: list[dict]) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in spans]


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\n"),
    (9004, "x"),
    (9005, "Ünï cödé \U0001f695 \x00 日本語　\x0b\x0cEND \x1c\x85"),
    (9006, "a" * 20_000),
    (9007, "ha " * 5000),
    (9008, generate_text("very long", 40_000)),
    *[(9009, generate_text("repeated row", 90))] * 2,
    (9010, generate_text("one id", 70)),
    (9010, generate_text("two texts", 70)),
    (None, generate_text("no id", 80)),
    (None, generate_text("one id", 70)),
    (None, None),
    (-(2**63), generate_text("lowest id", 60)),
]
