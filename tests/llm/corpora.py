"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Rows = Sequence[tuple[int | None, str | None]]

SYLLABLES = {
    "aa": "ka lo mi ta ru ne po sa".split(),
    "bb": "sch ung ber ein ich ät öl ver".split(),
    "cc": "да но ки ру ле во жи та".split(),
}

# Column names that the operators use internally or that need special handling in Spark.
CONFLICTING_COLUMNS = (
    "row number place position key_0 origin document text_hash digest locator first blob findings "
    "node size label score predicted lang_pred shard slot length ids offset spans term phrase "
    "column_0 _metadata _salt a.b"
).split()


def make_words(seed: int, count: int, language: str = "aa") -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def make_passage(seed: int, count: int, language: str = "aa") -> str:
    """Generate a passage of random words separated by single spaces."""
    return " ".join(make_words(seed, count, language))


def make_prose(seed: int, lines: int = 4) -> str:
    """Generate text with two sentences per line."""
    sentences = [
        f"{make_passage(1000 * seed + n, 11).capitalize()}." for n in range(2 * lines)
    ]
    return "\n".join(map(" ".join, zip(sentences[::2], sentences[1::2])))


def junk(seed: int, lines: int = 4) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or one repeated word per line."""
    text = make_prose(seed, lines)
    repetitive = "\n".join(
        " ".join([line.split()[1]] * 22) for line in text.splitlines()
    )
    return [text.upper().replace(" ", "!! "), text.replace(" ", "### "), repetitive][
        seed % 3
    ]


def make_edge_case_rows(
    long_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with null or duplicate IDs and null, blank, duplicate or very long texts."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (None, None),
        (None, make_prose(904)),
        (None, make_prose(905)),
        (905, make_prose(905)),
        (906, make_prose(906)),
        (906, make_prose(906)),
        (907, make_prose(907)),
        (907, make_prose(908)),
        (-3, "İß 😀 x y\x00z \x1c<|endoftext|> it's  12,5"),
        (2**62, make_passage(909, long_words)),
    ]


def documents(
    spark: SparkSession, rows: Rows, extra: Sequence[str] = CONFLICTING_COLUMNS
) -> DataFrame:
    """Create a documents DataFrame, filling each extra column with its own name."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    columns |= {name: pa.repeat(name, len(rows)) for name in extra}
    return spark.createDataFrame(pa.table(columns))


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows))


def collect_retained_rows(df: DataFrame) -> Counter:
    """Return a filter's output as (doc_id, text) counts, asserting other columns are unchanged."""
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = df.collect()
    assert all(list(row[2:]) == CONFLICTING_COLUMNS for row in rows)
    return to_multiset(row[:2] for row in rows)


def id_order(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders IDs ascending, nulls last."""
    return doc_id is None, doc_id or 0
