"""Small hand-built test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "en": "th he in er an re on at en nd ing ly wh sh ou ea".split(),
    "de": "ch sch ei ie ung ge ver ü ä ö ß tz pf keit au be".split(),
    "fr": "é è ê eau ou oi ai que ment tre ç eux elle ier vi pa".split(),
}
# Column names that operators use for their output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score size copies copy row result added key print identity group shard slot new_shard "
    "file block document lang_pred n_words tokens count _metadata _salt a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "no\u00a0break\u2003em\x1cseparator\x85next",
    "İI ΟΔΟΣ ǅ J\u030c e\u0301 \U0001f600 \x00 漢字かな",
    "12 345 -- !!",
    "a b c a b c a b c\na b c a b c a b c\n\n \n \n#*$%&|<>",
    "x" * 70_000,
]


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    """Generate sentences of synthetic words from the syllables of ``lang``."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 10 + [",", "."]) for word in words)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace (reference implementation)."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of English documents from a single source, with IDs starting at 0."""
    return make_df(
        spark, DOCUMENT_SCHEMA, ((i, text, "en", "web") for i, text in enumerate(texts))
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, extreme IDs and texts, and duplicate rows and IDs."""
    rows = [
        (i, text, "en", "web")
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 150_000)])
    ]
    rows += [
        (None, generate_text(2), "en", "web"),
        (None, generate_text(3), None, None),
        (None,) * 4,
    ]
    rows += [
        (-(2**63), generate_text(4), None, "books"),
        (2**63 - 1, generate_text(5), "en", None),
    ]
    return (
        rows
        + [(50, generate_text(6), "en", "books")] * 3
        + [(50, generate_text(7), "en", "books")]
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` to ``docs``, with the column name as its value."""
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(result: DataFrame, *overwritten: str) -> None:
    """Assert that column names are unique and conflicting columns are unchanged unless ``overwritten``."""
    assert len(set(result.columns)) == len(result.columns)
    preserved = tuple(name for name in CONFLICTING_COLUMNS if name not in overwritten)
    assert set(result.select(*(f"`{name}`" for name in preserved)).collect()) == {
        preserved
    }
