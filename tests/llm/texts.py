"""Synthetic texts, including deliberate edge cases, and helpers for the corpus tests."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.support import collect_by_key

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "a",
    "two words",
    "12 345 ... !!!",
    "MiXeD Case ÉCOLE İstanbul STRAßE ΣΊΣΥΦΟΣ",
    "no break em\u0085next\x1cfile\x00nul",
    "it's they'RE we'll ''d  spaced   out \n\n",
    "日本語のテキスト、句読点つき。 😀👩‍👩‍👧 é",
    "<|endoftext|> <s> <unk> <0x41> ▁▁marks",
    "same same same same same same",
]


def prose(seed: int, words: int, syllables: str = "ta ri mo sen ul ke dor ai") -> str:
    """Generate sentences of random words built from `syllables`."""
    rng = Random(seed)
    syllable_pool = syllables.split()
    tokens = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = [
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).rstrip()


def documents(texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with IDs starting at 0, coalesced to two partitions."""
    return make_df("doc_id bigint, text string", enumerate(texts)).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*names, "row", "odd name.1")}
    )


def ascii_words(
    text: str | None, pattern: bytes = rb"[^\x20\x09-\x0D]+"
) -> list[bytes]:
    """Return all matches of `pattern` after lowercasing ASCII letters."""
    return re.findall(pattern, (text or "").encode().lower())


def read_sample_column(
    data_dir: str, table: str, column: str, key: str = "doc_id"
) -> dict:
    """Read one column of a sample table into a dict indexed by the `key` column."""
    data = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(data[key], data[column]))


def collect_by_doc(df: DataFrame, *columns: str) -> dict:
    """Collect `columns` into a dict keyed by `doc_id`."""
    return collect_by_key(df, *columns, key="doc_id")
