"""Tests for the helpers shared by all corpus operators."""

import zlib

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lanelog.llm import batches
from lanelog.llm.arrays import split_words
from lanelog.llm.sampling import bounded_sample, in_fold
from tests.builders import make_df
from tests.llm.texts import ascii_words, documents
from tests.support import final_plan


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZé \t\n\x00 ", max_size=12), max_size=6))
def test_split_words_returns_words_and_byte_offsets(texts):
    words = split_words(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, words.bounds, words.bounds[1:]):
        tokens = [
            word.encode()
            for word in words.distinct.take(words.ids[start:end]).to_pylist()
        ]
        spans = zip(words.first_bytes[start:end], words.byte_lengths[start:end])
        assert tokens == ascii_words(text)
        assert tokens == [
            text.encode()[pos : pos + length].lower() for pos, length in spans
        ]


def test_iter_slices_bounds_slice_size_and_preserves_all_rows():
    texts = pa.array(["aaaa", "bbbb", "c" * 50, "", "dddd"])
    chunks = [chunk.to_pylist() for chunk in batches.iter_slices(texts, 10)]
    assert chunks == [["aaaa", "bbbb"], ["c" * 50], ["", "dddd"]]


def test_bounded_cache_clears_when_full(monkeypatch):
    monkeypatch.setattr(batches, "MEMO_BYTES", 1000)
    cache = batches.BoundedCache(str.upper)
    assert [cache[f"w{i}"] for i in range(100)] == [f"W{i}" for i in range(100)]
    assert len(cache) < 10


def test_filter_on_computed_columns_evaluates_udf_once_without_shuffle():
    def compute_lengths(texts: pa.Array) -> list[list[int]]:
        return [[len(text) for text in texts.to_pylist()]] * 2

    docs = documents(["ab", None])
    lengths_df = batches.with_computed_columns(
        docs, batches.sanitize_text("text"), compute_lengths, "a int, b int"
    )
    plan = final_plan(lengths_df.where("a > 0 AND b > 0"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_sanitize_text_replaces_invalid_utf8(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert invalid_df.select(batches.sanitize_text("text")).first()[0] == "a�b"


def test_fold_assignment_uses_crc32_of_string_id():
    ids = [None, *range(-20, 20)]
    actual = dict(
        make_df("id bigint", zip(ids)).select("id", in_fold("id", 5, 0)).collect()
    )
    assert actual == {
        i: i is not None and zlib.crc32(str(i).encode()) % 5 == 0 for i in ids
    }


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    df = spark.range(5000).select(F.col("id").alias("key"))
    samples = [sorted(bounded_sample(df.repartition(n), 100).collect()) for n in (1, 7)]
    assert samples[0] == samples[1] and len(samples[0]) == 100
    assert bounded_sample(df.limit(30), 100).count() == 30
