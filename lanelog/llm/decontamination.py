"""Find and remove benchmark passages in training texts.

Each task builds an FM-index over a shard of its texts and searches it for every window of the
benchmark. The corpus is read once and never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanelog.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    sorted_distinct,
    split_words,
)
from lanelog.llm.batches import (
    pack_rows_with_text,
    temp_column_name,
    sanitize_text,
    with_computed_columns,
)
from lanelog.llm.fm_index import FmIndex
from lanelog.operators.joins import materialize_lookup
from lanelog.sources.scratch import checkpointed

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
SHARD_BYTES = 4 * 2**20

# Maximum size of the benchmark text sent to the tasks in one pass.
BLOCK_BYTES = 8 * 2**20

# Every ASCII character except digits and lowercase letters is a word separator.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_SPANS_TYPE = (
    "array<struct<first_word: int, end_word: int, first_byte: int, end_byte: int>>"
)
_MATCHES_SCHEMA = f"n_words bigint, spans {_SPANS_TYPE}, item_ids array<string>"

# In a shard's index, symbol 1 terminates a text so matches cannot span texts. Word IDs start at 2.
_TEXT_END, _FIRST_WORD = 1, 2


@dataclass(frozen=True)
class _Windows:
    """The n-grams to search for, stored as ranges over the `words` of a benchmark block."""

    words: TokenizedTexts
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, block: DataFrame, window_words: int) -> "_Windows":
        table = block.toArrow()
        words = split_words(table["text"].combine_chunks(), SEPARATORS)
        lengths = np.minimum(words.counts, window_words)
        window_counts = np.where(lengths, words.counts - lengths + 1, 0)
        items = lengths_to_parent_indices(window_counts)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        return cls(
            words, starts, lengths[items], items, table["item_id"].combine_chunks()
        )

    def find_in(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Index one shard and return each text's word count, matched spans and item IDs."""
        shard = split_words(texts, SEPARATORS)
        index = FmIndex(np.insert(shard.ids + _FIRST_WORD, shard.bounds[1:], _TEXT_END))
        shard_word_ids = pc.index_in(self.words.distinct, shard.distinct).fill_null(
            -_FIRST_WORD
        )
        symbols = shard_word_ids.to_numpy()[self.words.ids] + _FIRST_WORD
        first_rows, counts = index.search(symbols, self.starts, self.lengths)

        # Identical windows match the same index rows, so deduplicate and locate each phrase once.
        matched_windows = np.flatnonzero(counts)
        keys = first_rows[matched_windows] << 32 | self.lengths[matched_windows]
        _, first_indices, window_to_phrase = np.unique(
            keys, return_index=True, return_inverse=True
        )
        phrases = matched_windows[first_indices]
        positions = index.locate(concat_ranges(first_rows[phrases], counts[phrases]))
        hit_to_phrase = lengths_to_parent_indices(counts[phrases])

        text_starts = lengths_to_offsets(shard.counts + 1)
        hit_to_text = np.searchsorted(text_starts, positions, "right") - 1
        spans = _merge_spans(
            shard, text_starts, positions, self.lengths[phrases][hit_to_phrase]
        )
        hit_texts, items = _match_texts_to_items(
            hit_to_text, hit_to_phrase, window_to_phrase, self.items[matched_windows]
        )
        return (
            shard.counts,
            spans,
            to_list_array(self.item_ids.take(items), hit_texts, len(texts)),
        )


def _merge_spans(
    shard: TokenizedTexts,
    text_starts: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray,
) -> pa.Array:
    """Merge overlapping or adjacent matches into a list of spans per text."""
    starts = np.sort(positions)
    ends = np.sort(positions + lengths)
    is_span_start = starts > np.append(-1, ends)[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    text_indices = np.searchsorted(text_starts, starts, "right") - 1
    first_words = starts - text_indices
    last_words = ends - text_indices - 1
    spans = pa.StructArray.from_arrays(
        [
            starts - text_starts[text_indices],
            ends - text_starts[text_indices],
            shard.first_bytes[first_words],
            shard.first_bytes[last_words] + shard.byte_lengths[last_words],
        ],
        ["first_word", "end_word", "first_byte", "end_byte"],
    )
    return to_list_array(spans, text_indices, len(shard.counts))


def _match_texts_to_items(
    texts: np.ndarray,
    text_phrases: np.ndarray,
    item_phrases: np.ndarray,
    items: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text, item) pairs that share a phrase, sorted by text."""

    def deduplicate_pairs(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(sorted_distinct(left << 32 | right), 2**32)

    texts, phrases = deduplicate_pairs(texts, text_phrases)
    item_phrases, items = deduplicate_pairs(item_phrases, items)
    item_starts = np.searchsorted(item_phrases, phrases)
    item_counts = np.searchsorted(item_phrases, phrases, "right") - item_starts
    return deduplicate_pairs(
        np.repeat(texts, item_counts), items[concat_ranges(item_starts, item_counts)]
    )


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing each full text's overlap with `benchmark` (`item_id`, `text`).

    A window is `window_words` consecutive words of an item, or all words of a shorter item.
    Matching ignores ASCII case and ASCII punctuation. These columns are added or overwritten:

    - `spans`: the merged window matches, as half-open ranges of words and of UTF-8 bytes
    - `item_ids`: the IDs of items with a matching window, as sorted distinct strings
    - `n_words` and `n_hit`: the total word count and the number of words inside spans
    - `contaminated`: whether `n_hit` is positive and at least `percent` percent of `n_words`

    Null and empty texts in either table have no words. An item with a null ID still matches but is
    omitted from `item_ids`. Duplicate documents get identical results, and duplicate items count
    once. A benchmark larger than `block_bytes` is split into blocks, each taking a pass over `docs`.
    """

    def search_block(df: DataFrame, block: DataFrame) -> DataFrame:
        windows = _Windows.of(block, window_words)
        return with_computed_columns(
            df, sanitize_text(text_col), windows.find_in, _MATCHES_SCHEMA, shard_bytes
        )

    first_block, *remaining_blocks = _split_benchmark(benchmark, block_bytes)
    annotated = search_block(docs, first_block)
    if remaining_blocks:
        digest = F.sha2(sanitize_text(text_col), 256)
        hits = (
            search_block(docs.select(text_col), block).where("size(spans) > 0")
            for block in remaining_blocks
        )
        checkpoints = [
            checkpointed(h.select(digest.alias("digest"), "spans", "item_ids"))
            for h in hits
        ]
        annotated = _merge_hits(annotated, digest, reduce(DataFrame.union, checkpoints))
    n_hit = F.expr(
        "aggregate(spans, 0L, (words, span) -> words + span.end_word - span.first_word)"
    )
    return annotated.withColumns(
        {
            "item_ids": F.array_sort(F.array_distinct(F.array_compact("item_ids"))),
            "n_hit": n_hit,
        }
    ).withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words")
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Hash-partition the benchmark into blocks measuring at most `block_bytes` plus one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    items, item_bytes, num_blocks = items.distinct(), F.octet_length("text") + 16, 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        largest_size = block_sizes.agg(F.max("bytes")).first()[0] or 0
        if largest_size <= block_bytes:
            return (items.where(block_id == i) for i in range(num_blocks))
        num_blocks = num_blocks * largest_size // block_bytes + 1


def _merge_hits(annotated: DataFrame, digest: Column, hits: DataFrame) -> DataFrame:
    """Merge `hits` from the remaining blocks into `annotated`, joining on the text `digest`."""
    key_col = temp_column_name()
    spans_col = temp_column_name()
    items_col = temp_column_name()
    hits_by_digest = (
        hits.distinct()
        .groupBy(F.col("digest").alias(key_col))
        .agg(
            F.flatten(F.collect_list("spans")).alias(spans_col),
            F.flatten(F.collect_list("item_ids")).alias(items_col),
        )
    )
    merged_spans = f"""aggregate(
        array_sort(concat(spans, nvl({spans_col}, array()))),
        CAST(array() AS {_SPANS_TYPE}),
        (done, span) -> CASE
            WHEN size(done) = 0 OR span.first_word > element_at(done, -1).end_word
                THEN array_append(done, span)
            ELSE array_append(slice(done, 1, size(done) - 1), named_struct(
                'first_word', element_at(done, -1).first_word,
                'end_word', greatest(element_at(done, -1).end_word, span.end_word),
                'first_byte', element_at(done, -1).first_byte,
                'end_byte', greatest(element_at(done, -1).end_byte, span.end_byte))) END)"""
    return (
        annotated.join(
            materialize_lookup(hits_by_digest), digest == F.col(key_col), "left"
        )
        .withColumn("spans", F.expr(merged_spans))
        .withColumn("item_ids", F.expr(f"concat(item_ids, nvl({items_col}, array()))"))
        .drop(key_col, spans_col, items_col)
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the byte ranges in `spans` from `text`, leaving the rest unchanged."""

    def extract_unmatched_segments(data: Column) -> Column:
        starts = F.array_prepend(spans["end_byte"], 0)
        ends = F.array_append(spans["first_byte"], F.length(data))
        return F.zip_with(
            starts, ends, lambda a, b: F.substring(data, a + 1, b - a).cast("string")
        )

    # Bind the bytes through a single-element array to avoid copying them for every span.
    data = F.array(F.make_valid_utf8(text).cast("binary"))
    cleaned = F.array_join(F.transform(data, extract_unmatched_segments)[0], "")
    return F.when(F.size(spans) > 0, cleaned).otherwise(text)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options: int
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest.

    Documents with no matches, including null and empty ones, are unchanged, as are all other
    columns. `options` are passed to `with_contamination`.
    """
    packed = pack_rows_with_text(docs, text_col)
    uncontaminated = with_contamination(packed, benchmark, **options).where(
        "NOT contaminated"
    )
    cleaned = F.col("row").withField(
        text_col, remove_spans(F.col("text"), F.col("spans"))
    )
    return uncontaminated.select(cleaned.alias("row")).select("row.*")
