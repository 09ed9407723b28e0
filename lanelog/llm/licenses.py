"""Find license notices anywhere in texts, using only built-in Spark functions.

Templates are split into pieces, and texts into sliding windows that overlap enough for every
piece-sized span to fit in one window. MinHash LSH pairs windows with pieces. Each collision aligns
the template with a candidate passage, which is then verified by exact shingle containment.
Candidate generation runs in the scan stage; only candidate passages are shuffled.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanelog.llm.batches import sanitize_text
from lanelog.operators.joins import join_lookup
from lanelog.sources.scratch import checkpointed, checkpointed_with

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8
WINDOW_STRIDE = 5
PIECE_SHINGLES = WINDOW_SHINGLES - WINDOW_STRIDE + 1

MIN_CONTAINMENT = 0.8
COLLISION_PROBABILITY = 0.999

# More rows make a band more selective, so use as many as fit in this signature length.
SIGNATURE_BUDGET = 64

# Maximum number of band keys (about 120 bytes each) broadcast per pass over the texts.
MAX_BROADCAST_KEYS = 500_000

_SHINGLE_COLUMNS = [f"shingle_{i}" for i in range(WINDOW_SHINGLES)]


@dataclass(frozen=True)
class Banding:
    """MinHash LSH parameters: `bands` bands of `rows` hash values each."""

    bands: int
    rows: int

    @classmethod
    def guaranteeing(cls, similarity: float, probability: float) -> "Banding":
        """Choose a banding that reaches the collision `probability` at this Jaccard `similarity`."""

        def build_banding(rows: int) -> Banding:
            return cls(
                math.ceil(math.log1p(-probability) / math.log1p(-(similarity**rows))),
                rows,
            )

        candidates = map(build_banding, range(WINDOW_SHINGLES, 1, -1))
        return next(
            (c for c in candidates if c.bands * c.rows <= SIGNATURE_BUDGET),
            build_banding(1),
        )

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two sets of this similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def with_keys(self, df: DataFrame, shingle_exprs: list[str]) -> DataFrame:
        """Explode each set of hashed shingles into one row per band, with its `band_key`."""

        def build_minhash_expr(row: int) -> str:
            hashes = (
                f"xxhash64({shingle} ^ seed ^ {row})" for shingle in shingle_exprs
            )
            return f"least({', '.join(hashes)})"

        seeds = F.array(*(F.xxhash64(F.lit(band)) for band in range(self.bands)))
        key = F.expr(" ^ ".join(map(build_minhash_expr, range(self.rows))))
        return (
            df.withColumn("seed", F.explode(seeds))
            .withColumn("band_key", key)
            .drop("seed")
        )


def jaccard_lower_bound(piece_shingles: int, min_containment: float) -> float:
    """Return the minimum Jaccard similarity of a piece and a window meeting `min_containment`.

    If a copy of a template retains `min_containment` of its shingles, so does one of its pieces.
    """
    min_shared = math.ceil(min_containment * piece_shingles)
    return min_shared / (WINDOW_SHINGLES + piece_shingles - min_shared)


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    text_col: str = "text",
    min_containment: float = MIN_CONTAINMENT,
    probability: float = COLLISION_PROBABILITY,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return one row per notice in `docs` that matches one of the `templates` (`license`, `text`).

    The columns are `doc_id`, `license`, the half-open range `first_word` to `end_word`, the words
    in that range as `notice`, and `containment`: the fraction of the template's distinct shingles
    found in the passage, at least `min_containment`. Such a passage is retrieved with at least the
    given `probability`. Matching ignores case and punctuation.

    When several templates match one passage, the best is chosen by containment, then template
    length, then license name, all descending. Texts of any length are scanned in full. Null or
    empty texts, empty tables and templates shorter than one shingle produce no matches. Duplicate
    rows count once, rows with the same ID (including null) are treated as one document, and other
    columns are ignored. More than `max_broadcast_keys` band keys require multiple passes.
    """
    templates = _prepare_templates(templates)
    pieces, stats = checkpointed_with(
        _split_templates(templates),
        "count(1) AS pieces",
        "nvl(max(template_words), 0) AS longest",
        "collect_set(size(array_distinct(piece))) AS sizes",
    )
    piece_sizes = stats["sizes"] or [PIECE_SHINGLES]
    min_similarity = min(
        jaccard_lower_bound(size, min_containment) for size in piece_sizes
    )
    banding = Banding.guaranteeing(min_similarity, probability)
    # Pad short pieces with their first shingle, which does not change their MinHash values.
    shingle_exprs = [f"nvl(get(piece, {i}), piece[0])" for i in range(PIECE_SHINGLES)]
    windows = banding.with_keys(_windows(docs, text_col), _SHINGLE_COLUMNS)
    batch_size = max(max_broadcast_keys // banding.bands, 1)
    passages = []
    for offset in range(0, max(stats["pieces"], 1), batch_size):
        batch = pieces.where(F.col("piece_no").between(offset + 1, offset + batch_size))
        collisions = windows.join(
            F.broadcast(banding.with_keys(batch, shingle_exprs)), "band_key"
        )
        passages.append(_extract_passages(collisions, min_containment))
    verified = _verify_matches(
        reduce(DataFrame.union, passages).distinct(), templates, min_containment
    )
    return _suppress_overlapping_matches(verified, stats["longest"])


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words_col: str) -> str:
    first_words = (
        f"slice({words_col}, 1, greatest(size({words_col}) - {SHINGLE_WORDS - 1}, 0))"
    )
    return f"transform({first_words}, (word, at) -> slice({words_col}, at + 1, {SHINGLE_WORDS}))"


def _prepare_templates(templates: DataFrame) -> DataFrame:
    tokenized = templates.select(
        F.col("license").cast("string"), _words(sanitize_text("text")).alias("words")
    )
    valid_templates = tokenized.where(F.size("words") >= SHINGLE_WORDS).distinct()
    return checkpointed(
        valid_templates.selectExpr(
            "monotonically_increasing_id() AS template_id",
            "license",
            "size(words) AS template_words",
            f"{_build_shingles('words')} AS shingles",
        )
    )


def _split_templates(templates: DataFrame) -> DataFrame:
    """Split templates into pieces of hashed shingles. The last may overlap to stay full length."""
    last_offset = f"greatest(size(shingles) - {PIECE_SHINGLES}, 0)"
    offsets = f"array_union(sequence(0, {last_offset}, {PIECE_SHINGLES}), array({last_offset}))"
    return templates.selectExpr("*", f"explode({offsets}) AS offset").selectExpr(
        "template_id",
        "template_words",
        "offset",
        f"transform(slice(shingles, offset + 1, {PIECE_SHINGLES}), s -> xxhash64(s)) AS piece",
        "row_number() OVER (ORDER BY template_id, offset) AS piece_no",
    )


def _windows(docs: DataFrame, text_col: str) -> DataFrame:
    """Return each window's `start` and hashed shingles, as scalar columns for Spark codegen."""
    tokenized = docs.select("doc_id", _words(sanitize_text(text_col)).alias("words"))
    starts = f"sequence(0, greatest(size(words) - {SHINGLE_WORDS}, 0), {WINDOW_STRIDE})"
    offsets = range(WINDOW_SHINGLES + SHINGLE_WORDS - 1)
    words = [F.get("words", F.col("start") + offset) for offset in offsets]
    hashes = {
        name: F.xxhash64(*words[i : i + SHINGLE_WORDS])
        for i, name in enumerate(_SHINGLE_COLUMNS)
    }
    return tokenized.selectExpr("*", f"explode({starts}) AS start").withColumns(hashes)


def _extract_passages(collisions: DataFrame, min_containment: float) -> DataFrame:
    """Align the template on a shared shingle and extract the passage, padded for insertions."""
    shifts = (
        f"{i} - nullif(array_position(piece, {s}), 0)"
        for i, s in enumerate(_SHINGLE_COLUMNS)
    )
    aligned = collisions.selectExpr(
        "*",
        f"int(start + coalesce({', '.join(shifts)}) + 1 - offset) AS origin",
        f"int(ceil(template_words * {1 - min_containment:.6f})) AS margin",
    )
    padded = aligned.selectExpr("*", "greatest(origin - margin, 0) AS passage_start")
    passage_end = "origin + template_words + margin"
    return padded.selectExpr(
        "doc_id",
        "template_id",
        "greatest(origin, 0) AS first_word",
        "least(origin + template_words, size(words)) AS end_word",
        "passage_start",
        f"slice(words, passage_start + 1, {passage_end} - passage_start) AS passage",
    )


def _verify_matches(
    passages: DataFrame, templates: DataFrame, min_containment: float
) -> DataFrame:
    shared_count = f"size(array_intersect(shingles, {_build_shingles('passage')}))"
    notice = "slice(passage, first_word - passage_start + 1, end_word - first_word)"
    scored = join_lookup(passages, templates, ["template_id"]).selectExpr(
        "doc_id",
        "license",
        "first_word",
        "end_word",
        f"{shared_count} / size(array_distinct(shingles)) AS containment",
        f"array_join({notice}, ' ') AS notice",
    )
    return scored.where(F.col("containment") >= min_containment).distinct()


def _suppress_overlapping_matches(matches: DataFrame, max_words: int) -> DataFrame:
    """Drop matches that overlap a higher-priority match by more than half of the shorter one."""
    priority = F.expr(
        "struct(containment, end_word - first_word AS words, license, first_word)"
    )
    window = (
        Window.partitionBy("doc_id")
        .orderBy("first_word")
        .rangeBetween(-max_words, max_words)
    )
    other_end = "rival.first_word + rival.words"
    overlap = f"least({other_end}, end_word) - greatest(rival.first_word, first_word)"
    is_suppressed = (
        f"rival > merit AND 2 * ({overlap}) > least(rival.words, merit.words)"
    )
    scored = matches.withColumns(
        {"merit": priority, "rivals": F.collect_list(priority).over(window)}
    )
    return scored.where(f"NOT exists(rivals, rival -> {is_suppressed})").select(
        *matches.columns
    )
