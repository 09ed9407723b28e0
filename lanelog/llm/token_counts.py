"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a text, ordered by end position. For each
position, the Viterbi recursion stores only the best score and the token count of that path, so no
back pointers or backtracking are needed.
"""

import heapq
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from operator import itemgetter

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lanelog.llm.batches import BoundedCache, sanitize_text, with_computed_columns

# Unigram tokenizers score an unknown character as the lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

# Matches a word with its leading SentencePiece whitespace markers.
_WORD_PATTERN = re.compile("▁*[^▁]+|▁+")

# (index of the last character, (length, score, whether the match is a vocabulary piece))
Match = tuple[int, tuple[int, float, bool]]


class UnigramCounter:
    """Counts the tokens of the segmentation with the highest sum of piece `scores`.

    As in unigram tokenizers, ties go to the path with the longer last piece. With `byte_fallback`,
    an unknown character counts as one token per UTF-8 byte; otherwise consecutive unknown
    characters count as one token. Scores are summed in double precision.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool = False,
        normalize: Callable[[str], str] = str,
    ) -> None:
        if not scores:
            raise ValueError("the vocabulary has no pieces")
        self.scores = dict(scores)
        self.byte_fallback = byte_fallback
        self.normalize = normalize

    @classmethod
    def from_model_file(cls, path: str) -> "UnigramCounter":
        """Load the pieces, scores and text normalization from a SentencePiece `.model` file.

        The model type is not validated: every model is treated as a unigram model.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [i for i in ids if not any(check(i) for check in reserved_checks)]
        return cls(
            {model.id_to_piece(i): model.get_score(i) for i in piece_ids},
            byte_fallback=any(map(model.is_byte, ids)),
            normalize=lambda text: model.normalize(text),
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in `text`."""
        normalized = self.normalize(text)
        if self._tokens_span_words:
            return self._best_path_length(normalized)
        return sum(
            map(self._word_counts.__getitem__, _WORD_PATTERN.findall(normalized))
        )

    def _best_path_length(self, text: str) -> int:
        best_scores = [0.0] + [-float("inf")] * len(text)
        token_counts = [0] * len(best_scores)
        unknown_run_end = -1
        for last_index, (length, score, is_piece) in self._matches(text):
            end = last_index + 1
            start = end - length
            score += best_scores[start]
            if score > best_scores[end]:
                best_scores[end] = score
                if is_piece:
                    token_counts[end] = token_counts[start] + 1
                elif self.byte_fallback:
                    token_counts[end] = token_counts[start] + len(
                        text[last_index].encode()
                    )
                else:
                    token_counts[end] = token_counts[start] + (unknown_run_end != start)
                    unknown_run_end = end
        return token_counts[-1]

    def _matches(self, text: str) -> Iterator[Match]:
        """Return matches ordered by end position, longest first so that longer pieces win ties."""
        piece_matches = self._automaton.iter(text)
        if self._alphabet.issuperset(text):
            return piece_matches
        unknown = (1, self._unknown_score, False)
        oov_matches = (
            (i, unknown) for i, char in enumerate(text) if char not in self._alphabet
        )
        return heapq.merge(piece_matches, oov_matches, key=itemgetter(0))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score, True))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _alphabet(self) -> frozenset[str]:
        return frozenset(piece for piece in self.scores if len(piece) == 1)

    @cached_property
    def _unknown_score(self) -> float:
        return min(self.scores.values()) - UNKNOWN_PENALTY

    @cached_property
    def _tokens_span_words(self) -> bool:
        """Whether a token can cross a word boundary. If not, words can be counted independently."""
        return "▁" not in self.scores or not all(
            map(_WORD_PATTERN.fullmatch, self.scores)
        )

    @cached_property
    def _word_counts(self) -> BoundedCache:
        return BoundedCache(self._best_path_length)

    def __getstate__(self) -> dict:
        """Exclude cached properties from pickling; each task builds its own automaton."""
        return {
            name: getattr(self, name)
            for name in ("scores", "byte_fallback", "normalize")
        }


def with_token_counts(
    docs: DataFrame, counter: UnigramCounter, text: str = "text"
) -> DataFrame:
    """Add or replace `n_tokens`, the token count of each full text.

    Null and empty texts have 0 tokens. Every row is counted independently, including duplicates.
    """

    def count_tokens(texts: pa.Array) -> list[list[int]]:
        return [list(map(counter.count, texts.to_pylist()))]

    return with_computed_columns(
        docs, sanitize_text(text), count_tokens, "n_tokens bigint"
    )


def token_totals(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate `documents`, `tokens` and `longest` (max tokens) per group, including null keys."""
    return df.groupBy(*group_cols).agg(
        F.expr("count(1) AS documents"),
        F.expr("sum(n_tokens) AS tokens"),
        F.expr("max(n_tokens) AS longest"),
    )
