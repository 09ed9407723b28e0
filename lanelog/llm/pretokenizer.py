"""Regex pre-tokenization that matches tokenizers built on Unicode 16.0.

Token ids must not change with the Unicode version of the `regex` package. Letters and digits added
after 16.0 are therefore treated as unassigned: neither letter, digit nor whitespace.
"""

import re

import regex

# The split pattern for the GPT-2 family of rank files. No token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The code points that became letters or digits after Unicode 16.0.
NEWER_UNICODE_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()

# A noncharacter, which Unicode guarantees will never be assigned.
_UNASSIGNED = "\uffff"


def _compile_newer_unicode_pattern() -> re.Pattern:
    """Compile a pattern matching the letters and digits added after Unicode 16.0.

    `re` checks ranges above U+FFFF one by one, so they are only tested for non-BMP characters.
    """
    ranges = [
        "-".join(chr(int(bound, 16)) for bound in hex_range.split("-"))
        for hex_range in NEWER_UNICODE_CODE_POINTS
    ]
    bmp_ranges = "".join(
        char_range for char_range in ranges if char_range < _UNASSIGNED
    )
    return re.compile(f"[{bmp_ranges}\U00010000-\U0010ffff](?<=[{''.join(ranges)}])")


_NEWER_UNICODE_PATTERN = _compile_newer_unicode_pattern()


class Pretokenizer:
    """Splits text into pre-tokens using `pattern`, which must have no capturing groups."""

    def __init__(self, pattern: str = SPLIT_PATTERN) -> None:
        self._pattern = regex.compile(pattern)

    def split(self, text: str) -> list[str]:
        """Return all matches of the pattern in `text`, in order."""
        if text.isascii() or not _NEWER_UNICODE_PATTERN.search(text):
            return self._pattern.findall(text, concurrent=False)
        matches = self._pattern.finditer(
            _NEWER_UNICODE_PATTERN.sub(_UNASSIGNED, text), concurrent=False
        )
        return [text[match.start() : match.end()] for match in matches]
