"""Splitting text into the pieces within which a byte-level BPE merges."""

import re
from collections.abc import Iterator

import regex
from tokenizers.pre_tokenizers import ByteLevel

#: The split pattern of the byte-level vocabularies: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(SPLIT_PATTERN)

#: Characters outside the blocks whose letters and digits every Unicode version since 15 agrees on.
UNSETTLED = re.compile(
    "[^\\x00-\\u0557\\u0590-\\u088e\\u0900-\\u0c5b\\u0cdd-\\u208e\\u20a0-\\ua7cd\\uac00-\\uffff"
    "\\U0001f000-\\U0001faff\\U00020000-\\U0002b739]"
)
LIBRARY_SPLIT = ByteLevel(add_prefix_space=False, use_regex=True)

#: A single space between two letters always starts a new pre-token, so text may be cut before it.
SAFE_CUT = regex.compile(r"(?<=\p{L})(?= \p{L})")

#: Characters handled at once; bounds the lists made from a very long text.
BLOCK_CHARS = 1 << 20


def text_blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """Cut a long text into blocks whose pre-tokens, taken together, are those of the whole text."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def split_pretokens(text: str) -> list[str]:
    """The pre-tokens of ``text`` in order.

    Newly assigned letters may count as letters here and not in the tokenizer
    libraries, so texts with such characters are split by the library itself.
    """
    if text.isascii() or not UNSETTLED.search(text):
        return SPLIT.findall(text)
    return [text[a:b] for _, (a, b) in LIBRARY_SPLIT.pre_tokenize_str(text)]
