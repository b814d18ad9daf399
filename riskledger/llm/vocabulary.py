"""Reading byte-level BPE vocabularies kept as JSON."""

import json
import re
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from riskledger.llm.pretokens import SPLIT_PATTERN, text_blocks

#: A run of white space that only the tokenizers library encodes: tiktoken's pattern search fails at about a million characters.
LONG_SPACE = re.compile(r"(?<!\s)\s{100000}")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary's strings."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def special_tokens(tokenizer_json: str) -> dict[str, int]:
    """Strings taken out of a text before the rest is split, with their ids."""
    return {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}


def special_pattern(tokenizer_json: str) -> re.Pattern:
    """Finds the special strings in a text, each as the pattern's one group."""
    return re.compile(f"({'|'.join(map(re.escape, special_tokens(tokenizer_json))) or '(?!)'})")


def token_bytes(tokenizer_json: str) -> dict[bytes, int]:
    """Bytes of every ordinary token with its id.

    Raises ValueError unless the merges stand in the order of the ids they
    make, which is what lets ids serve as merge ranks.
    """
    model, special, byte_of = json.loads(tokenizer_json)["model"], special_tokens(tokenizer_json), byte_alphabet()
    made = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if model["type"] != "BPE" or made != sorted(made):
        raise ValueError("the vocabulary's ids don't follow the order of its merges")
    return {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


class Encoder:
    """Gives the ids of the tokenizer: through tiktoken, which is faster, or the tokenizers library where white space runs long."""

    def __init__(self, tokenizer_json: str):
        self.json, self.special = tokenizer_json, special_pattern(tokenizer_json)
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=token_bytes(tokenizer_json), special_tokens=special_tokens(tokenizer_json))

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.json)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; a special string in it is one token."""
        if not LONG_SPACE.search(text):
            return self.fast.encode_to_numpy(text, allowed_special="all")
        # The library needs far more memory for each token, so it gets a block at a time.
        blocks = (block for part in self.special.split(text) for block in text_blocks(part))
        return np.concatenate([np.array(self.library.encode(block, add_special_tokens=False).ids, np.uint32) for block in blocks])

    def count(self, pretoken: str) -> int:
        """How many tokens a pre-token makes."""
        return len(self.encode(pretoken) if LONG_SPACE.match(pretoken) else self.fast.encode_ordinary(pretoken))
