"""Token counts per document by the whole-token shortcut.

Most pre-tokens (words with their leading space) are vocabulary entries
themselves.  :func:`whole_tokens` proves once, before any data is read, which
entries the tokenizer encodes alone as exactly one token.  Counting then adds
one for each pre-token in that set and runs merges only for the rest, once
per distinct pre-token.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskledger.llm.pretokens import SPLIT, split_pretokens, text_blocks
from riskledger.llm.vocabulary import Encoder, special_pattern, special_tokens

#: Distinct pre-tokens remembered per task before the memory of them starts afresh.
REMEMBERED = 400_000


def whole_tokens(tokenizer_json: str) -> set[str]:
    """The vocabulary strings that are one pre-token and encode alone as one token."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    strings = {tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())}
    strings = sorted(s for s in strings.difference(special_tokens(tokenizer_json)) if "�" not in s and SPLIT.fullmatch(s))
    encoded = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return {s for s, e in zip(strings, encoded, strict=True) if len(e.ids) == 1}


class MergedLengths(dict):
    """Tokens per pre-token: 1 for whole tokens, found by merging on first sight for others."""

    def __init__(self, tokenizer_json: str, whole: set[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.whole, self.encoder = whole, Encoder(tokenizer_json)

    def __missing__(self, pretoken: str) -> int:
        if len(self) >= len(self.whole) + REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        self[pretoken] = n = self.encoder.count(pretoken)
        return n


class TokenCounter:
    """Counts the tokens of whole texts; a special string in a text is one token."""

    def __init__(self, tokenizer_json: str, whole: set[str]):
        self.lengths = MergedLengths(tokenizer_json, whole)
        self.special = special_pattern(tokenizer_json)

    def count(self, text: str) -> int:
        parts = self.special.split(text)  # special strings stand at the odd places
        blocks = (block for part in parts[::2] for block in text_blocks(part))
        return len(parts) // 2 + sum(sum(map(self.lengths.__getitem__, split_pretokens(block))) for block in blocks)


def count_tokens(docs: DataFrame, tokenizer_json: str, max_tokens: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count of every whole text: (id, n_bytes, n_tokens, over_limit).

    ``tokenizer_json`` is the content of a byte-level BPE file of the
    tokenizers library.  No special tokens are added.  A null text counts as
    empty (0 bytes, 0 tokens); repeated rows and null ids give a row each;
    other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, whole_tokens(tokenizer_json)))  # bounded by the vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*shared.value)
        for batch in batches:
            counts = [counter.count(t) if t else 0 for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], pa.array(counts, pa.int64())], names=["id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    counted = texts.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit"))
