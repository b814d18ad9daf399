import os
import random

import pytest

WORDS = "alpha beta gamma delta loss ledger branch audit claim report river stone über señal état 12 7 won't it's".split()


@pytest.fixture()
def prose():
    """A maker of invented text: prose(n) gives n words, the same for each test."""
    rng = random.Random(5)
    return lambda n: " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ly", ".", ",\n"]) for _ in range(n))


@pytest.fixture(scope="session")
def tokenizer_text():
    def read(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
            return f.read()

    return read


#: Odd texts, made up for the tests: nothing, white space, control characters, one long word, repeats.
ODD = [None, "", " ", "\n\t  \r", "a", "A" * 5000, "x y " * 3000, "<|endoftext|> between <|endoftext|>", "\x00\x1c\x85  end", "𝔘𝔫𝔦 😀😀 漢字かな 한국어 \U0001d6a6࢏"]


@pytest.fixture()
def odd_texts():
    return list(ODD)


@pytest.fixture()
def as_docs(spark):
    """Documents with clashing extra columns, dealt over several partitions."""

    def make(texts, ids=None):
        rows = [(i, t, "en", "id", "text", 1.5) for i, t in zip(ids or range(len(texts)), texts, strict=True)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, id string, kept string, score double").repartition(3)

    return make
