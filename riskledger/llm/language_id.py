"""Language identification from averaged subword embeddings.

Every run of 2 to 4 bytes of the lower-cased text is hashed to a row of an
embedding table; the mean of those rows goes through a linear softmax.  Both
layers are trained by stochastic gradient descent in numpy on a bounded
sample of labelled documents.  A share of the sample is kept out of training
to calibrate the probabilities and to find the score below which a prediction
is not to be trusted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Labelled documents of each language that are fitted on at most, chosen by hash.
MAX_PER_LANGUAGE = 250

UNKNOWN = "und"
BUCKETS = 1 << 14
#: Digits, punctuation and white space all count as one space.
PLAIN = bytes(b if chr(b).isalpha() or b >= 128 else 32 for b in range(256))


def subword_buckets(text: str) -> np.ndarray:
    """The hash buckets of all 2-, 3- and 4-byte subwords of ``text``."""
    data = np.frombuffer(f" {text.lower()} ".encode().translate(PLAIN), np.uint8).astype(np.uint32)
    gram, found = data, []
    for n in (2, 3, 4):
        gram = gram[:-1] * np.uint32(257) + data[n - 1 :] if n < 4 else gram[:-1] * np.uint32(65_599) + data[3:]
        found.append((gram * np.uint32(2_654_435_761)) >> np.uint32(32 - 14))
        if not len(gram):
            break
    return np.concatenate(found)


def subword_shares(text: str, block: int = 1 << 20) -> np.ndarray:
    """How the subwords of a whole text spread over the buckets; sums to 1."""
    counts = np.zeros(BUCKETS)
    for start in range(0, max(len(text), 1), block):
        counts += np.bincount(subword_buckets(text[start : start + block]), minlength=BUCKETS)
    return counts / max(counts.sum(), 1.0)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Scores per bucket and language: the product of the embedding table and the softmax layer."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    least_score: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability; ``und`` and 0 for a text without letters."""
        if not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        p = softmax(subword_shares(text) @ self.scores + self.bias)
        return self.languages[int(p.argmax())], float(p.max())


def fit(shares: list[np.ndarray], labels: list[str], dimensions: int = 16, epochs: int = 30, batch: int = 32, rate: float = 0.5, rejected: float = 0.001, seed: int = 7) -> LanguageModel:
    """Train on the subword shares of labelled texts; ``rejected`` is the share of right held-back predictions that the score limit may turn away."""
    if not shares:
        raise ValueError("no labelled text to learn a language from")
    languages = sorted(set(labels))
    x = np.stack(shares)
    y = np.eye(len(languages), dtype=np.float32)[[languages.index(label) for label in labels]]
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    held, train = np.split(order, [len(x) // 5 if len(x) >= 20 else 0])
    embedding = rng.normal(0, 1.0, (BUCKETS, dimensions)).astype(np.float32)
    layer, bias = np.zeros((dimensions, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for some in np.array_split(rng.permutation(train), max(1, len(train) // batch)):
            hidden = x[some] @ embedding
            error = (softmax(hidden @ layer + bias) - y[some]) / len(some)
            used = np.flatnonzero(x[some].any(axis=0))
            embedding[used] -= step * BUCKETS**0.5 * (x[some][:, used].T @ (error @ layer.T))
            layer -= step * hidden.T @ error
            bias -= step * error.sum(axis=0)
    scores, held = embedding @ layer, held if len(held) else train
    raw, truth = x[held] @ scores + bias, y[held].argmax(axis=1)
    losses = {t: -np.log(softmax(raw * t)[np.arange(len(held)), truth] + 1e-9).mean() for t in np.geomspace(0.1, 30, 40)}
    sharpness = min(losses, key=losses.get)
    p = softmax(raw * sharpness)
    right = p.max(axis=1)[p.argmax(axis=1) == truth]
    least = min(float(np.quantile(right, rejected)) if len(right) else 0.0, 0.5)
    return LanguageModel(languages, (scores * sharpness).astype(np.float32), bias * sharpness, least)


def _first_of_each_language(rows: DataFrame) -> DataFrame:
    """At most ``MAX_PER_LANGUAGE`` rows of each language, those with the smallest draws."""
    chosen = Window.partitionBy("lang").orderBy("draw", *[c for c in rows.columns if c in ("buckets", "shares")])
    return rows.withColumn("nth", F.row_number().over(chosen)).where(F.col("nth") <= MAX_PER_LANGUAGE).drop("nth")


def _with_shares(rows: DataFrame) -> DataFrame:
    """(lang, draw, buckets, shares): the subword shares that are not zero, instead of the text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [subword_shares(text).astype(np.float32) for text in batch["text"].to_pylist()]
            used = [np.flatnonzero(shares) for shares in found]
            columns = [[u.astype(np.uint16).tobytes() for u in used], [shares[u].tobytes() for shares, u in zip(found, used, strict=True)]]
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["draw"], *(pa.array(c, pa.binary()) for c in columns)], names=["lang", "draw", "buckets", "shares"])

    return rows.mapInArrow(measure, "lang string, draw long, buckets binary, shares binary")


def fit_on_documents(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Fit on at most ``MAX_PER_LANGUAGE`` whole texts of each language; rows without text or language don't count.

    Texts stay where they are: the documents are chosen by a hash of their id,
    and the driver gets their subword shares, of a bounded size for any text.
    None where no row is labelled.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    rows = rows.select(F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("draw"), F.col(text_col).alias("text"))
    last = {r["lang"]: r["last"] for r in _first_of_each_language(rows.select("lang", "draw")).groupBy("lang").agg(F.max("draw").alias("last")).collect()}
    if not last:
        return None
    limit = F.create_map(*[F.lit(v) for pair in last.items() for v in pair])[F.col("lang")]
    sample = _first_of_each_language(_with_shares(rows.where(F.col("draw") <= limit)))  # rows may share an id
    found = sorted(sample.collect(), key=lambda r: (r["draw"], r["lang"], r["buckets"], r["shares"]))
    shares = [np.zeros(BUCKETS, np.float32) for _ in found]
    for row, r in zip(shares, found, strict=True):
        row[np.frombuffer(r["buckets"], np.uint16)] = np.frombuffer(r["shares"], np.float32)
    return fit(shares, [r["lang"] for r in found])


def add_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to every row, from its whole text.

    Null texts and texts without a letter get ``und`` with score 0 and are not
    accepted; without a model every text does.  Columns of these names are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed size per language
    added = {"lang_pred": pa.string(), "score": pa.float64(), "accepted": pa.bool_()}
    kept = [f for f in docs.schema.fields if f.name not in added]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [model.predict(t) if model else (UNKNOWN, 0.0) for t in batch[text_col].to_pylist()]
            accepted = [lang != UNKNOWN and score >= model.least_score for lang, score in found]
            columns = [[lang for lang, _ in found], [score for _, score in found], accepted]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, t) for c, t in zip(columns, added.values(), strict=True))], names=[*batch.schema.names, *added])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", lang_pred string, score double, accepted boolean"
    return docs.select(*[f"`{f.name}`" for f in kept]).mapInArrow(predict, schema)
