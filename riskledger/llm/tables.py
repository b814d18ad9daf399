"""One function per job over a data folder: ``(spark, data_dir) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, lang), ``pages`` (page_id, url),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label) as
Parquet tables.  The tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.byte_bpe import encode_texts
from riskledger.llm.exact_copies import group_exact_copies
from riskledger.llm.language_id import add_language, fit_on_documents
from riskledger.llm.lexical_search import search_documents
from riskledger.llm.near_copies import group_near_copies
from riskledger.llm.packing import pack_documents
from riskledger.llm.quality_rules import judge_quality
from riskledger.llm.repeated_passages import remove_repeated_passages
from riskledger.llm.token_counts import count_tokens
from riskledger.llm.url_filter import judge_urls
from riskledger.sources.tables import table_path

#: Which hosts and paths the crawl may keep; everything else is judged by its looks.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def tokenizer_file(name: str) -> str:
    """The content of a tokenizer file."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and which are too long for one sequence."""
    return count_tokens(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    decoded = encode_texts(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken"), decode=True)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled URL."""
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")), URL_RULES)


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages of 400 bytes."""
    return remove_repeated_passages(documents(spark, data_dir))


def is_held_out(doc_id: str = "doc_id"):
    """Every third document, by checksum, tests the language model and never trains it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, with the held-out ones marked."""
    docs = documents(spark, data_dir)
    model = fit_on_documents(docs.where(~is_held_out()))
    held_out = is_held_out().alias("held_out")
    return add_language(docs.select("doc_id", "text", held_out), model).select("doc_id", "held_out", "lang_pred", "score", "accepted")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that differ in white space at most."""
    return group_exact_copies(documents(spark, data_dir))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by fingerprints at most three bits apart."""
    return group_near_copies(documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are fit for training, with the measures behind it."""
    judged = judge_quality(documents(spark, data_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "kept_words")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
