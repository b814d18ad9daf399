"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns a table that is
saved before the next stage reads it.  All stages but the last return
documents in the columns they came in.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.exact_copies import drop_exact_copies
from riskledger.llm.language_id import add_language, fit_on_documents
from riskledger.llm.near_copies import drop_near_copies
from riskledger.llm.packing import pack_documents
from riskledger.llm.repeated_passages import without_repeated_passages
from riskledger.llm.storage import SharedTables
from riskledger.llm.tables import is_held_out, tokenizer_file
from riskledger.sources.tables import table_path

#: Bytes of a passage that may stand in one place only: the shortest passages of over 50 words measured in four languages.
PASSAGE_BYTES = 240


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised with enough certainty.

    Without a labelled document there is nothing to tell languages by, and all
    documents stay.
    """
    model = fit_on_documents(docs.where(~is_held_out()))
    if model is None:
        return docs
    numbered = docs.toDF(*[f"column_{i}" for i in range(len(docs.columns))])  # names that the verdict's columns can't clash with
    judged = add_language(numbered, model, f"column_{docs.columns.index('text')}")
    return judged.where("accepted").select(numbered.columns).toDF(*docs.columns)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that differs in white space at most."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def remove_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages, of over 50 words or so, that also stand elsewhere."""
    left = without_repeated_passages(docs, PASSAGE_BYTES)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language identification", identify_language),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("repeated passages", remove_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's table."""
    tables = SharedTables(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = tables.write(f"stage-{number}", stage(spark, docs, data_dir))
        tables.drop(f"stage-{number - 1}")
    return docs
