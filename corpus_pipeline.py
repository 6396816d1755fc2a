"""Turns raw documents into packed training sequences, one stage after the other.

Every stage takes the documents that the one before it kept and returns documents of the same columns; the last
returns the places of all documents in token sequences. `run` writes each stage's result before the next one starts,
so a lost executor never sends the work back further than one stage.

Documents without an id are left out at the start. Rows that share an id count as one document in all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.llm import language
from salesdeck.llm.packing import pack_documents
from salesdeck.llm.simhash import simhash_groups
from salesdeck.llm.suffix_dedup import remove_repeated_bytes
from salesdeck.llm.tables import written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents whose language cannot be told: those without text or without any letter.

    If no document is labelled, there is no language to learn, and all documents with a letter stay.
    """
    docs = docs.where("doc_id is not null")
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    found = language.identify(docs, model)
    rejected = written(found.where(F.col("lang_pred") == language.UNKNOWN).select("doc_id"), "rejected_languages")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    groups = simhash_groups(docs, shingle=3, distance=2)
    copies = written(groups.where("doc_id <> component_id").select("doc_id"), "near_copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes text that occurs earlier in the corpus, in strings of 100 bytes and more, and counts characters anew."""
    found = remove_repeated_bytes(docs, length=100, whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    cut = docs.drop("text").join(found.select("doc_id", text.alias("text")), "doc_id")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into sequences of 2048 tokens."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_text", cut_repeated_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents in a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage_{name}")
    return docs
