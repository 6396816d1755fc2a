"""Ready-to-run jobs over the tables of a corpus folder: `(spark, folder) -> DataFrame`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.llm import chat, language, quality
from salesdeck.llm.digests import joined_sha256
from salesdeck.llm.embedding_dedup import near_vectors
from salesdeck.llm.licenses import scan_licenses
from salesdeck.llm.packing import pack_documents
from salesdeck.llm.pieces import decode_pieces, encode_pieces
from salesdeck.llm.prefix_trie import prefix_trie
from salesdeck.llm.repair import repair_conversations
from salesdeck.llm.simhash import simhash_groups
from salesdeck.llm.substring_dedup import remove_repeated_passages
from salesdeck.llm.suffix_dedup import remove_repeated_bytes
from salesdeck.llm.top_k import top_k
from salesdeck.llm.vectors import whole_numbers


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _removed(spans: str) -> F.Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 embeddings with the highest inner product for every 50th one, in whole steps of 1/256."""
    vectors = _table(spark, folder, "embeddings").withColumn("embedding", whole_numbers("embedding", 256))
    return top_k(vectors, F.col("id") % 50 == 0, k=5).withColumn("score", F.col("score").cast("long"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document in hexadecimal digits, and its group of near-duplicates."""
    found = simhash_groups(_table(spark, folder, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links of each embedding at a cosine of 0.95 or more, its group, and whether it is the one to keep."""
    found = near_vectors(_table(spark, folder, "embeddings"), threshold=0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), capacity=2048)


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many were removed as passages of earlier documents, and a digest of the rest."""
    found = remove_repeated_passages(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", _removed("spans").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def byte_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document, how many were removed as repeats, in how many runs, and a digest of the rest."""
    found = remove_repeated_bytes(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        _removed("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from four fifths of the labelled ones; the others are held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Turns and learned text of each conversation, read back from its formatted string, as counts and digests."""
    made = chat.format_conversations(chat.conversations(rows))
    read = made.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), F.array_join(chat.read_loss(F.col("formatted"), F.col("loss")), "").alias("learned"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of each document, with its labels joined by commas."""
    found = scan_licenses(_table(spark, folder, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of each document: how many pieces, a hash of their ids, and a digest of the text they decode to."""
    found = decode_pieces(encode_pieces(_table(spark, folder, "documents")))
    return found.select("doc_id", F.greatest(F.size("ids"), F.lit(0)).cast("long").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"), F.sha2("text", 256).alias("text_sha256"))


def shared_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every prefix that conversations share or end at, what encoding it once saves, and a digest of the ids that end there.

    Ids are joined in lists of neighbours first, so that a prefix at which very many conversations end is a short list of texts.
    """
    trie = prefix_trie(turns, conversations)
    neighbours = trie.ends.groupBy("node", F.floor(F.col("conv_id") / 1000).alias("part")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    ends = joined_sha256(neighbours.withColumn("ids", F.array_join(F.col("ids").cast("array<string>"), ",")), "node", ["part"], "ids", ",")
    found = trie.nodes.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256)))
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Structural faults of each conversation, the cheapest edits that mend them, and a digest of the repaired turns."""
    made = repair_conversations(turns, conversations)
    lines = made.turns.withColumn("line", F.concat("role", F.lit(":"), "text"))
    found = made.report.join(joined_sha256(lines, "conv_id", ["place"], "line", "\n"), "conv_id", "left")
    columns = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return found.select(*columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from three quarters of the labelled ones; the others are held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = quality.score_quality(docs, quality.train(docs, labels.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
