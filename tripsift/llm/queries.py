"""Each corpus operator applied to the tables of one folder.

Functions take a SparkSession and a folder with the Parquet tables that they
name, work on whole tables and return a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsift.llm import near_duplicates as near
from tripsift.llm.chat import format_conversations, read_back
from tripsift.llm.decontamination import find_passages
from tripsift.llm.language import identify_languages, learn_languages
from tripsift.llm.lm_scoring import score_documents, train_language_model
from tripsift.llm.main_text import extract_main_text
from tripsift.llm.merkle import folded_root, proof_digest, row_digest, with_proofs
from tripsift.llm.mixing import mix_sources
from tripsift.llm.near_vectors import near_vectors
from tripsift.llm.repeated_spans import remove_repeated_spans
from tripsift.llm.sharding import shuffle_into_shards
from tripsift.llm.storage import Workspace, read_table
from tripsift.llm.token_files import read_token_rows, to_token_rows
from tripsift.llm.vector_codes import encode_vectors, learn_codebooks, whole_vectors
from tripsift.operators.joins import broadcast_if_bounded


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the group of near-copies that each belongs to, by shingles of four words."""
    return near.near_duplicates(read_table(spark, tables_dir, "documents"), near.Similarity(shingle_words=4))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        "passages",
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shuffled shard and slot for every document, in 16 shards of equal row counts."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(rows, ["doc_id"], 16).select(
        *rows.columns, F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a label."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents")
    languages = learn_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), languages, keep_text=False)
    found = found.select("row.doc_id", "lang_pred", "score", "rejected")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents, written to token files and read back from them."""
    rows = to_token_rows(read_table(spark, tables_dir, "documents"))
    return read_token_rows(Workspace(spark, "tokens").save(rows))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings with the number of near-copies and the group of each."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))


def coded_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings compressed to four bytes each, with the error of each and of all with its label."""
    space = Workspace(spark, "codes")
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    vectors = whole_vectors(space, rows, "embedding", parts=4)
    codebooks = learn_codebooks(vectors, "vec_id", "embedding")
    coded = space.save(encode_vectors(vectors, "embedding", codebooks))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    found = coded.join(broadcast_if_bounded(totals), F.col("label").eqNullSafe(F.col("of")))
    listed = F.sha2(F.lit(codebooks.listed()), 256)
    return found.select("vec_id", "code", "error", "label_error", listed.alias("codebooks_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the sentences that an earlier one has too."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs).select("doc_id", "n_removed", "first_docs", "text")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each document reads, by a language model of all documents."""
    docs = read_table(spark, tables_dir, "documents")
    return score_documents(docs, train_language_model(docs))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_main_text(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def checked_documents(docs: DataFrame) -> DataFrame:
    """Which documents still agree with the manifest of their dataset.

    ``docs`` holds each document as it was when the manifest was made, and in
    ``found_text`` the text that a reader finds now.
    """
    about = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", row_digest(*about, F.col("text")).alias("leaf"),
                         F.when(~F.col("text").eqNullSafe(F.col("found_text")), row_digest(*about, F.col("found_text"))).alias("other"))
    proven = with_proofs(leaves, "source", ["doc_id"], "leaf")
    found = proven.withColumn("folded_root", folded_root(F.coalesce("other", "leaf"), F.col("path")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training, as their stored output reads."""
    events = conversations.select("conv_id", "turn", F.lit(0).alias("sequence"), F.lit("message").alias("event"), "role", "text")
    return read_back(Workspace(conversations.sparkSession, "chats").save(format_conversations(events)))
