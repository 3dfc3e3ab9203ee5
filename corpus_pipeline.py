"""From raw documents to token files for language-model training.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripsift.llm.decontamination import remove_passages
from tripsift.llm.language import in_known_languages, learn_languages
from tripsift.llm.mixing import mixed_documents
from tripsift.llm.near_duplicates import without_near_duplicates
from tripsift.llm.storage import Workspace, read_table
from tripsift.llm.token_files import to_token_rows


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return in_known_languages(docs, learn_languages(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items from the texts."""
    return remove_passages(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until each source has its share of the words."""
    return mixed_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as compressed token ids, ready to be stored."""
    return to_token_rows(docs)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
    ("token_output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; the result is stored in the shared folder."""
    space = Workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    before = None
    for _, stage in STAGES:
        docs = space.save(stage(spark, docs, sf_dir))
        if before is not None:
            space.drop(before)
        before = docs
    return docs
