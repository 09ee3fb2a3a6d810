"""Prepares the table of documents as training sequences, stage by stage.

Every stage takes what its predecessor kept; all but the last return documents, with all of
their columns.  In every stage a null text counts as an empty one, repeated rows are documents
of their own, and a table without rows gives none.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostgraph.llm.language import UNKNOWN, identify_languages, train_languages
from hostgraph.llm.mixing import mix_sources, take_copies
from hostgraph.llm.packing import pack_documents
from hostgraph.llm.personal_data import remove_personal_data
from hostgraph.llm.simhash import near_duplicates
from hostgraph.session import scratch_folder, written_once


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without a language, and labels those that have no label with the one found.

    The labels that documents bring along teach the languages and are kept; without any
    label, all documents stay.  Null and empty texts have no language.
    """
    network = train_languages(docs.select("lang", "text"))
    if not network.languages:
        return docs
    found = identify_languages(docs.select(F.struct("*").alias("doc"), "text"), network, id_col="doc")
    known = found.where(F.col("lang_pred") != UNKNOWN)
    return known.select(
        *(
            F.coalesce(F.col("doc_id")[c], F.col("lang_pred")).alias(c) if c == "lang" else F.col("doc_id")[c].alias(c)
            for c in docs.columns
        )
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates; texts without words form one group."""
    rows = written_once(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    groups = near_duplicates(rows.select("row", "doc.text"), width=3, most=2, id_col="row")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def drop_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes personal data, and words that reveal it, out of the texts; null ones stay null."""
    return remove_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources have words in proportion 1, 2, 3;
    a null source is one of its own."""
    return take_copies(docs, mix_sources(docs, weights=(1, 2, 3), most=3))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 2,048: one row per piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", drop_personal_data),
    ("source mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, writing each one's result before the next."""
    folder = f"{scratch_folder(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{place}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
