"""The operators applied to whole tables: functions of ``(spark, tables_dir)``.

Vocabulary files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostgraph.llm.exact_search import largest_products
from hostgraph.llm.language import identify_languages, train_languages
from hostgraph.llm.mixing import mix_sources
from hostgraph.llm.neighbours import nearest_neighbours
from hostgraph.llm.packing import pack_documents
from hostgraph.llm.personal_data import KINDS, find_personal_data, written_spans
from hostgraph.llm.sharding import shard_documents
from hostgraph.llm.simhash import near_duplicates
from hostgraph.llm.token_alignment import align_vocabularies
from hostgraph.llm.token_files import read_token_files, write_token_files
from hostgraph.llm.url_rules import Rule, judge_urls
from hostgraph.session import scratch_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into training sequences of 2,048 tokens: one row per piece,
    with its place in its document and in its sequence."""
    pieces = pack_documents(_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json"))
    return pieces.select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents written as token files and read back: each one's place and checksum."""
    path = f"{scratch_folder(spark)}/token-files-{uuid.uuid4()}"
    write_token_files(_table(spark, tables_dir, "documents"), path, _vocabulary("byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints of three-word shingles that differ in
    at most two bits."""
    return near_duplicates(_table(spark, tables_dir, "documents"), width=3, most=2)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 1, 2, 3 takes."""
    mix = mix_sources(_table(spark, tables_dir, "documents"), weights=(1, 2, 3), most=3)
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 40 shards of nearly equal bytes, equal texts together."""
    placed = shard_documents(_table(spark, tables_dir, "documents"), shards=40)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked, by listed rules or by what they teach."""
    rules = [
        Rule("block", "net"),
        Rule("allow", "example.net", "/en/"),
        Rule("block", "example.com", "/de/"),
        Rule("allow", "org", "/fr/"),
    ]
    return judge_urls(_table(spark, tables_dir, "pages"), rules)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of four fifths of them;
    ``held_out`` marks the rest."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    network = train_languages(docs.where(~held_out).select("lang", "text"))
    found = identify_languages(docs, network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 largest inner products, in units of 1/256 a component, of every fiftieth embedding."""
    return largest_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def close_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings by cosine, found by graph search, of every fiftieth one."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a checksum of the places of what is
    found by its form, and all places, those of revealing words included."""
    found = find_personal_data(_table(spark, tables_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(written_spans(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
        written_spans(F.concat("spans", "terms")).alias("spans"),
    )


def aligned_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies share the bytes of every document."""
    docs = _table(spark, tables_dir, "documents")
    files = _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model")
    return align_vocabularies(docs, *files, digest=True).withColumnRenamed("groups", "groups_sha256")
