"""The text operators applied to the ``documents``, ``pages`` and ``benchmark`` tables of a data folder.

Each job is a function (spark, data_dir) -> DataFrame over whole tables.  Jobs
that need a tokenizer take its file, by default ``word_bpe_49k.json`` in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroscope.llm import (
    archive, decontaminate, extraction, license_scan, line_dedup, mixture, phrases, quality, repeats, sharding, simhash, token_store,
)
from metroscope.session import fresh_folder

END_ID = 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more sources share."""
    return line_dedup.remove_shared_lines(_table(spark, data_dir, "documents"), min_sites=10)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extraction.extract_articles(_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page after a round trip through WARC files.

    The size and digest of responses come from the payloads read back, those of
    revisits, which have none, from their headers.
    """
    path = fresh_folder(spark, "archive")
    archive.archive_pages(_table(spark, data_dir, "pages"), path)
    return archive.read_pages(spark, path).select(
        "page_id",
        F.coalesce(F.octet_length("payload"), F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, whether it fails the two basic rules, and the verdict of all rules."""
    measured = quality.with_quality(_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"),
    )


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 40) -> DataFrame:
    """Every document's place in shards of nearly equal bytes."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"), n_shards=n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, radius=3)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs in benchmark items, and in which."""
    found = decontaminate.find_benchmark(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    documents, taken = mixture.mix_sources(_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, max_passes=2)
    sums = taken.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return documents.join(sums, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licenses with the passages that state them."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def _encoded(docs: DataFrame, tokenizer: str | None) -> DataFrame:
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = fresh_folder(docs.sparkSession, "tokens")
    token_store.write_tokens(docs, tokenizer, END_ID, path)
    return token_store.read_documents(docs.sparkSession, path, "ids_crc32 long", lambda ids: (zlib.crc32(ids),))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the files that hold them."""
    return _encoded(_table(spark, data_dir, "documents"), tokenizer)


def text_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents have."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"), least=30, top=2000)


# The same operators as stages of a pipeline: (spark, docs, data_dir) -> DataFrame with the columns of docs.

def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs, shingle=3, radius=3)


def drop_benchmark_overlap(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return decontaminate.drop_contaminated(docs, _table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, a row for each pass that takes words of one."""
    return mixture.mixed_documents(docs, weights=(3, 1, 2), share=1.5, max_passes=2)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids."""
    return _encoded(docs, None)
