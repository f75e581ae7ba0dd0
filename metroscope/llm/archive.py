"""Pages as WARC records: one response for each distinct payload, revisits for its copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroscope.llm import warc

#: Payloads below this many bytes are stored again rather than referred to.
LEAST_REVISIT = 1000
ID = "urn:page:"


def archive_pages(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Writes a record per page into WARC files under ``path``.

    Of pages with equal payloads of ``LEAST_REVISIT`` bytes or more, the one with
    the largest key is a response and the others revisit it; all others are
    responses.  A null page is an empty payload, a null url leaves its header out.
    Repeated rows with one key are all responses if their key is the largest;
    rows with one key and different payloads are judged by their own payload.
    """
    warc.register(pages.sparkSession)
    pages = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("payload_digest", F.sha1("payload")).withColumn("payload_length", F.octet_length("payload").cast("long"))
    copied = (
        pages.where(F.col("payload_length") >= LEAST_REVISIT).groupBy("payload_digest")
        .agg(F.max("key").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    revisits = (
        pages.where(F.col("payload_length") >= LEAST_REVISIT).select("key", "payload_digest").join(copied, "payload_digest")
        .where("key < original").select("key", "payload_digest", "original").distinct()
    )
    records = pages.join(revisits, ["key", "payload_digest"], "left").select(
        F.when(F.col("original").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.concat(F.lit(f"<{ID}"), F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(">")).alias("record_id"),
        "url", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"), "payload_digest", "payload_length",
        F.concat(F.lit(f"<{ID}"), F.col("original").cast("string"), F.lit(">")).alias("refers_to"),
        F.when(F.col("original").isNull(), F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(path)


def _page_number(record: str) -> Column:
    """The page's key from a record's id."""
    return F.regexp_extract(record, f"{ID}(-?[0-9]+)", 1).try_cast("long")


def read_pages(spark, path: str, payload: bool = True) -> DataFrame:
    """The archive's records with ``page_id`` and, for revisits, ``refers_to`` as numbers again."""
    warc.register(spark)
    records = spark.read.format("warc").option("payload", str(payload).lower()).load(path)
    return records.withColumn("page_id", _page_number("record_id")).withColumn("refers_to", _page_number("refers_to"))
