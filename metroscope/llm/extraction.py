"""Main text of web pages, from the template that a host's pages share.

Pages of one host come from few templates.  The tokens here are the containers
of a page: elements that hold blocks, named by their path, class, id and role.
Tokens that occur equally often on every page of a host belong together: they
form an equivalence class, and come from the same part of a template.  Equal
occurrence vectors are recognised by a sum of hashes, so vectors are never
gathered, however many pages a host has.  Classes whose tokens stand inside each
other or inside a class already accepted are nested into the template; what is
left between template tokens are its slots.  The article is all that stands in
the template's containers marked up as such, or else all slots together, without
the text that the template repeats on most pages, such as menus.
Containers whose class, id or role has a word that is common for page furniture
are left out, unless containers with that word hold most of the host's text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroscope.llm.html_blocks import READERS_WORDS, blocks
from metroscope.llm.shared import store_step

#: A class belongs to a host's template if it is on this part of its pages.
LEAST_SHARE = 0.05
#: Text belongs to the template if it stands in the same container on more than half of a host's pages, at least this many.
LEAST_PAGES = 3

BLOCKS = T.ArrayType(T.StructType([
    T.StructField("slot", T.StringType()), T.StructField("text", T.StringType()), T.StructField("hints", T.ArrayType(T.StringType()))]))


@F.arrow_udf(BLOCKS)
def page_blocks(pages: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("slot", pa.string()), ("text", pa.string()), ("hints", pa.list_(pa.string()))]))
    found = ([{"slot": slot, "text": text, "hints": hints} for slot, text, hints in blocks(p.as_py() or "")] for p in pages)
    return pa.array(found, kind)


def main_words(pages: DataFrame) -> DataFrame:
    """``host`` and ``usual``, the hints that say nothing there: their containers hold over half of the host's text.

    Words for readers' comments always count.
    Text that is repeated on many pages, such as notices, counts once.
    """
    texts = pages.select("host", F.explode("blocks").alias("b")).select(
        "host", "b.hints", F.length("b.text").alias("n"), F.xxhash64("b.text").alias("hash")).distinct()
    words = texts.select("host", "n", F.explode(F.array_append("hints", F.lit(""))).alias("word")).groupBy("host", "word").agg(F.sum("n").alias("n"))
    return words.groupBy("host").agg(
        F.max(F.when(F.col("word") == "", F.col("n"))).alias("all"), F.collect_list(F.struct("word", "n")).alias("words"),
    ).select("host", F.filter("words", lambda w: ~w["word"].isin("", *READERS_WORDS) & (2 * w["n"] > F.col("all")))["word"].alias("usual"))


def _mark(block: Column) -> Column:
    return F.xxhash64(block["slot"], block["text"])


def template_text(pages: DataFrame) -> DataFrame:
    """``host`` and ``repeated``, marks of the blocks that stand on most of its pages.

    Pages with the same text count once, so copies of an article are not taken for
    template.  Of a host only as many blocks can be on most pages as two pages have.
    """
    content = F.xxhash64(F.col("blocks.text"))
    each = pages.where(F.size("blocks") > 0).select("host", content.alias("content"), F.explode(F.transform("blocks", _mark)).alias("mark")).distinct()
    found = each.groupBy("host", "mark").agg(F.count("*").alias("n"))
    total = pages.where(F.size("blocks") > 0).select("host", content.alias("content")).distinct().groupBy("host").agg(F.count("*").alias("all"))
    return found.where(F.col("n") >= LEAST_PAGES).join(total, "host").where("2 * n > all").groupBy("host").agg(F.collect_list("mark").alias("repeated"))


def article_slots(pages: DataFrame) -> DataFrame:
    """``host`` and ``articles``, the containers marked up as its articles, the ones with most text first, from pages (host, page, blocks).

    A container's text is all that stands in it, also in the containers that it holds.
    """
    slots = pages.select("host", "page", F.explode("blocks").alias("b")).groupBy("host", "page", "b.slot").agg(
        F.sum(F.length("b.text")).alias("text"))
    parts = F.split("slot", "/")
    tokens = (
        slots.withColumn("depth", F.explode(F.sequence(F.lit(2), F.size(parts))))
        .withColumn("token", F.array_join(F.slice(parts, 1, F.col("depth")), "/"))
        .groupBy("host", "page", "token").agg(F.count("*").alias("times"), F.sum("text").alias("text"))
    )
    vectors = tokens.groupBy("host", "token").agg(
        F.sum(F.xxhash64("page", "times").cast("decimal(38,0)")).alias("vector"),
        F.count("*").alias("pages"), F.sum("text").alias("text"))
    classes = vectors.groupBy("host", "vector").agg(
        F.first("pages").alias("pages"), F.sort_array(F.collect_list(F.struct("token", "text"))).alias("tokens"))
    n_pages = pages.groupBy("host").agg(F.count("*").alias("n"))
    # A class is valid when its outermost token encloses the others or is their sibling.
    outer = F.regexp_replace(F.get("tokens", F.lit(0))["token"], "/[^/]*$", "")
    valid = F.forall("tokens", lambda t: t["token"].startswith(F.concat(outer, F.lit("/"))))
    template = (
        classes.join(n_pages, "host").where((F.col("pages") >= F.col("n") * LEAST_SHARE) & valid)
        .select("host", F.explode("tokens").alias("t")).select("host", "t.*")
    )
    marked = F.regexp_like("token", F.lit(r"/(article|main)(\.[^/]*)?$|/[^/]*\.main(\.[^/]*)?$"))
    return template.where(marked).groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct("text", "token")), asc=False)["token"].alias("articles"))


def _within(block: Column, container: Column) -> Column:
    return (block["slot"] == container) | block["slot"].startswith(F.concat(container, F.lit("/")))


def extract_articles(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Every page's ``key``, ``url`` and ``text``, its article's blocks joined by line feeds.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments are left out.  A page without any of its host's marked articles gives
    all text outside such furniture that is not on most pages of the host.  One row per input row, repeated rows included; null
    and empty pages have an empty text, pages without a host share one template.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    parsed = store_step(pages.select(
        F.col(key), F.col(url), host.alias("host"), page_blocks(F.col(html)).alias("blocks"),
    ).withColumn("page", F.monotonically_increasing_id()), "page-blocks")
    usual = store_step(main_words(parsed), "main-words")
    # Where nothing else is left, an article is one whatever stands around it.
    clear = F.filter("blocks", lambda b: F.size(F.array_except(b["hints"], "usual")) == 0)
    marked = F.filter("blocks", lambda b: F.regexp_like(b["slot"], F.lit("/(article|main)(/|$)")))
    parts = parsed.join(usual, "host", "left").withColumn("clear", clear).withColumn(
        "blocks", F.when(F.size("clear") > 0, F.col("clear")).otherwise(marked)).drop("clear", "usual")
    slots = store_step(article_slots(parts), "article-slots")
    found = F.filter("blocks", lambda b: F.exists("articles", lambda a: _within(b, a)))
    own = F.filter("blocks", lambda b: ~F.array_contains("repeated", _mark(b)))
    chosen = F.when(F.size("found") > 0, F.col("found")).when(F.size("own") > 0, F.col("own")).otherwise(F.col("blocks"))
    return (
        parts.join(slots, "host", "left").join(store_step(template_text(parts), "template-text"), "host", "left")
        .withColumn("found", found).withColumn("own", own).select(key, url, F.array_join(chosen["text"], "\n").alias("text")))
