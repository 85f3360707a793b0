"""Removal of lines that a site repeats on many of its pages.

The share of a host's pages that contain a line tells menus, banners and notices from content. Lines
above a given share are dropped from every page of the host, however many pages it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.components import stored
from retailstar.llm.hot_keys import join_per_key

#: Elements after which a browser starts a new line.
BLOCK_ELEMENTS = "address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|html|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"


def visible_lines(html: Column) -> Column:
    """The text of a page, one line per block element, without scripts, styles and comments."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>|<!--.*?-->", "")
    lined = F.regexp_replace(bare, rf"(?i)</?(?:{BLOCK_ELEMENTS})\b[^>]*>", "\n")
    return F.regexp_replace(lined, r"<[^>]*>", "")


def drop_boilerplate(
    pages: DataFrame,
    id_column: str = "page_id",
    host_column: str = "host",
    text_column: str = "text",
    most_share: float = 0.3,
) -> DataFrame:
    """Pages without the lines that two or more, and more than ``most_share``, of their host's different pages contain.

    Lines are compared trimmed; blank ones count for nothing and are left out. Pages of a host with the same lines count as
    one, so that a page and its copies keep their text. A line on a single page repeats nothing and stays, and pages
    without a host lose nothing.
    Returns one row per input row: ``id``, ``host``, ``n_lines``, ``n_dropped`` and ``kept_text``; a null
    text has no lines. Other columns are ignored, whatever their names.

    At most ``lines per page / most_share`` lines of a host can pass the limit, so they fit into one
    short list per host, which is joined to its pages. Lines travel as 64-bit hashes, and are counted
    before they are shuffled. Pages of a very common host are dealt to many tasks.
    """
    lines = F.filter(F.transform(F.split(F.coalesce(F.col(text_column).cast("string"), F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(" \t\r\f\v"))), lambda x: x != "")
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(host_column).cast("string").alias("host"), lines.alias("lines"))
    hashed = F.transform("lines", lambda x: F.xxhash64(x))
    hosted = rows.where("host is not null").select("host", hashed.alias("page"))
    # Equal pages meet by their hash, not by host.
    different = hosted.groupBy("host", F.xxhash64("page").alias("text")).agg(F.count(F.lit(1)).alias("copies"), F.first("page").alias("page"))
    different = stored(different, "pages")
    totals = stored(different.groupBy("host").agg(F.count(F.lit(1)).alias("pages"), F.sum("copies").alias("n")), "hosts")
    common = (
        different.select("host", F.explode(F.array_distinct("page")).alias("line"))
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("with_line"))
        .where("with_line > 1")
        .join(totals, "host")
        .where(F.col("with_line") > most_share * F.col("pages"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("common"))
    )
    kept = F.filter("lines", lambda x: ~F.coalesce(F.array_contains("common", F.xxhash64(x)), F.lit(False)))
    return join_per_key(rows, common, "host", totals.select("host", "n"), how="left").withColumn("kept", kept).select(
        "id",
        "host",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.array_join("kept", "\n").alias("kept_text"),
    )
