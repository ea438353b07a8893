"""Named-list extraction from fetched HTML pages, as column expressions over a pages table.

A list section is ``<a name="ANCHOR">`` followed, after any other elements, by the first
``<ul>``; each ``<li>`` gives the text before its first child element. Flat lists only.
Every page is one row, so pages are processed in parallel with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiq.functions.text import clean_label

# An anchor element with a name attribute. The lookahead captures, without consuming, the
# body of the first <ul> after it, so two anchors before one list both see that list.
_ANCHOR_LIST = (r'(?is)<a(?=\s)[^>]*?\sname\s*=\s*["\']([^"\']*)["\'][^>]*>'
                r'(?=(.*?<ul\b[^>]*>(.*?)</ul\s*>)?)')
# The text of a list item up to its first child element (or its closing tag).
_ITEM_TEXT = r"(?is)<li\b[^>]*>([^<]*)"


def extract_named_lists(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> DataFrame:
    """One row per kept list item: (page_id, anchor, ord, name).

    Item text has every ' - ' removed, Unicode white space stripped from both ends and
    newlines turned into spaces; items that end up empty are dropped and ``ord`` counts the
    kept items from 1 in page order. Anchors without a following list give no rows.
    """
    sections = pages.select(
        F.col(page_id).alias("page_id"),
        F.arrays_zip(
            F.regexp_extract_all(F.col(html), F.lit(_ANCHOR_LIST), 1).alias("anchor"),
            F.regexp_extract_all(F.col(html), F.lit(_ANCHOR_LIST), 2).alias("found"),
            F.regexp_extract_all(F.col(html), F.lit(_ANCHOR_LIST), 3).alias("body"),
        ).alias("sections"))
    per_anchor = (sections
                  .select("page_id", F.posexplode("sections").alias("section_pos", "s"))
                  .where(F.col("s.found") != "")
                  .select("page_id", "section_pos", F.col("s.anchor").alias("anchor"),
                          F.col("s.body").alias("body")))
    items = per_anchor.select(
        "page_id", "section_pos", "anchor",
        F.filter(F.transform(F.regexp_extract_all("body", F.lit(_ITEM_TEXT), 1), clean_label),
                 lambda x: x != "").alias("names"))
    return (items
            .select("page_id", "section_pos", "anchor", F.posexplode("names").alias("pos", "name"))
            .select(F.col("page_id").cast("bigint"), "anchor",
                    (F.col("pos") + 1).cast("int").alias("ord"), "name"))


def raw_item_texts(pages: DataFrame, html: str = "html") -> DataFrame:
    """Every ``<li>`` raw text (before its first child element) of every page, uncleaned."""
    return pages.select(F.explode(F.regexp_extract_all(F.col(html), F.lit(_ITEM_TEXT), 1)).alias("raw"))
