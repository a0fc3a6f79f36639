"""What publishers list now, compared with what has been loaded.

Every source names its listings on pages of its own. Their newest copies tell which listings are
new, which are known and which are gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racefold.functions import payload as pj
from racefold.operators.discovery import path_id
from racefold.operators.site_pages import calendar_page_cards, edition_links, series_links
from racefold.sources.tables import read

# The kind of page on which each source lists its events.
LIST_PAGES = {"trailpage": "sitemap", "microsite": "home", "calendarun": "calendar", "shoprace": "products"}


def newest_answers(site_pages: DataFrame) -> DataFrame:
    """The last page of each source and url that was fetched with success; ties to the greater page id."""
    order = ("fetched_at", "site_page_id")
    answered = site_pages.filter(F.col("http_status").between(200, 299))
    rest = [c for c in site_pages.columns if c not in ("source", "url", *order)]
    return (answered.groupBy("source", "url").agg(F.max(F.struct(*order, *rest)).alias("p")).select("source", "url", "p.*"))


def product_handles(pages: DataFrame) -> DataFrame:
    """Handles of all products on the shop's list pages; a page that can't be read lists none."""
    shown = pages.filter("source = 'shoprace' AND kind = 'products'").select(
        F.explode(pj.elements(pj.parse(F.col("body")), "$.products")).alias("product"))
    return shown.select(pj.text(F.col("product"), "$.handle").alias("source_event_id"))


def listed_ids(pages: DataFrame) -> DataFrame:
    """(source, source_event_id) of every listing that the given pages name."""
    series = F.regexp_extract("link", r"(?s)^https?://.*?/evento/(.*?)/*\z", 1)
    named = {
        "trailpage": series_links(pages).select(series.alias("source_event_id")),
        "microsite": edition_links(pages).select(path_id(F.col("link")).alias("source_event_id")),
        "calendarun": calendar_page_cards(pages).select(F.col("slug").alias("source_event_id")),
        "shoprace": product_handles(pages),
    }
    found = None
    for source, ids in named.items():
        part = ids.select(F.lit(source).alias("source"), "source_event_id")
        found = part if found is None else found.unionByName(part)
    return found.filter("source_event_id <> ''").distinct()


def listing_states(site_pages: DataFrame, records: DataFrame) -> DataFrame:
    """Each listing as ``new`` (only listed), ``known`` (listed and loaded) or ``gone`` (only loaded).

    A source whose list pages all failed gives no rows, so that an outage never looks as if its
    listings had vanished.
    """
    pages = newest_answers(site_pages)
    own = F.lit(False)
    for source, kind in LIST_PAGES.items():
        own = own | ((F.col("source") == source) & (F.col("kind") == kind))
    answering = F.broadcast(pages.filter(own).select("source").distinct())
    loaded = records.select("source", "source_event_id").distinct().withColumn("loaded", F.lit(True))
    state = (F.when(F.col("loaded").isNull(), "new").when(F.col("listed").isNull(), "gone").otherwise("known"))
    return (listed_ids(pages).withColumn("listed", F.lit(True))
            .join(loaded.join(answering, "source", "left_semi"), ["source", "source_event_id"], "full_outer")
            .select("source", "source_event_id", state.alias("state")))


def listing_states_job(spark: SparkSession, base: str) -> DataFrame:
    """Listings to fetch: what the newest list pages name, told apart from what is loaded and what vanished."""
    return listing_states(read(spark, base, "site_page"), read(spark, base, "source_record"))
