"""Listings on the publishers' list pages against what is loaded. All pages are made up."""

import datetime as dt
import json

from racefold.operators import listings

PAGE = "site_page_id long, source string, kind string, url string, source_event_id string, fetched_at timestamp, http_status int, body string"


def states(spark, pages, loaded):
    rows = [(i, source, kind, url, None, dt.datetime(2026, 7, day), status, body)
            for i, (source, kind, url, day, status, body) in enumerate(pages)]
    records = spark.createDataFrame(loaded, "source string, source_event_id string")
    return {(r["source"], r["source_event_id"]): r["state"]
            for r in listings.listing_states(spark.createDataFrame(rows, PAGE), records).collect()}


def test_newest_pages_decide(spark):
    shop = lambda *handles: json.dumps({"products": [{"handle": h} for h in handles]})
    pages = [
        ("shoprace", "products", "p1", 1, 200, shop("old", "kept")), ("shoprace", "products", "p1", 2, 200, shop("kept", "", None, "fresh")),
        ("shoprace", "products", "p1", 3, 503, shop("from an error page")), ("shoprace", "products", "p2", 1, 200, "{cut"),
        ("trailpage", "sitemap", "s", 1, 200, "<loc>https://t.example/evento/serie/um/</loc><loc>https://t.example/evento/serie/dois</loc>"),
        ("microsite", "home", "h", 1, 200, 'href="/corrida/2026/index.html" href="/corrida/2027/sub/index.asp" href="/corrida/2028/index.html\n"'),
        ("calendarun", "calendar", "c", 1, 200, '<a href="/evento/etapa"><h3>Natal - RN</h3></a>'),
    ]
    loaded = [("shoprace", "kept"), ("shoprace", "old"), ("shoprace", "old"), ("trailpage", "serie/um"), ("microsite", "corrida/2026"),
              ("dumpfeed", "7")]
    assert states(spark, pages, loaded) == {
        ("shoprace", "kept"): "known", ("shoprace", "old"): "gone", ("shoprace", "fresh"): "new",
        ("trailpage", "serie/um"): "known", ("trailpage", "serie/dois"): "new",
        ("microsite", "corrida/2026"): "known", ("microsite", "corrida/2027/sub"): "new", ("calendarun", "etapa"): "new"}


def test_an_outage_is_not_a_vanished_listing(spark):
    pages = [("shoprace", "products", "p", 1, 503, '{"products": []}'), ("calendarun", "extras", "x", 1, 200, ""),
             ("trailpage", "sitemap", "s", 1, 200, "")]
    loaded = [("shoprace", "a"), ("calendarun", "b"), ("trailpage", "c"), ("microsite", "d")]
    assert states(spark, pages, loaded) == {("trailpage", "c"): "gone"}
