"""Cards and extras read from small pages. All pages here are made up for the tests."""

import datetime as dt

from racefold.operators import upkeep

PAGE = "site_page_id long, source string, kind string, url string, source_event_id string, fetched_at timestamp, http_status int, body string"


def page(number, source, kind, body, status=200, event=None, url="u", day=1):
    return (number, source, kind, url, event, dt.datetime(2026, 7, day), status, body)


def test_purge_keeps_records_and_purges_once(spark, base_tiny):
    from racefold.sources.tables import read
    tables = {n: read(spark, base_tiny, n) for n in upkeep.PURGED_TABLES}
    report, after = upkeep.purge_past_events(tables, "2026-06-01")
    gone = {r.event_id for r in report.collect()}
    assert gone and after["source_record"].count() == tables["source_record"].count()
    assert not gone & {r.event_id for r in after["source_record"].collect()}
    assert not gone & {r.event_id for r in after["race_distance"].collect()}
    assert upkeep.purge_past_events(after, "2026-06-01")[0].count() == 0
