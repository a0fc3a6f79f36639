"""Price history: laws of its periods, and a model that looks up every moment. All payloads are made up."""

import datetime as dt
import json
import random

from racefold.operators import price_history as ph

RAW = "source string, source_event_id string, source_url string, fetched_at timestamp, content_type string, body string"
START = dt.datetime(2026, 3, 1)


def shop_body(price):
    variants = [] if price is None else [{"available": True, "price": price * 100}]
    return json.dumps({"title": "Race", "variants": variants})


def least_at(payloads, listings, moment):
    """Least known price of the listings at a moment: each one's greatest body of its last fetch time."""
    prices = []
    for listing in listings:
        seen = [(t, b) for name, t, b in payloads if name == listing and t <= moment and b.startswith("{")]
        variants = json.loads(max(seen)[1])["variants"] if seen else []
        prices += [v["price"] / 100 for v in variants]
    return min(prices, default=None)


def test_history_equals_looking_up_every_moment(spark):
    rng = random.Random(5)
    links = {1: ["a", "b", "c"], 2: ["c"], 3: ["d"], 4: ["never fetched"]}
    payloads = [(name, START + dt.timedelta(hours=rng.choice([5, 6, 11]) * rng.randrange(60)),
                 rng.choice([shop_body(p) for p in (None, 10, 10, 20, 30)] + ["[]", "{cut"][:rng.randrange(3)]))
                for name in "abcd" for _ in range(60)]
    payloads = [p if p[2] != "{cut" else (p[0], p[1], "") for p in payloads]
    raw = spark.createDataFrame([("shoprace", n, None, t, None, b) for n, t, b in payloads + payloads[:20]], RAW).repartition(3)
    records = spark.createDataFrame([("shoprace", n, e) for e, names in links.items() for n in names * 2] + [("shoprace", "a", None)],
                                    "source string, source_event_id string, event_id long")
    got = {}
    for r in ph.price_history(raw, records).collect():
        got.setdefault(r["event_id"], []).append((r["valid_from"], r["valid_to"] or dt.datetime.max, float(r["price"])))
    assert set(got) == {1, 2, 3}
    moments = sorted({t for _, t, _ in payloads})
    for event, periods in got.items():
        periods.sort()
        for one, two in zip(periods, periods[1:]):
            assert one[1] < two[0] or (one[1] == two[0] and one[2] != two[2])
        for moment in moments:
            found = [p for a, b, p in periods if a <= moment < b]
            want = least_at(payloads, links[event], moment)
            assert found == ([] if want is None else [want]), (event, moment)


def test_no_payloads_no_history(spark):
    records = spark.createDataFrame([("shoprace", "a", 1)], "source string, source_event_id string, event_id long")
    assert ph.price_history(spark.createDataFrame([], RAW), records).count() == 0
