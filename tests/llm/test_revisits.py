import datetime as dt
import random

from clinicflow.llm.revisits import resolve_revisits

SCHEMA = "record_id long, url string, fetched_at timestamp, revisit boolean, headers map<string,string>, block string, status int"
START = dt.datetime(2026, 1, 1)


def records(spark, rows):
    return spark.createDataFrame([(i, u, None if m is None else START + dt.timedelta(minutes=m), v, h, "b", 1)
                                  for i, (u, m, v, h) in enumerate(rows)], SCHEMA)


def test_checks_validators_and_merges_headers(spark):
    a = "http://Site.example:80/page?b=2&a=1#part"
    rows = [(a, 0, False, {"ETag": "1", "Content-Type": "text/html", "Date": "old"}),
            ("https://site.example/page?a=1&b=2", 90, True, {"etag": "1", "Date": "new", "Content-Length": "0"}),
            (a, 100, False, {"ETag": "2"}), (a, 200, True, {"ETag": "1"}), (a, 201, True, {}), ("http://site.example", 5, True, {}),
            (None, 5, True, {"ETag": "1"}), (a, None, True, {"ETag": "1"}), (a, 300, True, None),
            ("//m.example", 1, False, {"Last-Modified": "x", "ETag": "9"}), ("//m.example/", 1, True, {"last-modified": "x"})]
    found = {r.record_id: r for r in resolve_revisits(records(spark, rows)).collect()}
    assert {i: r.status for i, r in found.items()} == {
        1: "resolved", 3: "changed", 4: "unverified", 5: "missing", 6: "missing", 7: "missing", 8: "unverified", 10: "resolved"}
    assert found[1].refers_to == 0 and found[3].refers_to is None
    assert found[1].headers == {"etag": "1", "content-type": "text/html", "date": "new"}


def test_latest_earlier_response_equals_a_plain_search(spark):
    rng = random.Random(15)
    rows = [(f"http://s.example/{min(rng.randint(0, 9), 3)}", rng.randint(0, 600), rng.random() < 0.6, {"ETag": "1"}) for _ in range(400)]
    expected = {}
    for i, (url, minute, revisit, _) in enumerate(rows):
        if revisit:
            earlier = [(m, k) for k, (u, m, v, _) in enumerate(rows) if u == url and m <= minute and not v]
            expected[i] = max(earlier)[1] if earlier else None
    assert {r.record_id: r.refers_to for r in resolve_revisits(records(spark, rows)).collect()} == expected
    assert resolve_revisits(records(spark, rows).limit(0)).count() == 0
