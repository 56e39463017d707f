import datetime as dt

from larder.llm import revisits

CAPTURE = "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, html string, page string"


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_canonical_urls(spark):
    urls = {"HTTP://WWW.Example.com:80#top": "example.com/", "https://example.com/A?b=2&a=1&&#x": "example.com/A?a=1&b=2",
            "example.com?x": "example.com/?x", " https://e.org:8080/a ": "e.org:8080/a", "": "/"}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", revisits.canonical_url("url").alias("c")).collect()
    assert {r.url: r.c for r in rows} == urls


def test_revisits_find_the_latest_response_that_agrees(spark):
    # Captures made up for this test.
    rows = [
        (1, "http://a.org/x", at(1), "response", {"ETag": '"1"', "Date": "d1", "Content-Type": "text/html", "X": "old"}, "first", "p"),
        (2, "https://A.org/x#f", at(1, 5), "revisit", {"etag": 'W/"1"', "date": "d2", "content-type": "none"}, None, "p"),
        (3, "http://a.org/x", at(4), "revisit", {"ETag": '"1"'}, None, "p"),
        (4, "http://a.org/x", at(4, 3), "response", {"ETag": '"2"', "Last-Modified": "t"}, "second", "p"),
        (5, "http://a.org/x", at(4, 4), "revisit", {"ETag": '"1"'}, None, "p"),
        (6, "http://a.org/x", at(9), "revisit", {"Last-Modified": "t"}, None, "p"),
        (7, "http://b.org/", at(1), "revisit", {"ETag": '"1"'}, None, "p"),
        (8, "http://b.org/", at(2), "response", None, "b", "p"),
        (9, "http://b.org/", at(2), "revisit", None, None, "p"),
        (10, None, at(2), "revisit", None, None, "p"),
        (11, "http://b.org/", None, "revisit", None, None, "p"),
        (12, "http://b.org/", at(3), "metadata", None, None, "p"),
    ]
    captures = spark.createDataFrame(rows, CAPTURE)
    for time_slice in ("hour", "day", "month"):
        found = {r.record_id: r for r in revisits.restore_pages(captures, time_slice=time_slice).collect()}
        assert {k: (r.verdict, r.response_id, r.html) for k, r in found.items()} == {
            2: ("resolved", 1, "first"), 3: ("resolved", 1, "first"), 5: ("changed", None, None), 6: ("resolved", 4, "second"),
            7: ("missing", None, None), 9: ("changed", None, None)}
    assert found[2].headers == {"etag": '"1"', "date": "d2", "content-type": "text/html", "x": "old"}
    assert revisits.restore_pages(captures.limit(0)).count() == 0
