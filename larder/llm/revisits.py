"""Resolving not-modified revisits of a web archive to the response that they confirm.

A crawler that is told "not modified" stores a revisit without a body. Its
page is the latest full response captured before it under the same canonical
URL, if the revisit's validators agree with that response's. The page's
headers are those of the response, updated by the ones a not-modified answer
may change.

The search backwards in time runs inside each URL and slice of time, a day
unless told otherwise. The last response of each slice is carried to later ones,
one row per URL and slice, so a URL with a large part of all captures is spread
over as many tasks as it has slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored body; a not-modified answer doesn't change them.
BODY_HEADERS = ["content-encoding", "content-length", "content-range", "content-type", "transfer-encoding", "etag", "last-modified"]


def canonical_url(url: str | Column) -> Column:
    """``url`` without scheme, www, default port and fragment, with a lower-case host and sorted query."""
    bare = F.regexp_replace(F.trim(url), "(?s)#.*$", "")
    rest = F.regexp_replace(bare, "^(?i:https?)://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, "^[^/?]*", 0)), "^www\\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, "^[^/?]*([^?]*)", 1), "^$", "/")
    query = F.regexp_extract(rest, "(?s)\\?(.*)$", 1)
    ordered = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: p != "")), "&")
    return F.concat(host, path, F.when(ordered != "", F.concat(F.lit("?"), ordered)).otherwise(F.lit("")))


def lower_names(headers: str | Column) -> Column:
    """Headers by lower-case name; of names that differ only by case one value stays, the last by order."""
    entries = F.array_sort(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))))
    return F.aggregate(entries, F.create_map().cast("map<string,string>"), lambda found, e: F.map_concat(
        F.map_filter(found, lambda k, _: k != F.lower(e["key"])), F.create_map(F.lower(e["key"]), e["value"])))


def validators_agree(revisit: Column, response: Column) -> Column:
    """True if entity tags agree (weak comparison) or, without a pair of them, modification times."""
    def pair(name: str) -> tuple[Column, Column]:
        return tuple(F.regexp_replace(F.try_element_at(h, F.lit(name)), "^W/", "") for h in (revisit, response))

    tag, known_tag = pair("etag")
    time, known_time = pair("last-modified")
    return F.coalesce(tag == known_tag, time == known_time, F.lit(False))


def resolve_revisits(captures: DataFrame, time_slice: str = "day") -> DataFrame:
    """One row per revisit of ``captures`` (record_id, url, captured_at, kind, headers).

    Columns record_id, canonical_url, captured_at, response_id, verdict and
    headers. The verdict is 'resolved'; 'changed' if the latest response has
    other validators or none in common; or 'missing' if no response came
    before. Only a resolved revisit has a response_id and merged headers. kind
    is 'response' or 'revisit'; rows of other kinds, or without a URL or time,
    are ignored. A response captured at the same time counts as earlier, and of
    several the one with the highest record_id holds. ``time_slice`` (hour, day,
    week and so on) changes only how the work is spread.
    """
    known = captures.where(F.col("kind").isin("response", "revisit") & F.col("url").isNotNull() & F.col("captured_at").isNotNull()).select(
        "record_id", canonical_url("url").alias("page"), "captured_at", (F.col("kind") == "revisit").alias("again"),
        lower_names("headers").alias("headers"), F.date_trunc(time_slice, "captured_at").alias("slice"))
    response = F.when(~F.col("again"), F.struct("captured_at", "record_id", "headers"))
    order = F.struct("captured_at", F.coalesce("record_id", F.lit(-2**63)))
    last_of_slice = known.where(~F.col("again")).groupBy("page", "slice").agg(F.max_by(F.struct("record_id", "headers"), order).alias("last"))
    slices = known.select("page", "slice").distinct().join(last_of_slice, ["page", "slice"], "left")
    earlier = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("page", "slice", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("page", "slice").orderBy("captured_at", "again", "record_id").rowsBetween(Window.unboundedPreceding, 0)
    same_slice = known.withColumn("own", F.last(response, ignorenulls=True).over(so_far)).where("again")
    found = same_slice.join(carried, ["page", "slice"]).withColumn(
        "from", F.coalesce(F.when(F.col("own").isNotNull(), F.struct("own.record_id", "own.headers")), F.col("carried")))
    agreed = validators_agree(F.col("headers"), F.col("from.headers"))
    verdict = F.when(F.col("from").isNull(), "missing").when(agreed, "resolved").otherwise("changed")
    changes = F.map_filter("headers", lambda k, _: ~k.isin(BODY_HEADERS))
    merged = F.map_concat(F.map_filter("from.headers", lambda k, _: ~F.array_contains(F.map_keys(changes), k)), changes)
    return found.withColumn("verdict", verdict).select(
        "record_id", F.col("page").alias("canonical_url"), "captured_at",
        F.when(F.col("verdict") == "resolved", F.col("from.record_id")).alias("response_id"), "verdict",
        F.when(F.col("verdict") == "resolved", merged).alias("headers"))


def restore_pages(captures: DataFrame, body: str = "html", time_slice: str = "day") -> DataFrame:
    """Resolved revisits with the ``body`` of the response that they confirm."""
    bodies = captures.where("kind = 'response'").select(F.col("record_id").alias("response_id"), body, F.xxhash64("record_id").alias("_place"))
    # Revisits without a response match nothing; their own ids spread them over all tasks.
    placed = resolve_revisits(captures, time_slice).withColumn("_place", F.xxhash64(F.coalesce("response_id", "record_id")))
    return placed.join(bodies, ["response_id", "_place"], "left").drop("_place")
