"""Resolving "not modified" captures of web pages to the responses they repeat.

A crawler that revisits an unchanged page stores a record without content. Each such record
is matched with the latest earlier full response of the same canonical URL, its validators
are compared, and the stored headers are updated with those a 304 answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a 304 answer that describe the message itself and leave the stored ones as they are
KEPT_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"]
TRACKING = r"^(utm_[^=]*|gclid|fbclid|ref)(=|$)"
TIME_BLOCKS = 200
URL = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def canonical_url(url: Column) -> Column:
    """Host in lower case without default port, path, and sorted parameters without tracking ones.
    Scheme, user, fragment and a final slash do not count."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, URL, 1)), r"(:80|:443|\.)$", "")
    path = F.regexp_replace(F.regexp_extract(url, URL, 2), r"/+\s*$", "")
    params = F.array_sort(F.filter(F.split(F.regexp_extract(url, URL, 3), "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    query = F.array_join(params, "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _latest_responses(records: DataFrame) -> DataFrame:
    """(record_id, refers_to) of each revisit, by an as-of join in blocks of time.

    A URL with very many captures is spread over the blocks: within a block a window finds the
    latest earlier response, and one row per URL and block carries it on to later blocks.
    """
    slim = records.select("record_id", "kind", "status", canonical_url(F.col("url")).alias("page"),
                          F.unix_micros("captured_at").alias("at")).where("page is not null and at is not null")
    cuts = sorted(set(slim.approxQuantile("at", [k / TIME_BLOCKS for k in range(1, TIME_BLOCKS)], 0.002)))
    block = F.size(F.filter(F.array(*[F.lit(int(c)) for c in cuts]).cast("array<bigint>"), lambda c: c <= F.col("at")))
    full = F.when((F.col("kind") == "response") & (F.col("status") == 200), F.struct("at", "record_id"))
    slim = slim.withColumn("block", block).withColumn("full", full)
    carried = slim.groupBy("page", "block").agg(F.max("full").alias("last")).withColumn("carried", F.max("last").over(
        Window.partitionBy("page").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)))
    earlier = Window.partitionBy("page", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    own = slim.withColumn("own", F.max("full").over(earlier)).where("kind = 'revisit'")
    return own.join(carried.select("page", "block", "carried"), ["page", "block"]).select(
        "record_id", F.coalesce("own", "carried")["record_id"].alias("refers_to"))


def _lower_names(headers: str) -> Column:
    """Headers with names in lower case; the first of several equal names counts."""
    names = F.transform(F.map_keys(headers), F.lower)
    own = F.array_distinct(names)
    return F.map_from_arrays(own, F.transform(
        own, lambda k: F.element_at(F.map_values(headers), F.array_position(names, k).cast("int"))))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url, captured_at, refers_to, outcome, status, headers, payload.

    `records` has record_id (unique), url, captured_at, kind (`response` or `revisit`), status,
    headers (a map) and payload. The response referred to is the latest one with status 200 captured
    strictly before the revisit; of several at one moment, that with the largest record_id.
    outcome is `resolved` if the entity tags agree (weak ones too) or, where either lacks one, the
    modification times; `changed` if they differ; `unverified` if there is nothing to compare; and
    `no_response` without an earlier response, or if URL or time is null. Only resolved rows get
    status, headers and payload. Header names are compared in lower case. Other columns are ignored.
    """
    none = F.create_map().cast("map<string,string>")
    named = records.withColumn("headers", F.coalesce(_lower_names("headers"), none))
    stored = named.where("kind = 'response' and status = 200").select(
        F.col("record_id").alias("refers_to"), F.col("status").alias("stored_status"), F.col("headers").alias("stored"),
        F.col("payload").alias("stored_payload"))
    revisits = named.where("kind = 'revisit'").select("record_id", "url", "captured_at", "headers")
    found = revisits.join(_latest_responses(records), "record_id", "left").join(stored, "refers_to", "left")
    tag = lambda c: F.regexp_replace(F.col(c)["etag"], r"^\s*W/|\s+$", "")
    same = F.coalesce(tag("headers") == tag("stored"), F.trim(F.col("headers")["last-modified"]) == F.trim(F.col("stored")["last-modified"]))
    outcome = F.when(F.col("stored_status").isNull(), "no_response").when(same.isNull(), "unverified").when(
        same, "resolved").otherwise("changed")
    new = F.map_filter("headers", lambda k, _: ~k.isin(KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda k, _: ~F.array_contains(F.map_keys(new), k)), new)
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "refers_to", "outcome", F.when(resolved, F.col("stored_status")).alias("status"),
        F.when(resolved, merged).alias("headers"), F.when(resolved, F.col("stored_payload")).alias("payload"))
