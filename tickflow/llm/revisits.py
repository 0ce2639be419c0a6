"""Web archive revisits: captures whose server answered "not modified", completed from the capture before them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a "304 Not Modified" answer may update. All others stay as in the full response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """A URL in the form under which captures of one page meet.

    Without scheme, user, default port and fragment; with a lower-case host and
    sorted query parameters. Text that is no URL stays as it is.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(?:80|443)$", "")
    path = F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1)
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    ordered = F.array_join(F.array_sort(F.split(query, "&")), "&")
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), ordered)))


def _etag(headers: Column) -> Column:
    """The entity tag; a weak one counts as the strong one."""
    return F.regexp_replace(headers["etag"], "^W/", "")


def resolve_revisits(records: DataFrame, bucket: str = "hour") -> DataFrame:
    """Every revisit with the full response it stands for.

    ``records`` has ``record_id, url, captured_at, kind`` (``response`` or
    ``revisit``), ``status, headers`` (a map with lower-case names) and ``payload_digest``.
    Returns ``record_id, url`` (canonical), ``captured_at, outcome``, and from the response
    ``response_id, status, headers, payload_digest``; these are null unless the outcome is ``resolved``.

    The response is the latest one with status 200 of the same canonical URL before the
    revisit; of captures at one moment, the smaller ``record_id`` is the earlier. Both must have the same
    entity tag or, if either has none, the same ``last-modified`` or, if either has none, the same digest.
    Otherwise the outcome is ``changed``, or ``unchecked`` if they have no such value in common. It is
    ``no_response`` if there is none before, or the revisit has no URL or time. Repeated
    revisits give repeated rows; a repeated response counts once.

    A URL with very many captures is divided by time: rows are ordered within each ``bucket``
    (a unit of ``date_trunc``), and one row per URL and bucket carries the last response forward. A response
    that very many revisits stand for has a copy in every bucket with any of them.
    """
    captures = records.select(
        "record_id",
        canonical_url(F.col("url")).alias("url"),
        "captured_at",
        "kind",
        F.date_trunc(bucket, "captured_at").alias("bucket"),
        F.when((F.col("kind") == "response") & (F.col("status") == 200), F.struct("captured_at", "record_id")).alias("full"),
        "headers",
        "payload_digest",
        "status",
    )
    light = captures.select("record_id", "url", "captured_at", "kind", "bucket", "full").filter("url is not null and captured_at is not null")
    before = Window.orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    within = light.withColumn("found", F.last("full", ignorenulls=True).over(before.partitionBy("url", "bucket")))
    last_full = light.groupBy("url", "bucket").agg(F.max("full").alias("full"))
    carried = last_full.select(
        "url",
        "bucket",
        F.last("full", ignorenulls=True)
        .over(Window.partitionBy("url").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("carried"),
    )
    matched = (
        within.filter("kind = 'revisit'")
        .join(carried, ["url", "bucket"])
        .select("record_id", "bucket", F.coalesce("found", "carried")["record_id"].alias("response_id"))
        .dropDuplicates(["record_id"])
        .checkpoint()
    )
    responses = captures.filter("full is not null").dropDuplicates(["record_id"])
    responses = responses.select(F.col("record_id").alias("response_id"), F.struct("status", "headers", "payload_digest").alias("response"))
    copies = matched.select("response_id", "bucket").distinct().join(responses, "response_id")
    revisits = captures.filter("kind = 'revisit'").drop("full", "bucket", "status", "kind")
    joined = revisits.join(matched, "record_id", "left").join(copies, ["response_id", "bucket"], "left")

    old, new = F.col("response.headers"), F.col("headers")
    same = F.coalesce(
        _etag(old) == _etag(new),
        old["last-modified"] == new["last-modified"],
        F.col("response.payload_digest") == F.col("payload_digest"),
    )
    outcome = (
        F.when(F.col("response_id").isNull(), "no_response").when(same, "resolved").when(~same, "changed").otherwise("unchecked")
    )
    permitted = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda name, _: name.isin(*UPDATED_HEADERS))
    kept = F.map_filter(old, lambda name, _: ~F.map_contains_key(permitted, name))
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "captured_at",
        "outcome",
        F.when(resolved, F.col("response_id")).alias("response_id"),
        F.when(resolved, F.col("response.status")).alias("status"),
        F.when(resolved, F.map_concat(kept, permitted)).alias("headers"),
        F.when(resolved, F.col("response.payload_digest")).alias("payload_digest"),
    )
