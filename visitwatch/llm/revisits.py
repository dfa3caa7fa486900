"""Resolution of not-modified revisits in web archives.

A crawler that gets "304 Not Modified" stores a revisit record without content. It stands for the
latest full response of the same page captured earlier, provided that their validators agree.
This is an as-of join, done in two steps so that a page captured very often is not one task's
work: inside short periods, and between periods from one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored content; a not-modified answer cannot change them.
CONTENT_HEADERS = ["content-encoding", "content-length", "content-range", "content-type",
                   "transfer-encoding"]
PERIOD_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """A page's address without scheme, ``www.``, default port, fragment and final slash, with the
    host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[Ww]{3}\.)?|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"/$", ""))


def _header_list(headers: Column) -> Column:
    """Headers as (name in lower case, value); of a repeated name the last one stays."""
    entries = F.transform(F.coalesce(F.map_entries(headers), F.array()), lambda e: F.struct(
        F.lower(e["key"]).alias("name"), e["value"].alias("value")))
    return F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.size(entries)), lambda later: later["name"] == e["name"]))


def _merged(original: Column, newer: Column) -> Column:
    """Headers of the original with those that the revisit may replace or add."""
    allowed = F.filter(newer, lambda e: ~e["name"].isin(CONTENT_HEADERS))
    kept = F.filter(original, lambda e: ~F.exists(allowed, lambda n: n["name"] == e["name"]))
    return F.map_from_entries(F.concat(kept, allowed))


def _value(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda e: e["name"] == name), F.lit(0))["value"]


def resolve_revisits(records: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Find the original of every revisit.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``kind`` (``response`` or
    ``revisit``) and ``headers`` (a map). Returns per revisit ``record_id``, ``page`` (canonical
    url), ``captured_at``, ``refers_to`` (record_id of the latest response captured strictly
    earlier), ``status`` and the merged ``headers``. ``status`` is ``resolved``, ``changed`` (an
    entity tag, or without one a modification date, differs), ``unverified`` (both have validators,
    but none of the same kind) or ``no_original``; only a resolved revisit gets ``refers_to`` and
    merged headers, others keep their own. Revisits without url or
    time have no original. Of responses captured at the same time the largest id counts. Repeated
    rows are resolved one by one; other columns are not read.
    """
    at = F.unix_micros(F.col("captured_at").cast("timestamp"))
    records = records.select(
        "record_id", canonical_url(F.col("url")).alias("page"), "captured_at", "kind",
        at.alias("at"), F.floor(at / (period_seconds * 1_000_000)).alias("period"),
        _header_list(F.col("headers")).alias("own"))
    response = F.when((F.col("kind") == "response") & F.col("at").isNotNull(),
                      F.struct("at", "record_id", "own"))
    earlier = (Window.partitionBy("page", "period").orderBy("at")
               .rangeBetween(Window.unboundedPreceding, -1))
    inside = records.withColumn("found", F.max(response).over(earlier)).where("kind = 'revisit'")
    periods = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    # Periods with revisits only are needed too: they look back like the others.
    carried = (records.groupBy("page", "period").agg(F.max(response).alias("last"))
               .withColumn("carried", F.max("last").over(periods)).drop("last"))
    found = (inside.join(carried, ["page", "period"], "left")
             .withColumn("found", F.coalesce("found", "carried")))
    known = F.col("page").isNotNull() & F.col("at").isNotNull() & F.col("found").isNotNull()
    validators = {name: (_value(F.col("own"), name), _value(F.col("found.own"), name))
                  for name in ("etag", "last-modified")}
    # NULL unless both records have the validator.
    agree = F.coalesce(*(_plain(ours) == _plain(theirs) for ours, theirs in validators.values()))
    ours, theirs = (F.coalesce(*side) for side in zip(*validators.values(), strict=True))
    status = (F.when(~known, "no_original").when(agree, "resolved").when(~agree, "changed")
              .when(ours.isNotNull() & theirs.isNotNull(), "unverified").otherwise("resolved"))
    resolved = F.col("status") == "resolved"
    return found.withColumn("status", status).select(
        "record_id", "page", "captured_at",
        F.when(resolved, F.col("found.record_id")).alias("refers_to"), "status",
        F.when(resolved, _merged(F.col("found.own"), F.col("own")))
        .otherwise(F.map_from_entries("own")).alias("headers"))


def _plain(validator: Column) -> Column:
    """A validator without the mark of a weak entity tag."""
    return F.regexp_replace(validator, r"^W/", "")
