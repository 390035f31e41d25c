"""Resolve "not modified" crawl records to the page they stand for.

A crawler that asks again for an unchanged page stores only a short revisit record. Each one is
joined to the latest earlier full response for the same canonical URL, its validators are checked
against that response, and its headers are merged over the stored ones, as a cache would do.

One URL may hold a large part of all records. Its records are therefore grouped by time block:
the latest response is looked up inside the block, and for revisits that find none there it comes
from the last response of an earlier block, of which there is one row per URL and block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored body; a revisit must not change them.
BODY_HEADERS = ["content-encoding", "content-length", "content-range", "content-type", "transfer-encoding"]


def canonical_url(url: Column) -> Column:
    """Scheme-free URL: lower-case host without default port, a path, and sorted parameters; null stays null."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?@]*@)?([^/?]*)", 1))
    rest = F.regexp_replace(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?]*", "")
    path, query = F.regexp_extract(rest, r"^([^?]*)", 1), F.regexp_extract(rest, r"\?(.*)$", 1)
    parameters = F.array_join(F.array_sort(F.array_remove(F.split(query, "&"), "")), "&")
    return F.concat(F.regexp_replace(host, r":(80|443)$", ""), F.when(path == "", "/").otherwise(path),
                    F.when(parameters == "", "").otherwise(F.concat(F.lit("?"), parameters)))


def header(headers: Column, name: str) -> Column:
    return F.get(F.map_values(F.map_filter(headers, lambda k, _: F.lower(k) == name)), F.lit(0))


def merge_headers(stored: Column, fresh: Column) -> Column:
    """Stored headers with the revisit's on top, except those that describe the body; names in lower case."""
    def lowered(headers: Column) -> Column:
        # A name that occurs in several spellings keeps its first value.
        names = F.array_distinct(F.transform(F.map_keys(headers), lambda k: F.lower(k)))
        return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.map_values(F.map_filter(
            headers, lambda k, _: F.lower(k) == n)), 1)))

    empty = F.create_map().cast("map<string,string>")
    old, new = lowered(F.coalesce(stored, empty)), lowered(F.coalesce(fresh, empty))
    new = F.map_filter(new, lambda k, _: ~k.isin(BODY_HEADERS))
    return F.map_concat(F.map_filter(old, lambda k, _: ~F.array_contains(F.map_keys(new), k)), new)


def resolve_revisits(records: DataFrame, block: str = "hour") -> DataFrame:
    """One row per revisit record: what it refers to and the headers of the merged response.

    ``records`` has record_id, url, fetched_at (timestamp), revisit (boolean) and headers
    (map of string to string); other columns are ignored. Columns of the result: record_id,
    canonical_url, fetched_at, refers_to, status and headers. ``status`` is

    - resolved: the latest earlier response carries the same ETag, or, where either lacks one,
      the same Last-Modified date;
    - changed: its validators differ; unverified: there is none that both carry;
    - missing: there is no earlier response. refers_to and headers are null unless resolved.

    Of responses fetched at the same time the one with the largest record_id counts; a response
    at the revisit's own time counts as earlier. Records without URL or time have no partner.
    """
    latest = F.struct("fetched_at", "record_id", "headers")
    rows = records.select("record_id", canonical_url(F.col("url")).alias("canonical_url"), "fetched_at", "headers",
                          F.coalesce("revisit", F.lit(False)).alias("revisit"), F.date_trunc(block, "fetched_at").alias("block"))
    usable = F.col("canonical_url").isNotNull() & F.col("fetched_at").isNotNull()
    response = F.when(~F.col("revisit") & usable, latest)

    blocks = rows.where(~F.col("revisit") & usable).groupBy("canonical_url", "block").agg(F.max_by(
        latest, F.struct("fetched_at", "record_id")).alias("own"))
    present = rows.where(F.col("revisit") & usable).select("canonical_url", "block").distinct()
    by_url = Window.partitionBy("canonical_url").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (present.join(blocks, ["canonical_url", "block"], "full")
               .withColumn("carried", F.last("own", ignorenulls=True).over(by_url)).where("carried IS NOT NULL")
               .select("canonical_url", "block", "carried"))

    in_block = Window.partitionBy("canonical_url", "block").orderBy("fetched_at", "revisit", "record_id")
    found = (rows.withColumn("near", F.last(response, ignorenulls=True).over(in_block)).where("revisit")
             .join(carried, ["canonical_url", "block"], "left")
             .withColumn("partner", F.when(usable, F.coalesce("near", "carried"))))

    def compared(name: str) -> Column:
        return header(F.col("headers"), name) == header(F.col("partner.headers"), name)

    same = F.coalesce(compared("etag"), compared("last-modified"))
    status = (F.when(F.col("partner").isNull(), "missing").when(same, "resolved")
              .when(~same, "changed").otherwise("unverified"))
    resolved = F.col("status") == "resolved"
    return (found.withColumn("status", status)
            .select("record_id", "canonical_url", "fetched_at", F.when(resolved, F.col("partner.record_id")).alias("refers_to"),
                    "status", F.when(resolved, merge_headers(F.col("partner.headers"), F.col("headers"))).alias("headers")))
