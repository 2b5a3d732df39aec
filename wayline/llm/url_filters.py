"""URL filters: every capture is judged by the lists as they were when it was fetched.

Filter lists change: entries are added, taken off and added again.  The dated entries of a
pattern become validity intervals, and an as-of join looks up which lists were active for
a capture at its fetch time.  A pattern is a domain (``example.com`` covers its
subdomains) or a host with the first folders of a path (``example.com/ads``).

Each pattern is one row with its few intervals, so the join never multiplies a popular
host's captures by the length of its history, and Spark can split a host that holds a
large share of them.  Only built-in column functions are used.

An entry takes effect at its own time and lasts until the next entry of the same list and
pattern; of entries at the same time, a removal wins.  Entries without pattern, time or
known action are ignored.  A capture without URL or fetch time, or with a malformed URL,
matches no list.  Repeated captures get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normal_pattern(pattern: Column) -> Column:
    """Lower case, without scheme, leading wildcard and closing slash."""
    return F.regexp_replace(F.lower(F.trim(pattern)), r"^[a-z]+://|^\*\.|/+$", "")


def url_keys(url: Column, levels: int) -> Column:
    """The patterns that cover a URL: its domains, and its host with up to ``levels``
    leading folders."""
    host = F.lower(F.try_parse_url(url, F.lit("HOST")))
    labels = F.split(host, r"\.")
    folders = F.filter(F.split(F.lower(F.coalesce(F.try_parse_url(url, F.lit("PATH")), F.lit(""))), "/"),
                       lambda part: part != "")
    domains = F.transform(labels, lambda _, at: F.array_join(
        F.slice(labels, at + 1, F.size(labels)), "."))
    paths = F.transform(F.slice(folders, 1, levels), lambda _, at: F.concat(
        host, F.lit("/"), F.array_join(F.slice(folders, F.lit(1), at + 1), "/")))
    return F.concat(domains, paths)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``pattern, intervals``: when each list held the pattern, from ``starts`` until just
    before ``ends`` (null: still listed)."""
    dated = entries.select(
        F.col("list").alias("list"), normal_pattern(F.col("pattern")).alias("pattern"),
        F.col("listed_at").alias("starts"), F.lower("action").alias("action"))
    dated = dated.where("pattern != '' and starts is not null and action in ('add', 'remove')")
    history = Window.partitionBy("pattern", "list").orderBy("starts", "action")
    return (
        dated.withColumn("ends", F.lead("starts").over(history))
        .where("action = 'add' and (ends is null or ends > starts)")
        .groupBy("pattern").agg(F.collect_list(F.struct("list", "starts", "ends")).alias("intervals")))


def filter_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """The captures with ``blocked`` and ``blocked_by``, the sorted names of the lists that
    covered the URL when it was fetched.

    ``entries`` has the columns ``list, pattern, action`` (``add`` or ``remove``) and
    ``listed_at``.  The captures may not have columns of the added names.
    """
    # No URL needs keys with more folders than the deepest pattern has.
    slashes = F.regexp_replace(normal_pattern(F.col("pattern")), "[^/]", "")
    levels = entries.agg(F.max(F.length(slashes))).first()[0] or 0
    seen = captures.select(F.col(url_col).alias("_url"), F.col(time_col).alias("_time")).distinct()
    keyed = seen.where("_url is not null and _time is not null").select(
        "_url", "_time", F.explode(url_keys(F.col("_url"), levels)).alias("pattern"))
    active = F.filter("intervals", lambda i: (i["starts"] <= F.col("_time")) & (
        i["ends"].isNull() | (F.col("_time") < i["ends"])))
    found = (
        keyed.join(validity_intervals(entries), "pattern")
        .select("_url", "_time", F.explode(active).alias("entry"))
        .groupBy("_url", "_time").agg(F.array_sort(F.collect_set("entry.list")).alias("blocked_by")))
    joined = captures.join(found, (F.col(url_col) == F.col("_url")) & (F.col(time_col) == F.col("_time")),
                           "left").drop("_url", "_time")
    return joined.withColumn("blocked", F.col("blocked_by").isNotNull()).withColumn(
        "blocked_by", F.coalesce("blocked_by", F.array().cast("array<string>")))
