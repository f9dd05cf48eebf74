"""Check page captures against domain lists as they stood when the page was fetched.

Lists arrive as dated additions and removals.  They become validity intervals
per listed domain, and each capture is judged by the entries of its host and
parent domains that were active at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """One row per domain with all its entries: ``domain, entries`` of ``(list_name, active_from, active_until)``.

    ``changes`` holds ``list_name, domain, listed`` (true: added, false:
    removed) and ``changed_at``.  An entry is active from its addition until
    the next change of the same domain on the same list; the end is exclusive
    and null while it is active.  Of several changes at one time a removal
    wins.  Changes with a null in any of these columns are ignored.
    """
    domain = F.lower(F.trim(F.col("domain"), F.lit(". ")))
    dated = (
        changes.select("list_name", domain.alias("domain"), "listed", "changed_at").dropna()
        .groupBy("list_name", "domain", "changed_at").agg(F.min("listed").alias("listed"))
    )
    following = F.lead("changed_at").over(Window.partitionBy("list_name", "domain").orderBy("changed_at"))
    entry = F.struct("list_name", F.col("changed_at").alias("active_from"), "active_until")
    return (
        dated.withColumn("active_until", following).where("listed and domain != ''")
        .groupBy("domain").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )


def host_of(url):
    """The host of a URL in lower case, without user, port and closing dot; null if it has none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (``url, fetched_at, ...``) with ``blocked`` and the ``matches`` active at fetch time.

    Lists are looked up once per distinct host, so a host with most of the
    captures costs one row there, and then joined back.  Captures without a
    host or fetch time match nothing.  Columns named ``blocked`` or
    ``matches`` are replaced.
    """
    rows = captures.drop("blocked", "matches").withColumn("__host", host_of(F.col("url")))
    labels = F.split("__host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    listed = (
        rows.select("__host").where("__host is not null").distinct()
        .select("__host", F.explode(parents).alias("domain"))
        .join(validity_intervals(changes), "domain")
        .select("__host", F.transform("entries", lambda e: F.struct(e["list_name"], F.col("domain"), e["active_from"], e["active_until"])).alias("entries"))
        .groupBy("__host").agg(F.sort_array(F.flatten(F.collect_list("entries"))).alias("__entries"))
    )

    def active(entry):
        return (entry["active_from"] <= F.col("fetched_at")) & (entry["active_until"].isNull() | (F.col("fetched_at") < entry["active_until"]))

    matches = F.coalesce(F.filter("__entries", active), F.array().cast("array<struct<list_name:string,domain:string,active_from:timestamp,active_until:timestamp>>"))
    return rows.join(listed, "__host", "left").withColumn("matches", matches).withColumn("blocked", F.size("matches") > 0).drop("__host", "__entries")
