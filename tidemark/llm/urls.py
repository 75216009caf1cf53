"""Filter URLs by rules, and by character models where no rule fits.

URLs that a rule allows or blocks teach two character models of variable order.
The longest context that was seen counts most, and shorter ones fill in.  A URL
without a rule is blocked if the blocked model explains its characters better,
per character and against a threshold set on the URLs with rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

END = "\u0003"              # stands behind the path and behind the URL
CONTEXT = 3                 # characters before the one that is predicted
PRIOR = 2.0                 # weight of the shorter context, in characters
BROADCAST_GRAMS = 500_000
ADDRESSES_PER_TASK = 5_000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

Rule = tuple[str, str, str]   # host, path, "allow" or "block"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash,
    with ASCII capitals made small; empty without ``://``."""
    return F.translate(F.regexp_extract(_rest(url), "^[^/?#]*", 0), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.regexp_extract(_rest(url), "^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def address_of(url: Column) -> Column:
    """The whole URL after ``://`` with its host made small.  The end of the
    path is marked, so that it looks the same with and without a query."""
    tail = F.regexp_extract(_rest(url), "(?s)^[^?#]*(.*)", 1)
    return F.concat(host_of(url), path_of(url), F.when(tail == "", "").otherwise(F.concat(F.lit(END), tail)))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule for the host or a parent domain
    whose path begins the URL's path; null if none fits."""
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    tests = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                    F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in ordered]
    return F.coalesce(*tests, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _grams(address: Column) -> Column:
    """Each character with the ``CONTEXT`` characters before it."""
    pad = F.array_repeat(F.lit("\u0002"), CONTEXT)
    letters = F.concat(pad, F.filter(F.split(address, ""), lambda c: c != ""), F.array(F.lit(END)))
    return F.transform(F.sequence(F.lit(1), F.size(letters) - CONTEXT),
                       lambda i: F.concat(*(F.element_at(letters, (i + k).cast("int")) for k in range(CONTEXT + 1))))


def gram_ratios(grams: DataFrame) -> DataFrame:
    """(gram, ratio): log odds of its last character under the allowed against
    the blocked model.  ``grams``: (gram, allow, block) with counts."""
    tables = [grams]
    for size in range(CONTEXT, 0, -1):
        tables.append(tables[-1].groupBy(F.substring("gram", 2, size).alias("gram"))
                      .agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")))
    shorter = None
    for size, counted in enumerate(reversed(tables), 1):
        counted = counted.withColumn("context", F.substring("gram", 1, size - 1))
        whole = Window.partitionBy("context")
        if shorter is None:
            base = {c: F.lit(1 / 256) for c in ("allow", "block")}
        else:
            counted = counted.join(shorter, F.substring("gram", 2, size - 1) == F.col("short"))
            base = {c: F.col(f"short_{c}") for c in ("allow", "block")}
        chances = counted.select("gram", *(
            ((F.col(c) + PRIOR * base[c]) / (F.sum(c).over(whole) + PRIOR)).alias(c) for c in ("allow", "block")))
        shorter = chances.select(F.col("gram").alias("short"), F.col("allow").alias("short_allow"),
                                 F.col("block").alias("short_block"))
    return chances.select("gram", F.log(F.col("allow") / F.col("block")).alias("ratio"))


def filter_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Judge every URL of (page_id, url).

    Returns a row per input row: page_id, host, path, ``rule`` (null if none
    fits), ``verdict`` ("allow" or "block") and ``score`` (log-likelihood
    difference per character less the threshold; blocked below 0).  Rules look
    at host and path, the models at all that follows the scheme.  Null URLs
    and those without ``://`` have an empty host and path and are judged as
    empty.  Unless rules both allow and block some URLs there is nothing to
    compare, and URLs without a rule are allowed.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), address_of(F.col("url")).alias("url"))
    rows = rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "url", F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("given"))
    known = cut_lineage(rows.groupBy(F.col("url").alias("address")).agg(
        *(F.sum(F.when(F.col("given") == v, 1).otherwise(0)).alias(v) for v in ("allow", "block"))), "addresses")
    # Addresses are short but make many grams: deal them out by number.
    tasks = known.count() // ADDRESSES_PER_TASK + 1
    spread = known.repartition(tasks).select("address", "allow", "block", F.explode(_grams(F.col("address"))).alias("gram"))
    counted = cut_lineage(spread.groupBy("gram").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")), "grams")
    ratios = cut_lineage(gram_ratios(counted), "ratios")
    if ratios.limit(BROADCAST_GRAMS + 1).count() <= BROADCAST_GRAMS:
        ratios = F.broadcast(ratios)
    scores = cut_lineage(spread.join(ratios, "gram").groupBy("address").agg(
        F.avg("ratio").alias("ratio"), F.max("allow").alias("allow"), F.max("block").alias("block")), "scores")
    # The threshold lies between the two means, nearer to the steadier class.
    c = scores.agg(*(f(F.when(F.col(v) > 0, F.col("ratio"))).alias(f"{v}_{n}") for v in ("allow", "block")
                     for n, f in (("mean", F.avg), ("spread", F.stddev_pop)))).first()
    if c["allow_mean"] is None or c["block_mean"] is None:
        cut = float("-inf")
    else:
        a, b = c["allow_spread"] + 1e-9, c["block_spread"] + 1e-9
        cut = (c["allow_mean"] * b + c["block_mean"] * a) / (a + b)
    judged = rows.join(scores.select("address", (F.col("ratio") - F.lit(cut)).alias("score")), F.col("url") == F.col("address"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        "given", F.when(F.col("score") < 0, "block").otherwise("allow")).alias("verdict"), "score")
