"""Find secrets in texts, and link the parts of multipart credentials.

Labelled assignments, access key ids and long hexadecimal strings are secrets
on their own.  Long mixed tokens, e-mail addresses and network endpoints are
not, but an identifier, a secret and an endpoint close together are a working
credential.  Such weak parts are reported only where both complementary parts
stand within reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_VALUE = 6
# An access key id has 20 characters or more, a hexadecimal secret 24 or more.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Weak parts: an unlabelled token, a login and an endpoint.  Groups of varying length repeat
# possessively, as others would take a stack frame each time.
TOKEN = r"[A-Za-z0-9+/]{32,}"
LOGIN = r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})++"
ENDPOINT = r"""https?://[^\s"'<>]+|\b\d{1,3}(?:\.\d{1,3}){3}\b"""

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "token", "login", "endpoint")
BLOCK = 256   # spans gathered before they join the rest, as every append copies its array
SPANS = "array<struct<start: int, kind: int, end: int>>"


def spans(text: Column, pattern: str, kind: str, wanted=lambda match: F.lit(True)) -> Column:
    """Character ranges of the leftmost, non-overlapping matches, as an array
    of (start, kind, end).  The text between matches gives the positions."""
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, match: F.struct(gap.alias("gap"), F.coalesce(match, F.lit("")).alias("match")))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))
        hit, full = (end > start) & wanted(part["match"]), F.size(state["last"]) >= BLOCK
        return F.struct(end.alias("at"),
                        F.when(hit & full, F.concat(state["blocks"], F.array(state["last"]))).otherwise(state["blocks"]).alias("blocks"),
                        F.when(~hit, state["last"]).when(full, span).otherwise(F.concat(state["last"], span)).alias("last"))

    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"), none.alias("last"))
    return F.when(text.rlike(pattern), F.aggregate(
        parts, start, step, lambda s: F.concat(F.flatten(s["blocks"]), s["last"]))).otherwise(none)


def written(found: Column) -> Column:
    """Spans as ``kind:start:end``, by start and kind, joined by commas."""
    kind = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.sort_array(found), lambda s: F.concat_ws(
        ":", F.element_at(kind, s["kind"] + 1), s["start"], s["end"])), ",")


def scan_secrets(documents: DataFrame, reach: int = 200) -> DataFrame:
    """Secrets in every whole text of (doc_id, text).

    Returns a row per input row: doc_id; ``n_assign``, ``n_access``, ``n_hex``;
    ``base`` (spans of these three kinds) and ``linked`` (spans of weak parts
    of complete credentials), arrays of (start, kind, end).  Parts belong together
    if at most ``reach`` characters lie between them.  Null and empty
    texts have no spans; repeated rows are reported alike.
    """
    text = F.coalesce("text", F.lit(""))
    value = lambda match: F.length(F.regexp_extract(match, ASSIGN, 2)) >= LEAST_VALUE
    mixed = lambda match: match.rlike("[0-9]") & match.rlike("[A-Z]") & match.rlike("[a-z]")
    rows = documents.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row"), spans(text, ASSIGN, "assign", value).alias("assign"),
        spans(text, ACCESS, "access").alias("access"), spans(text, HEX, "hex").alias("hex"),
        spans(text, TOKEN, "token", mixed).alias("token"), spans(text, LOGIN, "login").alias("login"),
        spans(text, ENDPOINT, "endpoint").alias("endpoint"))
    rows = cut_lineage(rows.withColumn("base", F.concat("assign", "access", "hex")), "spans")

    free = F.filter("token", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    complete = ((F.size(F.concat("assign", "hex", "token")) > 0) & (F.size(F.concat("access", "login")) > 0)
                & (F.size("endpoint") > 0))
    parts = (rows.where(complete).select("row", F.explode(F.concat("base", free, "login", "endpoint")).alias("part"))
             .select("row", "part", F.col("part.start").alias("start"), F.col("part.end").alias("end"),
                     F.when(F.col("part.kind").isin(0, 2, 3), "secret").when(F.col("part.kind") == 5, "endpoint")
                     .otherwise("identifier").alias("role")).distinct())
    # Parts within reach of each other share a scope once one is widened by the reach.
    width = max(reach, 1)
    scopes = lambda start, end: F.explode(F.sequence(F.floor(start / width), F.floor(end / width)))
    near = parts.select("row", scopes(F.col("start") - reach, F.col("end") + reach).alias("scope"),
                        F.col("start").alias("other_start"), F.col("end").alias("other_end"), F.col("role").alias("other_role"))
    linked = (parts.where("part.kind >= 3").withColumn("scope", scopes(F.col("start"), F.col("end"))).join(near, ["row", "scope"])
              .where((F.col("role") != F.col("other_role")) & (F.col("other_start") <= F.col("end") + reach)
                     & (F.col("other_end") >= F.col("start") - reach))
              .groupBy("row", "part").agg(F.min("other_role").alias("one"), F.max("other_role").alias("two"))
              .where("one <> two").groupBy("row").agg(F.collect_list("part").alias("linked")))
    return (rows.join(linked, "row", "left")
            .select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")), "base",
                    F.coalesce("linked", F.array().cast(SPANS)).alias("linked")))
