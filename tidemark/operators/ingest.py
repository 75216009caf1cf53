"""Loading landed grid files: parsing, cleaning, selecting new rows, logging.

Landed files are CSV text, one row per line: a names line, a units line,
then ``time,lat,lon,u,v`` for every cell and hour of the file (``NaN`` where
there is no reading).  Lines are parsed with built-in string functions; a
line that does not parse is skipped (and reported by
:func:`malformed_lines`), never guessed at.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.status import high_water_marks

# A grid time: exactly YYYY-MM-DDTHH:MM:SSZ.
GRID_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"

# A number field read whole: decimal or exponent form, or NaN / inf / -inf.
NUMBER_PATTERN = r"^[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[Ii]nf(inity)?|[Nn]a[Nn])\z"

def _HOUR() -> Column:
    return F.expr("INTERVAL 1 HOUR")



def _fields(lines: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    return lines.withColumn("_f", F.split(text, ",", -1))


def _checks(df: DataFrame) -> DataFrame:
    f = F.col("_f")
    n_ok = F.size(f) >= 5
    stamp = F.get(f, 0)
    ts = F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))
    time_ok = stamp.rlike(GRID_TIME_PATTERN) & ts.isNotNull()
    nums_ok = F.lit(True)
    for i in range(1, 5):
        nums_ok = nums_ok & F.coalesce(F.get(f, i).rlike(NUMBER_PATTERN), F.lit(False))
    return df.withColumns({"_n_ok": n_ok, "_ts": ts, "_time_ok": time_ok, "_nums_ok": nums_ok})


def _number(c: Column) -> Column:
    return c.cast("double")


def parse_grid_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Typed observations from landed lines: ``file_name, line_no,
    resolution, time, lat, lon, u, v`` (doubles; NaN and infinities kept).

    A line parses when, after one trailing carriage return is removed, it has
    at least five comma-separated fields, the first is a grid time and the
    next four are numbers.  Header lines fail the time test.
    """
    names = F.broadcast(catalog.select("dataset", "resolution"))
    c = _checks(_fields(lines))
    ok = c.where(F.col("_n_ok") & F.col("_time_ok") & F.col("_nums_ok"))
    f = F.col("_f")
    return ok.join(names, "dataset").select(
        "file_name", "line_no", "resolution", F.col("_ts").alias("time"),
        _number(F.get(f, 1)).alias("lat"), _number(F.get(f, 2)).alias("lon"),
        _number(F.get(f, 3)).alias("u"), _number(F.get(f, 4)).alias("v"))


def valid_observations(parsed: DataFrame) -> DataFrame:
    """Parsed rows that carry a velocity: only NaN marks a missing reading,
    so infinities are kept."""
    return parsed.where(~F.isnan("u") & ~F.isnan("v"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines (after the two header lines) that do not parse, with the
    first reason: ``too_few_fields``, ``bad_time`` or ``bad_number``."""
    c = _checks(_fields(lines.where(F.col("line_no") > 2)))
    reason = (F.when(~F.col("_n_ok"), F.lit("too_few_fields"))
              .when(~F.col("_time_ok"), F.lit("bad_time"))
              .when(~F.col("_nums_ok"), F.lit("bad_number")))
    return (c.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def clip_to_coverage(valid: DataFrame, catalog: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Valid rows inside a closed time range and inside their own dataset's
    coverage box (bounds included)."""
    boxes = F.broadcast(catalog.select("resolution", "south", "north", "west", "east"))
    return (valid.where(F.col("time").between(F.lit(start), F.lit(end)))
            .join(boxes, "resolution")
            .where(F.col("lat").between(F.col("south"), F.col("north"))
                   & F.col("lon").between(F.col("west"), F.col("east")))
            .drop("south", "north", "west", "east"))


def _as_stored(valid: DataFrame) -> DataFrame:
    return valid.withColumns({c: F.col(c).cast("float") for c in ("lat", "lon", "u", "v")})


KEY = ["resolution", "time", "lat", "lon"]


def merge_candidates(valid: DataFrame, archive: DataFrame) -> DataFrame:
    """Rows to add to the archive: one per (tier, time, cell) as stored
    4-byte floats, the least u then least v winning within the batch, and
    none whose key is already stored (the stored row wins).  Only the part
    of the archive inside the batch's time span is read."""
    from tidemark.functions.spans import within_span

    archive = within_span(archive, valid, "time", "time")
    rows = _as_stored(valid).select(*KEY, "u", "v")
    w = Window.partitionBy(*KEY).orderBy("u", "v")
    one = rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return one.join(archive.select(*KEY), KEY, "left_anti")


def new_observations(valid: DataFrame, archive: DataFrame, log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows the hourly loader appends: after their dataset's high-water mark
    (a dataset never loaded keeps all rows), deduplicated and not stored."""
    marks = high_water_marks(log, catalog).join(F.broadcast(catalog.select("dataset", "resolution")),
                                               "dataset").select("resolution", F.col("last_time").alias("_mark"))
    fresh = (valid.join(F.broadcast(marks), "resolution", "left")
             .where(F.col("_mark").isNull() | (F.col("time") > F.col("_mark"))).drop("_mark"))
    return merge_candidates(fresh, archive)


def late_merge_observations(valid: DataFrame, archive: DataFrame) -> DataFrame:
    """As :func:`new_observations` without the mark test: holes behind the
    mark are filled, but stored keys are never revised."""
    return merge_candidates(valid, archive)


def revised_observations(valid: DataFrame, archive: DataFrame) -> DataFrame:
    """Landed readings whose stored counterpart (same tier, time and cell)
    holds a different (u, v): one row per landed line and distinct stored
    pair that differs."""
    from tidemark.functions.spans import within_span

    archive = within_span(archive, valid, "time", "time")
    landed = _as_stored(valid).select("file_name", "line_no", *KEY, F.col("u").alias("landed_u"),
                                      F.col("v").alias("landed_v"))
    stored = archive.select(*KEY, F.col("u").alias("stored_u"), F.col("v").alias("stored_v")).distinct()
    j = landed.join(stored, KEY)
    return (j.where((F.col("stored_u") != F.col("landed_u")) | (F.col("stored_v") != F.col("landed_v")))
            .select("file_name", "line_no", *KEY, "stored_u", "stored_v", "landed_u", "landed_v"))


def ingest_batch_stats(valid: DataFrame, lines: DataFrame) -> DataFrame:
    """Per landed file with valid rows: its dataset, latest valid time and
    valid row count, as the loader logs them."""
    files = lines.groupBy("file_name").agg(F.max("dataset").alias("dataset"))
    stats = valid.groupBy("file_name").agg(F.max("time").alias("last_time"),
                                           F.count(F.lit(1)).alias("rows_added"))
    return stats.join(files, "file_name").select("file_name", "dataset", "last_time", "rows_added")


def upsert_ingest_log(log: DataFrame, stats: DataFrame, lines: DataFrame, as_of: datetime) -> DataFrame:
    """The log after applying file statistics in landing order (then file
    name), keyed by (dataset, last_time): a new key is inserted stamped
    ``as_of``; an existing key keeps its stamp and takes the count of the last
    file applied (replaced, never summed)."""
    landed = lines.groupBy("file_name").agg(F.max("landed_at").alias("_landed"))
    w = Window.partitionBy("dataset", "last_time").orderBy(F.col("_landed").desc(), F.col("file_name").desc())
    last = (stats.join(landed, "file_name").withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1").select("dataset", "last_time", F.col("rows_added").alias("_new")))
    j = log.join(last, ["dataset", "last_time"], "full_outer")
    return j.select("dataset", "last_time",
                    F.coalesce(F.col("_new"), F.col("rows_added")).cast("long").alias("rows_added"),
                    F.coalesce(F.col("ingested_at"), F.lit(as_of).cast("timestamp")).alias("ingested_at"))


def pending_windows(log: DataFrame, catalog: DataFrame, as_of: datetime, backfill_days: int = 90) -> DataFrame:
    """Fetch windows still to load per dataset: from the mark + 1 h (or
    ``backfill_days`` before now) in chunks while the start is before now,
    where now is ``as_of`` floored to the hour; both ends inclusive."""
    now = F.date_trunc("hour", F.lit(as_of).cast("timestamp"))
    marks = high_water_marks(log, catalog).join(F.broadcast(catalog.select("dataset", "chunk_hours")), "dataset")
    start = F.coalesce(F.col("last_time") + _HOUR(), now - F.expr(f"INTERVAL {int(backfill_days)} DAYS"))
    step = F.make_dt_interval(F.lit(0), F.col("chunk_hours"))
    m = marks.withColumn("_start", start).where(F.col("_start") < now)
    w = m.select("dataset", "chunk_hours", F.explode(
        F.sequence(F.col("_start"), now - F.expr("INTERVAL 1 MICROSECOND"), step)).alias("window_start"))
    end = F.least(F.col("window_start") + F.make_dt_interval(F.lit(0), F.col("chunk_hours") - 1), now)
    return w.select("dataset", "window_start", end.alias("window_end"))


def landed_file_summary(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per landed file: lines, parsed, valid and bad lines, time span, arrival
    time and delay (arrival minus last parsed time, in minutes)."""
    c = _checks(_fields(lines))
    parsed = F.col("_n_ok") & F.col("_time_ok") & F.col("_nums_ok")
    f = F.col("_f")
    valid = parsed & ~F.isnan(_number(F.get(f, 3))) & ~F.isnan(_number(F.get(f, 4)))
    agg = c.groupBy("file_name").agg(
        F.max("dataset").alias("dataset"), F.count(F.lit(1)).alias("lines"),
        F.count(F.when(parsed, 1)).alias("parsed"), F.count(F.when(parsed & valid, 1)).alias("valid"),
        F.count(F.when(~parsed & (F.col("line_no") > 2), 1)).alias("bad_lines"),
        F.min(F.when(parsed, F.col("_ts"))).alias("first_time"),
        F.max(F.when(parsed, F.col("_ts"))).alias("last_time"),
        F.max("landed_at").alias("landed_at"))
    delay = (F.unix_micros("landed_at") - F.unix_micros("last_time")) / F.lit(60_000_000.0)
    return agg.withColumn("delay_minutes", delay)


def out_of_order_files(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Files that landed after another file of the same dataset that covers
    later hours (a greater first time and an earlier landing)."""
    parsed = parse_grid_lines(lines, catalog)
    firsts = parsed.groupBy("file_name").agg(F.min("time").alias("first_time"))
    landed = lines.groupBy("file_name").agg(F.max("dataset").alias("dataset"),
                                            F.max("landed_at").alias("landed_at"))
    files = firsts.join(landed, "file_name")
    return (overtaken_counts(files, "dataset", "first_time", "landed_at")
            .where(F.col("overtaken_by") > 0)
            .select("file_name", "dataset", "first_time", "landed_at", "overtaken_by"))


def overtaken_counts(files: DataFrame, group: str, rank_by: str, order_by: str,
                     bits: int = 32) -> DataFrame:
    """For each row, how many rows of its ``group`` have a greater ``rank_by``
    and a strictly smaller ``order_by`` (a dominance count, no pairs).

    Rows are ranked by ``rank_by``; "greater rank" splits into one case per
    bit of the rank (same higher bits, this bit 1 where the row's is 0), so
    each case is a running count of earlier rows inside one prefix bucket.
    """
    ranked = files.withColumn("_r", F.dense_rank().over(
        Window.partitionBy(group).orderBy(rank_by)) - 1)
    levels = F.explode(F.sequence(F.lit(0), F.lit(bits - 1))).alias("_lvl")
    lv = ranked.select("*", levels)
    ev_b = lv.select(group, F.expr("shiftright(_r, _lvl)").alias("_key"), "_lvl",
                     F.col(order_by).alias("_t"), F.lit(1).alias("_b"), F.lit(None).cast("string").alias("_id"))
    probe = lv.where(F.expr("shiftright(_r, _lvl)").bitwiseAND(F.lit(1)) == 0)
    ev_a = probe.select(group, (F.expr("shiftright(_r, _lvl)") + 1).alias("_key"), "_lvl",
                        F.col(order_by).alias("_t"), F.lit(0).alias("_b"), F.col("file_name").alias("_id"))
    ev = ev_b.unionByName(ev_a)
    w = (Window.partitionBy(group, "_lvl", "_key").orderBy(F.unix_micros("_t"))
         .rangeBetween(Window.unboundedPreceding, -1))
    counted = ev.withColumn("_n", F.coalesce(F.sum("_b").over(w), F.lit(0)))
    per = (counted.where(F.col("_b") == 0).groupBy(F.col("_id").alias("file_name"))
           .agg(F.sum("_n").cast("long").alias("overtaken_by")))
    return files.join(per, "file_name", "left").withColumn(
        "overtaken_by", F.coalesce(F.col("overtaken_by"), F.lit(0)).cast("long"))
