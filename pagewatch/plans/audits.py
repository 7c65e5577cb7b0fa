"""Data-quality audits of the archive, the topic and the frames.

They surface what the stored keys lose (page ids shared by wikis, same-second
pages of one user), what the feed repeats (redeliveries, replayed frames),
how the data drifts (unknown fields, null rates, values past 32 bits) and
which stored reports went stale because events arrived late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewatch.functions.time import hour_of, plus_hours
from pagewatch.operators.adjacent import with_adjacent
from pagewatch.operators.keyed import latest_by_key, non_null
from pagewatch.functions.text import normalize_title
from pagewatch.plans import views
from pagewatch.schemas import EVENT_FIELDS, FLAT_PAYLOAD
from pagewatch.sources.topic import with_event


def redelivery_audit(archive: DataFrame) -> DataFrame:
    """Groups of archive rows equal in every column but seq, with two or more rows.

    Two passes keep the shuffle narrow: rows are first grouped by two
    independent 64-bit hashes of their content (16 bytes per row shuffled),
    and only rows of groups that repeat are then grouped on their full
    content, which makes the result exact whatever the hashes collide on.
    """
    content = [c for c in archive.columns if c != "seq"]
    all_null = F.lit(True)
    for c in content:
        all_null = all_null & F.col(c).isNull()
    rows = archive.filter(~all_null)
    cols = [F.col(c) for c in content]
    hashed = rows.select(
        "seq", F.xxhash64(*cols).alias("_h1"), F.xxhash64(F.lit("salt"), *cols).alias("_h2")
    )
    repeated = hashed.groupBy("_h1", "_h2").agg(F.count("*").alias("_n")).filter(F.col("_n") >= 2)
    candidates = hashed.join(repeated.select("_h1", "_h2"), ["_h1", "_h2"], "left_semi").select("seq")
    exact = rows.join(candidates, "seq", "left_semi")
    groups = exact.groupBy(*content).agg(
        F.count("*").alias("deliveries"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
    return groups.filter(F.col("deliveries") >= 2).select(
        "first_seq", "last_seq", F.col("meta.id").alias("event_id"), F.col("meta.domain").alias("domain"),
        "page_id", "deliveries",
    )


def page_id_collisions(domain_table: DataFrame) -> DataFrame:
    """Page ids that two or more wikis use, with those domains ascending."""
    return (
        domain_table.groupBy("page_id")
        .agg(F.count("*").alias("domain_count"), F.sort_array(F.collect_list("domain")).alias("domains"))
        .filter(F.col("domain_count") >= 2)
        .select("page_id", "domain_count", "domains")
    )


def user_time_key_losses(events: DataFrame) -> DataFrame:
    """Per user, the pages the time-keyed user view loses to same-second keys."""
    complete = events.filter(non_null("user_id", "user_text", "rev_timestamp", "domain", "page_id"))
    pages = complete.select("user_id", "domain", "page_id").distinct().groupBy("user_id").agg(F.count("*").alias("pages"))
    kept = views.user_time_table(events).groupBy("user_id").agg(F.count("*").alias("kept"))
    joined = pages.join(kept, "user_id", "left").withColumn("kept", F.coalesce(F.col("kept"), F.lit(0)).cast("bigint"))
    return joined.filter(F.col("pages") > F.col("kept")).select(
        "user_id", "pages", "kept", (F.col("pages") - F.col("kept")).alias("lost")
    )


def user_renames(events: DataFrame) -> DataFrame:
    """Accounts seen under two or more names, names in order of first appearance."""
    named = events.filter(non_null("user_id", "user_text"))
    per_name = named.groupBy("user_id", "user_text").agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
    per_user = per_name.groupBy("user_id").agg(
        F.count("*").alias("name_count"),
        F.sort_array(F.collect_list(F.struct("first", "user_text"))).alias("_names"),
        F.max(F.struct("last", "user_text")).alias("_last"),
    )
    return per_user.filter(F.col("name_count") >= 2).select(
        "user_id", "name_count", F.transform("_names", lambda n: n["user_text"]).alias("names"),
        F.col("_last.user_text").alias("last_name"),
    )


def field_null_rates(events: DataFrame) -> DataFrame:
    """Per domain (null as its own group): rows, and rows missing each used field."""
    def missing(c: str) -> Column:
        return F.count_if(F.col(c).isNull())

    return events.groupBy("domain").agg(
        F.count("*").alias("events"),
        missing("user_id").alias("no_user_id"),
        missing("user_text").alias("no_user_text"),
        missing("user_is_bot").alias("no_bot_flag"),
        missing("page_id").alias("no_page_id"),
        missing("page_title").alias("no_title"),
        missing("rev_timestamp").alias("no_time"),
    )


# Numeric fields the original store declared as 32-bit integers, by dotted name.
INT32_FIELDS = (
    "page_id", "page_namespace", "rev_id", "rev_len", "meta.offset", "meta.partition",
    "performer.user_id", "performer.user_edit_count", "rev_slots.main.rev_slot_size",
    "rev_slots.main.rev_slot_origin_rev_id",
)
INT32_MIN, INT32_MAX = -2147483648, 2147483647


def int32_overflow_audit(archive: DataFrame) -> DataFrame:
    """Per numeric field: non-null values and values outside the 32-bit range, in one scan."""
    aggs = []
    for i, name in enumerate(INT32_FIELDS):
        value = F.col(name)
        aggs.append(F.count(value).alias(f"n{i}"))
        aggs.append(F.count_if((value < F.lit(INT32_MIN)) | (value > F.lit(INT32_MAX))).alias(f"o{i}"))
    totals = archive.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(f"n{i}").alias("non_null"), F.col(f"o{i}").alias("out_of_range"))
        for i, name in enumerate(INT32_FIELDS)
    ])
    return totals.select(F.inline(rows))


def unknown_fields_audit(records: DataFrame) -> DataFrame:
    """Top-level payload fields outside the event schema, with where they first appear."""
    keys = F.when(F.col("event").isNotNull(), F.json_object_keys("text"))
    known = F.array(*[F.lit(n) for n in EVENT_FIELDS])
    unknown = F.array_except(F.array_distinct(keys), known)
    fields = with_event(records, FLAT_PAYLOAD).select("partition", "offset", F.explode(unknown).alias("field"))
    return fields.groupBy("field").agg(
        F.count("*").alias("records"), F.min(F.struct("partition", "offset")).alias("_first")
    ).select("field", "records", F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset"))


def title_normalization_clashes(latest_pages: DataFrame) -> DataFrame:
    """Titles of one wiki that differ only in Unicode form, outer blanks or space versus '_'."""
    titled = latest_pages.filter(F.col("page_title").isNotNull()).select(
        "domain", "page_id", "page_title", normalize_title(F.col("page_title")).alias("normalized_title")
    )
    groups = titled.groupBy("domain", "normalized_title").agg(
        F.sort_array(F.collect_list("page_id")).alias("page_ids"),
        F.sort_array(F.collect_set("page_title")).alias("titles"),
    )
    return groups.filter(F.size("page_ids") >= 2)


def cross_domain_user_ids(events: DataFrame) -> DataFrame:
    """User ids seen in two or more wikis, with their busiest wiki."""
    per_domain = events.filter(non_null("user_id", "domain")).groupBy("user_id", "domain").agg(F.count("*").alias("n"))
    per_user = per_domain.groupBy("user_id").agg(
        F.count("*").alias("domain_count"),
        F.sum("n").cast("bigint").alias("events"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("domain"))).alias("_top"),
    )
    return per_user.filter(F.col("domain_count") >= 2).select(
        "user_id", "domain_count", "events", F.col("_top.domain").alias("top_domain")
    )


def article_counts_by_domain(archive: DataFrame) -> DataFrame:
    """Per domain: latest rows per page, articles, redirects and other namespaces."""
    rows = archive.select(
        F.col("meta.domain").alias("domain"), "page_id", "seq", "page_namespace", "page_is_redirect"
    ).filter(non_null("domain", "page_id"))
    latest = latest_by_key(rows, ["domain", "page_id"])
    return latest.groupBy("domain").agg(
        F.count("*").alias("pages"),
        F.count_if((F.col("page_namespace") == 0) & (F.col("page_is_redirect") == F.lit(False))).alias("articles"),
        F.count_if(F.col("page_is_redirect") == F.lit(True)).alias("redirects"),
        F.count_if(F.col("page_namespace").isNotNull() & (F.col("page_namespace") != 0)).alias("other_namespaces"),
    )


def replayed_frames(messages: DataFrame) -> DataFrame:
    """Message payloads received in two or more frames.

    Payloads are first grouped by two independent 64-bit hashes, so only
    16 bytes per frame are shuffled; only frames whose hashes repeat are
    then grouped on the exact payload, which keeps the result exact.
    """
    hashed = messages.select(
        "frame_id", F.xxhash64("value").alias("_h1"), F.xxhash64(F.lit("salt"), "value").alias("_h2")
    )
    repeated = hashed.groupBy("_h1", "_h2").agg(F.count("*").alias("_n")).filter(F.col("_n") >= 2)
    candidates = hashed.join(repeated.select("_h1", "_h2"), ["_h1", "_h2"], "left_semi").select("frame_id")
    messages = messages.join(candidates, "frame_id", "left_semi")
    per_connection = messages.groupBy("value", "connection_id").agg(
        F.count("*").alias("n"), F.min("frame_id").alias("first"), F.max("frame_id").alias("last")
    )
    per_value = per_connection.groupBy("value").agg(
        F.min("first").alias("first_frame_id"), F.max("last").alias("last_frame_id"),
        F.sum("n").cast("bigint").alias("copies"), F.count("*").alias("connections"),
    )
    return per_value.filter(F.col("copies") >= 2).drop("value")


def route_usage_hourly(parsed_requests: DataFrame) -> DataFrame:
    """Requests per hour and route (null for unmatched paths) and how many were invalid."""
    return parsed_requests.groupBy(hour_of(F.col("received_at")).alias("hour"), "route").agg(
        F.count("*").alias("requests"), F.count_if(~F.col("valid")).alias("invalid")
    )


# Key columns each view needs, and whether the view takes only rows with a user id.
VIEW_REQUIREMENTS = {
    "domain_table": (("domain", "page_id"), False),
    "page_table": (("page_id",), False),
    "page_time_table": (("rev_timestamp", "page_id"), False),
    "user_table": (("page_id",), True),
    "user_time_table": (("rev_timestamp", "user_text"), True),
}


def missing_views(events: DataFrame) -> DataFrame:
    """Events left out of a view they belong to because a key column is null, with `missing_views` ascending."""
    misses = []
    for name in sorted(VIEW_REQUIREMENTS):
        keys, needs_user = VIEW_REQUIREMENTS[name]
        lacking = ~non_null(*keys)
        if needs_user:
            lacking = F.col("user_id").isNotNull() & lacking
        misses.append(F.when(lacking, F.lit(name)))
    flagged = events.withColumn("missing_views", F.filter(F.array(*misses), lambda v: v.isNotNull()))
    return flagged.filter(F.size("missing_views") > 0)


def rejected_events(parsed: DataFrame) -> DataFrame:
    """Topic records that a view they belong to cannot take; `parsed` is `parse_events(records, keep_value=True)`."""
    return missing_views(parsed).select("partition", "offset", "seq", "missing_views", "value")


def ingest_lag_quantiles(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per domain: records and the approximate 50th, 90th and 99th percentile of ingest lag (seconds)."""
    lagged = parsed.filter(non_null("domain", "rev_timestamp")).select(
        "domain",
        ((F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("rev_timestamp"))) / F.lit(1e6)).alias("lag"),
    )
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return lagged.groupBy("domain").agg(F.count("*").alias("records"), q.alias("_q")).select(
        "domain", "records", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def stale_report_hours(parsed: DataFrame, runs: DataFrame) -> DataFrame:
    """Succeeded hourly domain reports whose counts differ from a recount with all records.

    `parsed` is `parse_records(records)`. For each run at hour H, the window
    is [H-1h, H); at run time only records with timestamp <= finished_at had
    arrived. A page-time row's domain is
    that of its latest record, so the view is rebuilt per run from the
    records of the run's window only (each record joins the runs of its own
    hour, a bounded fan-out).
    """
    done = runs.filter((F.col("status") == F.lit("succeeded")) & F.col("finished_at").isNotNull()).select(
        "run_id", F.col("scheduled_hour").alias("end_hour"), "finished_at"
    )
    rows = parsed.filter(non_null("rev_timestamp", "page_id")).select(
        "rev_timestamp", "page_id", "domain", "timestamp",
        F.struct("timestamp", "partition", "offset").alias("ord"),
        plus_hours(hour_of(F.col("rev_timestamp")), 1).alias("end_hour"),
    )
    now = latest_by_key(rows.drop("timestamp"), ["rev_timestamp", "page_id"], order="ord")
    now_counts = now.groupBy("end_hour", "domain").agg(F.count("*").alias("pages_now"))
    at_run_rows = rows.join(done, "end_hour").filter(F.col("timestamp") <= F.col("finished_at")).drop("timestamp", "finished_at")
    at_run = latest_by_key(at_run_rows, ["run_id", "rev_timestamp", "page_id"], order="ord")
    at_run_counts = at_run.groupBy("run_id", "domain").agg(F.count("*").alias("pages_at_run"))
    now_per_run = done.join(now_counts, "end_hour").select("run_id", "end_hour", "domain", "pages_now")
    a, b = at_run_counts.alias("a"), now_per_run.alias("b")
    joined = a.join(b, (F.col("a.run_id") == F.col("b.run_id")) & F.col("a.domain").eqNullSafe(F.col("b.domain")), "full_outer")
    result = joined.select(
        F.coalesce(F.col("a.run_id"), F.col("b.run_id")).alias("run_id"),
        F.when(F.col("a.run_id").isNotNull(), F.col("a.domain")).otherwise(F.col("b.domain")).alias("domain"),
        F.coalesce(F.col("a.pages_at_run"), F.lit(0)).cast("bigint").alias("pages_at_run"),
        F.coalesce(F.col("b.pages_now"), F.lit(0)).cast("bigint").alias("pages_now"),
    ).filter(F.col("pages_at_run") != F.col("pages_now"))
    return result.join(done.select("run_id", plus_hours(F.col("end_hour"), -1).alias("start_hour")), "run_id").select(
        "run_id", "start_hour", "domain", "pages_at_run", "pages_now"
    )


def bot_share_by_domain(page_time: DataFrame) -> DataFrame:
    """Per hour and domain (null as its own group): pages, bot pages and pages with no bot flag."""
    return page_time.groupBy(hour_of(F.col("rev_timestamp")).alias("hour"), "domain").agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("user_is_bot") == F.lit(True)).alias("bot_pages"),
        F.count_if(F.col("user_is_bot").isNull()).alias("unknown_flag"),
    )


SLICE_OFFSETS_BITS = 20


def lost_upstream_events(archive: DataFrame, slice_bits: int = SLICE_OFFSETS_BITS) -> DataFrame:
    """Runs of upstream offsets that the archive lacks, between the first and last of each topic partition.

    Offsets are searched in slices of 2**`slice_bits`, so one huge partition is
    shared by many tasks. They may be any 64-bit integers, hence `lost` is a decimal.
    """
    keys = ["topic", "partition"]
    offsets = archive.select(*[F.col(f"meta.{c}").alias(c) for c in (*keys, "offset")])
    offsets = offsets.filter(non_null(*keys, "offset")).distinct()
    before = with_adjacent(offsets, keys, "offset", F.col("offset"), F.shiftright("offset", slice_bits), "before")
    # Any later offset is greater than the one before, so adding one to that cannot overflow.
    gaps = before.filter("before IS NOT NULL").filter(F.col("offset") != F.col("before") + 1)
    first, last = F.col("before") + 1, F.col("offset") - 1
    lost = last.cast("decimal(20,0)") - first.cast("decimal(20,0)") + 1
    return gaps.select(*keys, first.alias("first_offset"), last.alias("last_offset"), lost.cast("decimal(20,0)").alias("lost"))


def creator_retention(latest_pages: DataFrame) -> DataFrame:
    """Per day of first creation: its accounts, and how many of them created pages on each later day.

    `latest_pages` has one row per wiki page. An account has at most one row
    per day left after the first step, whatever its number of pages.
    """
    active = latest_pages.filter(non_null("user_id", "rev_timestamp"))
    days = active.groupBy("user_id", F.to_date("rev_timestamp").alias("day")).agg(F.count("*").alias("pages"))
    per_account = days.groupBy("user_id").agg(F.min("day").alias("cohort_day"), F.collect_list("day").alias("days"))
    spread = per_account.select("cohort_day", F.explode("days").alias("day"))
    counts = spread.groupBy("cohort_day", F.datediff("day", "cohort_day").cast("long").alias("day_number")).agg(
        F.count("*").alias("active")
    )
    accounts = counts.filter("day_number = 0").select("cohort_day", F.col("active").alias("accounts"))
    return counts.join(accounts, "cohort_day").select("cohort_day", "day_number", "accounts", "active")
