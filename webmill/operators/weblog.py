"""Traffic reports over parsed access-log lines.

Inputs are the rows of :func:`webmill.sources.weblog.scan_access_log`
(``file_name, line_no, ip, day, url``, one row per distinct line).  Every
aggregate here is a hash aggregate with a map-side partial step, so a hot
client or URL is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def daily_page_views(log: DataFrame) -> DataFrame:
    """Requests per day (``day, views``); lines with no valid day are left out."""
    return (
        log.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count("*").alias("views"))
    )


def daily_unique_users(log: DataFrame) -> DataFrame:
    """Distinct client IPs per day (``day, users``).

    Repeated lines cannot change a distinct count, so ``log`` may be parsed
    lines that were never de-duplicated, which saves the line-key shuffle.
    """
    return (
        log.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count_distinct("ip").alias("users"))
    )


def approx_daily_unique_users(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct IPs per day (``day, users_estimate``).

    One fixed-size sketch per day and task, merged after the shuffle: the
    state does not grow with the number of clients.  ``rsd`` is the target
    relative standard deviation.
    """
    return (
        log.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.approx_count_distinct("ip", rsd).cast("double").alias("users_estimate"))
    )


def url_frequency(log: DataFrame) -> DataFrame:
    """Requests per raw URL (``url, n``), compared byte for byte."""
    return log.groupBy("url").agg(F.count("*").alias("n"))


def user_frequency(log: DataFrame) -> DataFrame:
    """Requests per client IP (``ip, n``)."""
    return log.groupBy("ip").agg(F.count("*").alias("n"))


def top_k_counts(counts: DataFrame, key: str, k: int = 5, n_col: str = "n") -> DataFrame:
    """The ``k`` largest counts, ties by ascending key, numbered ``position`` 1..k.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge
    of k rows per task; only k rows reach the numbering window.
    """
    top = counts.orderBy(F.col(n_col).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(n_col).desc(), F.col(key).asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), key, n_col
    )


def traffic_report(log: DataFrame, k: int = 5) -> DataFrame:
    """Daily users, daily views, top URLs and top clients as ``section, key, n``.

    ``log`` must be read and parsed once by the caller (and persisted when
    it feeds other jobs too); all four sections come from it.
    """
    users = daily_unique_users(log).select(
        F.lit("daily_users").alias("section"),
        F.date_format("day", "yyyy-MM-dd").alias("key"),
        F.col("users").alias("n"),
    )
    views = daily_page_views(log).select(
        F.lit("daily_views").alias("section"),
        F.date_format("day", "yyyy-MM-dd").alias("key"),
        F.col("views").alias("n"),
    )
    urls = top_k_counts(url_frequency(log), "url", k).select(
        F.lit("top_urls").alias("section"), F.col("url").alias("key"), "n"
    )
    clients = top_k_counts(user_frequency(log), "ip", k).select(
        F.lit("top_clients").alias("section"), F.col("ip").alias("key"), "n"
    )
    return users.unionByName(views).unionByName(urls).unionByName(clients)


def top_k_per_group(counts: DataFrame, group: str, key: str, k: int = 5, buckets: int = 64,
                    n_col: str = "n") -> DataFrame:
    """The ``k`` largest counts of every ``group``, ties by ascending key, numbered 1..k.

    A group (one day, say) may hold millions of keys, so ranking it in one
    window would put them all in one task.  Keys are first cut to a local
    top ``k`` inside ``buckets`` hash buckets of each group; only
    ``buckets * k`` rows per group reach the final ranking.
    """
    order = [F.col(n_col).desc(), F.col(key).asc()]
    bucketed = counts.withColumn("_b", F.pmod(F.xxhash64(key), F.lit(buckets)))
    local = bucketed.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_b").orderBy(*order)))
    survivors = local.where(F.col("_r") <= k).drop("_b", "_r")
    ranked = survivors.withColumn("position", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("position") <= k).select(group, F.col("position").cast("int"), key, n_col)


def top_urls_per_day(log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most requested URLs of every day: ``day, position, url, n``."""
    counts = log.where(F.col("day").isNotNull()).groupBy("day", "url").agg(F.count("*").alias("n"))
    return top_k_per_group(counts, "day", "url", k)


# grouping_id() of the two grouping sets of traffic_counts over (day, ip, url).
CLIENT_DAY_SET, URL_SET = 1, 6


def traffic_counts(log: DataFrame, *keys: str) -> DataFrame:
    """Counted lines per (day, client) and per URL in one aggregation.

    Returns ``set, day, ip, url, n`` where ``set`` is ``CLIENT_DAY_SET`` or
    ``URL_SET``.  Every report section derives from these rows: daily views
    and users, requests per client and per URL.  The log is shuffled once
    (after map-side partial counts), and the result is as small as the
    number of client-days plus the number of URLs.  ``keys`` are columns to
    count apart, such as the file.
    """
    return log.groupingSets([[*keys, "day", "ip"], [*keys, "url"]], *keys, "day", "ip", "url").agg(
        F.count("*").alias("n"), F.grouping_id().alias("set")
    )


def sections_from_counts(counts: DataFrame) -> dict[str, DataFrame]:
    """The four keyed results, derived from :func:`traffic_counts` rows."""
    client_day = counts.where(F.col("set") == CLIENT_DAY_SET)
    dated = client_day.where(F.col("day").isNotNull())
    daily = dated.groupBy("day").agg(F.count("*").alias("users"), F.sum("n").alias("views"))
    return {
        "daily_users": daily.select("day", "users"),
        "daily_views": daily.select("day", "views"),
        "url_frequency": counts.where(F.col("set") == URL_SET).select("url", "n"),
        "user_frequency": client_day.groupBy("ip").agg(F.sum("n").alias("n")),
    }


def report_from_sections(sections: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """``section, key, n`` rows of the log report from the four keyed results."""
    day_key = F.date_format("day", "yyyy-MM-dd").alias("key")
    users = sections["daily_users"].select(F.lit("daily_users").alias("section"), day_key, F.col("users").alias("n"))
    views = sections["daily_views"].select(F.lit("daily_views").alias("section"), day_key, F.col("views").alias("n"))
    urls = top_k_counts(sections["url_frequency"], "url", k).select(
        F.lit("top_urls").alias("section"), F.col("url").alias("key"), "n"
    )
    clients = top_k_counts(sections["user_frequency"], "ip", k).select(
        F.lit("top_clients").alias("section"), F.col("ip").alias("key"), "n"
    )
    return users.unionByName(views).unionByName(urls).unionByName(clients)


def daily_sketches(log: DataFrame, precision: int = 14) -> DataFrame:
    """One HyperLogLog sketch of the clients of every day: ``day, clients``.

    A sketch has at most ``2 ** precision`` small counters, however many clients
    there are, and sketches of several days can be merged.
    """
    return log.where("day IS NOT NULL").groupBy("day").agg(F.hll_sketch_agg("ip", precision).alias("clients"))


def visitors_in_ranges(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct clients of each range of days: ``first_day, last_day, users_estimate``.

    ``ranges`` has ``first_day, last_day``, both inside the range.  A client of
    several days counts once.  Ranges without a saved day give no row.
    """
    days = F.explode(F.sequence("first_day", "last_day")).alias("day")
    merged = ranges.select("first_day", "last_day", days).join(sketches, "day").groupBy("first_day", "last_day")
    return merged.agg(F.hll_sketch_estimate(F.hll_union_agg("clients")).cast("double").alias("users_estimate"))


def client_visits(requests: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Visits of every client: ``ip, started, ended, requests, entry_url, exit_url``.

    ``requests`` has ``ip, at, file_name, line_no, url``.  A visit ends when no
    request follows within ``pause``.  Requests at the same time stand in order
    of file and line.

    Requests are first joined into stretches within each client and hour, then
    the few stretches of a client into visits, so the requests of a very busy
    client are spread over the hours they fall in.
    """
    gap = F.expr(f"INTERVAL {pause}")
    place = F.struct("at", "file_name", "line_no")
    hourly = requests.withColumn("hour", F.substring(F.col("at").cast("string"), 1, 13))
    within = Window.partitionBy("ip", "hour").orderBy("at", "file_name", "line_no")
    begins = (F.col("at") > F.lag("at").over(within) + gap).cast("int")
    stretches = hourly.withColumn("begins", begins).withColumn("stretch", F.sum(F.coalesce("begins", F.lit(0))).over(within))
    stretches = stretches.groupBy("ip", "hour", "stretch").agg(
        F.min("at").alias("started"), F.max("at").alias("ended"), F.count("*").alias("requests"),
        F.min_by("url", place).alias("entry_url"), F.max_by("url", place).alias("exit_url"),
    )
    client = Window.partitionBy("ip").orderBy("started")
    begins = (F.col("started") > F.lag("ended").over(client) + gap).cast("int")
    visits = stretches.withColumn("begins", begins).withColumn("visit", F.sum(F.coalesce("begins", F.lit(0))).over(client))
    visits = visits.groupBy("ip", "visit").agg(
        F.min_by("entry_url", "started").alias("entry_url"), F.max_by("exit_url", "started").alias("exit_url"),
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("requests").alias("requests"),
    )
    return visits.select("ip", "started", "ended", "requests", "entry_url", "exit_url")
