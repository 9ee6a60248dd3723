"""Point-in-time URL filtering: each capture is evaluated against the list entries valid at its fetch time.

Lists are given as a change log with the columns ``list_name, kind, pattern, action, effective_at, expires_at``.
The action is ``block``, ``allow`` or ``remove``. A pattern is a URL, with or without a scheme, and its kind
determines what it matches:

- ``domain``: the host and all its subdomains
- ``host``: the exact host only
- ``prefix``: the path on that host and all its subpaths, matched on whole segments
- ``url``: the exact path and query on that host

Matching ignores scheme, user, port, fragment, host case and repeated or trailing slashes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    inline,
    last,
    lead,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    regexp_extract,
    rtrim,
    sequence,
    size,
    split,
    struct,
    to_date,
    transform,
    unix_date,
    when,
)

from restock.llm.groups import salt
from restock.session import staged

# In ascending precedence: least to most specific, and least to most strict.
KINDS = ["domain", "host", "prefix", "url"]
ACTIONS = ["remove", "allow", "block"]

# Capture groups: host, path and query.
_URL_PATTERN = (
    r"(?s)^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]]*\]|[^/?#:\s]*+)(?::\d*+)?(/[^?#]*+)?(\?[^#]*+)?(?:#.*)?\s*$"
)
_ENTRY_COLUMNS = ["list_name", "kind", "pattern", "action", "valid_from", "valid_to"]


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Return ``list_name, kind, pattern, action, valid_from, valid_to`` for each validity interval of an entry.

    An interval runs from ``effective_at`` (inclusive) to the entry's expiry or the next change to the same pattern
    in the same list (exclusive). A null bound is open-ended. For changes with the same timestamp, the strictest
    action wins, then the latest expiry. Changes with no host, an unknown kind or an unknown action are ignored.
    """
    kind = col("kind")
    strictness = _position_in_list(ACTIONS, "action")
    pattern = (
        when(kind == "url", concat(_host_and_path(), "query"))
        .when(kind == "prefix", _host_and_path())
        .otherwise(col("host"))
    )
    parsed = _parse_url(
        changes.select(
            "list_name", "kind", "pattern", "action", "effective_at", "expires_at"
        ),
        "pattern",
    )
    deduplicated = staged(
        parsed.filter(col("host").isNotNull() & kind.isin(KINDS) & (strictness > 0))
        .groupBy(
            struct("list_name", "kind", pattern.alias("pattern")).alias("entry"),
            "effective_at",
        )
        .agg(
            F.max(
                struct(strictness, col("expires_at").isNull(), "expires_at", "action")
            ).alias("change")
        )
        .withColumn("day", struct(to_date("effective_at").alias("date")))
    )
    # Find the next change within the day, then across days, to avoid skew from frequently changed entries.
    next_in_day = lead("effective_at").over(
        Window.partitionBy("entry", "day").orderBy("effective_at")
    )
    days = deduplicated.groupBy("entry", "day").agg(
        F.min("effective_at").alias("first")
    )
    days = days.withColumn(
        "later", lead("first").over(Window.partitionBy("entry").orderBy("day"))
    )
    return (
        deduplicated.join(days, ["entry", "day"])
        .select(
            "entry.*",
            "change.action",
            col("effective_at").alias("valid_from"),
            least(coalesce(next_in_day, "later"), "change.expires_at").alias(
                "valid_to"
            ),
        )
        .filter(
            (col("action") != "remove")
            & coalesce(col("valid_from") < col("valid_to"), lit(True))
        )
    )


def filter_captures(
    captures: DataFrame,
    changes: DataFrame,
    id_column: str = "page_id",
    period_days: int = 7,
) -> DataFrame:
    """Evaluate each row of ``id_column, url, fetched_at`` against the entries valid at its fetch time.

    Returns these columns, ``host, blocked, n_matches`` and the winning entry as in ``build_validity_intervals``.
    The most specific entry wins: by kind, then by pattern length. Ties go to ``block``, then to the list
    whose name sorts last. A capture without a host or a timestamp matches nothing and is not blocked.
    Duplicate rows are preserved, other columns are ignored, and either input may be empty. All
    timestamps must have the same type. ``period_days`` only affects partitioning, not the result.
    """
    indexed = captures.select(
        id_column, "url", "fetched_at", monotonically_increasing_id().alias("_row")
    )
    parsed = staged(_parse_url(indexed, "url"))
    intervals = staged(build_validity_intervals(changes))
    precedence = struct(
        _position_in_list(KINDS, "kind"),
        length("pattern"),
        _position_in_list(ACTIONS, "action"),
        *_ENTRY_COLUMNS,
    )
    best_matches = (
        _join_intervals_as_of(
            _build_lookup_keys(parsed, intervals), intervals, period_days
        )
        .groupBy("_row")
        .agg(count("*").alias("n_matches"), F.max(precedence).alias("entry"))
    )
    return parsed.join(best_matches, "_row", "left").select(
        id_column,
        "url",
        "fetched_at",
        "host",
        col("entry.action").eqNullSafe("block").alias("blocked"),
        coalesce("n_matches", lit(0)).alias("n_matches"),
        *(f"entry.{name}" for name in _ENTRY_COLUMNS),
    )


def _build_lookup_keys(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode captures into candidate ``kind, pattern`` keys, limiting domain and prefix depth to the deepest entry."""
    max_depth = (
        intervals.agg(F.max(regexp_count("pattern", lit("[./]")) + 1)).first()[0] or 1
    )
    labels = split("host", r"\.")

    def lookup_key(kind: str, pattern: Column) -> Column:
        return struct(lit(kind).alias("kind"), pattern.alias("pattern"))

    def depth_range(start: int, parts: Column | str) -> Column:
        return sequence(lit(start), least(size(parts), lit(max_depth)))

    domains = transform(
        depth_range(1, labels),
        lambda n: lookup_key("domain", array_join(F.slice(labels, -n, n), ".")),
    )
    prefixes = transform(
        depth_range(0, "path"),
        lambda n: lookup_key("prefix", _host_and_path(F.slice("path", 1, n))),
    )
    exact_keys = array(
        lookup_key("host", col("host")),
        lookup_key("url", concat(_host_and_path(), "query")),
    )
    valid_captures = captures.dropna(subset=["host", "fetched_at"])
    return valid_captures.select(
        "_row",
        col("fetched_at").alias("at"),
        inline(concat(domains, prefixes, exact_keys)),
    )


def _join_intervals_as_of(
    lookups: DataFrame, intervals: DataFrame, period_days: int
) -> DataFrame:
    """As-of join each lookup to the most recently started interval in each list, unless that interval has ended.

    Lookups and intervals are sorted together in buckets keyed by pattern, period and salt, so that a hot host
    is spread across all tasks. An interval is replicated only to buckets that contain a lookup.
    """
    bucket_keys = ["kind", "pattern", "period", "salt"]

    def to_period(time_column: str) -> Column:
        return floor(unix_date(to_date(time_column)) / period_days)

    lookups = lookups.withColumns(
        {"period": to_period("at"), "salt": salt(lookups, "_row")}
    )
    buckets = staged(lookups.select(bucket_keys).distinct())
    period_bounds = staged(
        buckets.groupBy("kind", "pattern").agg(
            F.min("period").alias("first"), F.max("period").alias("last")
        )
    )
    first_period = greatest(to_period("valid_from"), "first")
    last_period = least(to_period("valid_to"), "last")
    replicated = staged(
        intervals.join(period_bounds, ["kind", "pattern"])
        .filter(first_period <= last_period)
        .select(
            *_ENTRY_COLUMNS,
            explode(sequence(first_period, last_period)).alias("period"),
        )
        .join(buckets, ["kind", "pattern", "period"])
    )
    start_events = replicated.select(
        *bucket_keys,
        "list_name",
        col("valid_from").alias("at"),
        struct(*_ENTRY_COLUMNS).alias("entry"),
    )
    lookup_events = lookups.join(
        replicated.select(*bucket_keys, "list_name").distinct(), bucket_keys
    )
    as_of_window = (
        Window.partitionBy(*bucket_keys, "list_name")
        .orderBy("at", "_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        start_events.unionByName(lookup_events, allowMissingColumns=True)
        .withColumn("entry", last("entry", ignorenulls=True).over(as_of_window))
        .dropna(subset=["_row", "entry"])
        .filter(coalesce(col("at") < col("entry.valid_to"), lit(True)))
        .select("_row", "entry.*")
    )


def _parse_url(df: DataFrame, url_column: str) -> DataFrame:
    """Add the URL's ``host`` (null if it has none), its ``path`` as segments, and its ``query``."""
    host, path, query = (
        regexp_extract(url_column, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return df.withColumns(
        {
            "host": nullif(lower(btrim(host, lit("."))), lit("")),
            "path": array_remove(split(rtrim(path), "/"), ""),
            "query": rtrim(query),
        }
    )


def _host_and_path(path: Column | str = "path") -> Column:
    return concat_ws("/", "host", path)


def _position_in_list(values: list[str], column: str) -> Column:
    return array_position(lit(values), col(column))
