"""Classify crawl captures using the blocklists and allowlists in effect at fetch time.

Each list is a changelog of timestamped entries, which are converted to validity intervals. An as-of
join on rule and day finds the intervals containing a capture's fetch time. A capture is compared
only with the intervals of its matching rules on that day, regardless of the length of the history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanelog.llm.batches import temp_column_name
from lanelog.operators.joins import join_lookup, materialize_lookup
from lanelog.sources.scratch import checkpointed, checkpointed_with

# Valid actions, in ascending precedence for entries with the same list, rule and timestamp.
ACTIONS = ("remove", "allow", "block")

# Optional scheme and user info, host (group 1), optional port, and path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[0-9A-Fa-f:.]+\]|[^/?#:@\s\[\]]+)(?::[0-9]*)?(/[^?#]*|(?=[?#]|\s*$))"
)

_LIST_RULE_KEY = "list_name, rule"


def extract_host(url: Column) -> Column:
    """Return the lowercase host without leading or trailing dots, or null if there is no host."""
    return F.nullif(
        F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit(".")), F.lit("")
    )


def extract_path_segments(url: Column) -> Column:
    """Return the non-empty path segments, preserving case."""
    return F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url, _URL_PATTERN, 2)), "/"), ""
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries (`list_name`, `pattern`, `action`, `listed_at`, `expires_at`) to intervals.

    A pattern is a host with an optional path, and also matches subdomains and subpaths; `rule` is
    its canonical form. An entry blocks or allows during [`valid_from`, `valid_to`): from when it
    was listed until it expires or is superseded by the next entry for the same list and rule.
    `valid_to` is null for open-ended intervals.

    Entries without a timestamp, a host or an action in `ACTIONS` are ignored. Entries are
    deduplicated, keeping the one that expires last. A null list name is treated as a separate list.
    """
    host = extract_host(F.col("pattern"))
    path = extract_path_segments(F.col("pattern"))
    parsed = entries.select(
        F.col("list_name").cast("string"),
        F.when(host.isNotNull(), F.concat_ws("/", host, path)).alias("rule"),
        F.col("listed_at").alias("valid_from"),
        F.struct(
            F.array_position(F.lit(list(ACTIONS)), F.col("action")).alias("weight"),
            F.col("expires_at").isNull().alias("lasts"),
            "expires_at",
            "action",
        ).alias("entry"),
    )
    changes = (
        parsed.where("rule IS NOT NULL AND valid_from IS NOT NULL AND entry.weight > 0")
        .groupBy("list_name", "rule", "valid_from")
        .agg(F.max("entry").alias("entry"))
        .withColumn("day", F.to_date("valid_from"))
    )
    # Find the next change within the day, then across days, to keep window partitions small.
    next_by_day = (
        changes.groupBy("list_name", "rule", "day")
        .agg(F.min("valid_from").alias("first"))
        .withColumn(
            "next",
            F.expr(f"lead(first) OVER (PARTITION BY {_LIST_RULE_KEY} ORDER BY day)"),
        )
    )
    next_in_day = f"lead(valid_from) OVER (PARTITION BY {_LIST_RULE_KEY}, day ORDER BY valid_from)"
    return (
        join_lookup(changes, next_by_day, ["list_name", "rule", "day"])
        .selectExpr(
            "list_name",
            "rule",
            "entry.action",
            "valid_from",
            f"least(coalesce({next_in_day}, next), entry.expires_at) AS valid_to",
        )
        .where("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
    )


def with_verdicts(
    captures: DataFrame,
    intervals: DataFrame,
    url: str = "url",
    fetched_at: str = "fetched_at",
) -> DataFrame:
    """Add each capture's `verdict` as of fetch time, using `build_validity_intervals` output.

    The most specific rule takes precedence: most host labels, then most path segments. Ties prefer
    block over allow, then the later start, then the greater list name. The verdict is 'blocked' or
    'allowed', with that interval's `list_name`, `rule`, `valid_from` and `valid_to`; 'unlisted' if
    nothing matches; or 'invalid' if the host or fetch time is missing. `active_rules` counts all
    matching intervals. Existing columns with these names are replaced; duplicate rows are kept.
    """
    capture = _capture_key(url, fetched_at)
    key_col = temp_column_name()
    decision_col = temp_column_name()
    decisions = _resolve_decisions(
        captures.select(capture.alias("capture")), intervals
    ).toDF(key_col, decision_col)
    joined = captures.join(
        materialize_lookup(decisions), capture == F.col(key_col), "left"
    )
    decision = F.col(decision_col)
    verdict = (
        F.when(decision["action"] == "block", "blocked")
        .when(decision["action"] == "allow", "allowed")
        .when(extract_host(F.col(url)).isNull() | F.col(fetched_at).isNull(), "invalid")
        .otherwise("unlisted")
    )
    details = {
        name: decision[name] for name in ("list_name", "rule", "valid_from", "valid_to")
    }
    counts = {"active_rules": F.coalesce(decision["active_rules"], F.lit(0))}
    return joined.withColumns({"verdict": verdict} | details | counts).drop(
        key_col, decision_col
    )


def drop_blocked(
    captures: DataFrame,
    intervals: DataFrame,
    url: str = "url",
    fetched_at: str = "fetched_at",
) -> DataFrame:
    """Drop the captures that `with_verdicts` would mark as blocked, leaving columns unchanged."""
    capture = _capture_key(url, fetched_at)
    key_col = temp_column_name()
    decisions = _resolve_decisions(captures.select(capture.alias("capture")), intervals)
    blocked = decisions.where("decision.action = 'block'").select(
        F.col("capture").alias(key_col)
    )
    return captures.join(
        materialize_lookup(blocked), capture == F.col(key_col), "left_anti"
    )


def _capture_key(url: str, fetched_at: str) -> Column:
    return F.struct(F.col(url).alias("url"), F.col(fetched_at).alias("fetched_at"))


def _resolve_decisions(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the `decision` for each distinct `capture` that matches at least one interval."""
    intervals, max_depths = checkpointed_with(
        intervals.selectExpr(
            "list_name",
            "rule",
            "action",
            "valid_from",
            "valid_to",
            "size(split(substring_index(rule, '/', 1), '[.]')) AS labels",
            "size(split(rule, '/')) - 1 AS segments",
        ),
        "nvl(max(labels), 1) AS labels",
        "nvl(max(segments), 0) AS segments",
    )
    rules = materialize_lookup(intervals.select("rule").distinct())
    lookup_keys = checkpointed(
        join_lookup(
            _expand_lookup_keys(captures, **max_depths), rules, ["rule"]
        ).distinct()
    )
    daily_intervals = materialize_lookup(
        _bucket_intervals_by_day(
            intervals, lookup_keys.select("rule", "day").distinct()
        )
    )
    precedence = "labels, segments, action, valid_from, list_name, rule, valid_to"
    return (
        join_lookup(lookup_keys, daily_intervals, ["rule", "day"])
        .where("capture.fetched_at >= valid_from")
        .where("valid_to IS NULL OR capture.fetched_at < valid_to")
        .groupBy("capture")
        .agg(
            F.expr(f"max(struct({precedence}))")
            .withField("active_rules", F.count("*"))
            .alias("decision")
        )
    )


def _expand_lookup_keys(captures: DataFrame, labels: int, segments: int) -> DataFrame:
    """Explode each `capture` into every `rule` that could match it, up to the given depths."""
    url = F.col("capture.url")
    url_parts = captures.select(
        "capture",
        extract_host(url).alias("host"),
        extract_path_segments(url).alias("path"),
    )
    label_limit = f"least(size(split(host, '[.]')), {labels})"
    return (
        url_parts.where("host IS NOT NULL AND capture.fetched_at IS NOT NULL")
        .selectExpr("*", f"explode(sequence(1, {label_limit})) AS labels")
        .selectExpr(
            "*", f"explode(sequence(0, least(size(path), {segments}))) AS segments"
        )
        .selectExpr(
            "capture",
            "concat_ws('/', substring_index(host, '.', -labels), slice(path, 1, segments)) AS rule",
            "to_date(capture.fetched_at) AS day",
        )
    )


def _bucket_intervals_by_day(intervals: DataFrame, rule_days: DataFrame) -> DataFrame:
    """Bucket intervals by `day`, expanding multi-day ones only to the days in `rule_days`.

    Intervals for the same list and rule are disjoint, so at most one per day crosses midnight. Both
    sides of the range join are therefore bounded by the number of days.
    """
    is_single_day = F.expr("to_date(valid_from) <=> to_date(valid_to)")
    multi_day = join_lookup(intervals.where(~is_single_day), rule_days, ["rule"]).where(
        "day BETWEEN to_date(valid_from) AND nvl(to_date(valid_to), day)"
    )
    single_day = intervals.where(is_single_day).withColumn(
        "day", F.to_date("valid_from")
    )
    return multi_day.unionByName(single_day)
