"""Point-in-time URL filtering against the blocklists and allowlists in effect at fetch time.

Timestamped list entries are converted to validity intervals, and an as-of join matches each capture
to the intervals containing its fetch time. Time is part of the join key, so captures of a hot host
are never joined to every version of its rules. Only DataFrame operations are used, and no list is
forced into a broadcast join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    explode,
    inline,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    rtrim,
    sequence,
    size,
    split,
    struct,
    transform,
)

from rollbook.functions.logic import is_true
from rollbook.llm.execution import stored
from rollbook.llm.rows import join_results
from rollbook.operators.joins import join_lookup
from rollbook.operators.timelines import (
    bin_periods,
    join_as_of,
    collapse_consecutive_rows,
)

# In ascending precedence, used to break ties between entries with the same rule and timestamp.
ACTIONS = ("remove", "allow", "block")

# Matches an optional scheme and userinfo, the host (group 1), an optional port and the path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
)

# Maximum number of labels in a DNS name.
_MAX_HOST_LABELS = 127


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL or pattern with outer dots trimmed, or null if missing."""
    return nullif(btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit(".")), lit(""))


def _extract_path_segments(url: Column | str) -> Column:
    return array_remove(split(rtrim(regexp_extract(url, _URL_PATTERN, 2)), "/"), "")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to rules with ``valid_from`` and ``valid_to`` timestamps.

    Each entry has a ``pattern`` such as ``example.com`` or ``example.com/forum``, a list
    ``category``, an ``action`` and a ``listed_at`` timestamp. Each output rule has ``host``,
    ``path``, ``category`` and ``action`` in addition to its interval.

    ``block`` and ``allow`` are valid until the action changes for that pattern and category, or
    indefinitely if it never does. ``remove`` only closes the open interval. A null category is
    treated as its own category. Entries with no host, no timestamp or an action outside
    ``ACTIONS`` are ignored, and repeated entries are deduplicated.
    """
    actions = lit(list(ACTIONS))
    parsed = entries.select(
        extract_host("pattern").alias("host"),
        array_join(_extract_path_segments("pattern"), "/").alias("path"),
        "category",
        "listed_at",
        array_position(actions, col("action")).cast("int").alias("precedence"),
    ).filter("host IS NOT NULL AND listed_at IS NOT NULL AND precedence > 0")
    rule_keys = ["host", "path", "category"]
    changes = parsed.groupBy(*rule_keys, "listed_at").agg(
        element_at(actions, F.max("precedence")).alias("action")
    )
    intervals = collapse_consecutive_rows(
        changes, rule_keys, "listed_at", ["action"]
    ).filter("action != 'remove'")
    return intervals.selectExpr(
        *rule_keys, "action", "listed_at AS valid_from", "next.listed_at AS valid_to"
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the ``rule``, ``category`` and ``valid_from`` of the best match.

    A rule matches a capture's ``url`` on its host or any subdomain and its path or any subpath,
    provided ``fetched_at`` is in ``[valid_from, valid_to)``. Matches are ranked by longest host,
    then longest path, then block over allow, then category in ascending order. See
    :func:`build_validity_intervals` for the schema of ``entries``.

    Captures with no matching rule, host or fetch time are not blocked and have nulls in the other
    added columns. Duplicate captures are preserved. Existing columns with the output names are
    overwritten, and all others are retained. An empty list blocks nothing, and empty input
    produces empty output.
    """
    annotated = join_results(captures, _capture_keys(), _match_rules(captures, entries))
    return annotated.withColumn("blocked", is_true(col("blocked")))


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Filter out captures blocked by :func:`apply_url_rules`, leaving the rest unchanged."""
    wrapped = captures.select(*_capture_keys(), struct("*").alias("capture"))
    return apply_url_rules(wrapped, entries).filter(~col("blocked")).select("capture.*")


def _capture_keys() -> dict[str, Column]:
    return {"url": col("url"), "fetched_at": col("fetched_at")}


def _match_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the best rule for each distinct ``(url, fetched_at)`` pair, omitting unmatched pairs."""
    path_depth = size(array_remove(split("path", "/"), ""))
    rules = stored(
        bin_periods(build_validity_intervals(entries).withColumn("depth", path_depth))
    )
    host_index = rules.groupBy("host").agg(
        collect_set(struct("depth", "grid")).alias("shapes")
    )

    labels = col("labels")
    host_suffixes = transform(
        sequence(lit(1), least(size(labels), lit(_MAX_HOST_LABELS))),
        lambda num_labels: array_join(F.slice(labels, -num_labels, num_labels), "."),
    )
    candidate_hosts = (
        captures.select(*_capture_keys())
        .dropna()
        .distinct()
        .withColumn("labels", split(coalesce(extract_host("url"), lit("")), r"\."))
        .select(*_capture_keys(), explode(host_suffixes).alias("host"))
    )
    lookup_keys = (
        join_lookup(candidate_hosts, host_index, "host")
        .select(*_capture_keys(), "host", inline("shapes"))
        .withColumn(
            "path",
            array_join(F.slice(_extract_path_segments("url"), 1, col("depth")), "/"),
        )
    )
    matches = join_as_of(lookup_keys, rules, ["host", "depth", "path"], "fetched_at")
    precedence = struct(
        -length("host"),
        -col("depth"),
        (col("action") == "allow").alias("allowed"),
        "category",
        concat_ws("/", "host", nullif("path", lit(""))).alias("rule"),
        "valid_from",
    )
    best_matches = matches.groupBy(*_capture_keys()).agg(
        F.min(precedence).alias("best")
    )
    return best_matches.selectExpr(
        *_capture_keys(),
        "NOT best.allowed AS blocked",
        "best.rule",
        "best.category",
        "best.valid_from"
    )
