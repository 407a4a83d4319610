"""Many-to-one joins that handle key skew and avoid broadcasting large tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, pmod, row_number

from starmetrics.functions.sql import find_referenced_columns, quoted

# Maximum size in bytes of a broadcast table, as Spark estimates it from the files and columns read.
# Defaults to the session's auto-broadcast threshold.
BROADCAST_LIMIT_SETTING = "spark.starmetrics.broadcastLimit"

# A key is hot if it has more than 1/N of the rows, where N is the shuffle partition count clamped to this
# (min, max) range. The max is therefore also an approximate upper bound on the number of hot keys.
HOT_KEY_LIMITS = (100, 20_000)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key; ``how`` is inner, left, semi or anti.

    A lookup table within the size limit is broadcast. Otherwise, one scan of the key columns detects hot
    keys. Their rows are broadcast-joined to the few matching lookup rows, and only the remaining rows
    are shuffled. ``facts`` is the stored source table of ``df``, which is cheaper to scan for hot keys.
    """
    if is_broadcastable(lookup_df):
        return _join(df, broadcast(lookup_df), keys, how, match_nulls)
    facts = facts if facts is not None and set(keys) <= set(facts.columns) else df
    hot_key_filter = hot_keys_sql(facts, lookup_df, keys)
    if not hot_key_filter:
        return _join(df, lookup_df, keys, how, match_nulls)

    is_hot = expr(hot_key_filter)
    shuffle_joined_df = _join(df.where(~is_hot), lookup_df, keys, how, match_nulls)
    broadcast_joined_df = _join(
        df.where(is_hot), broadcast(lookup_df.where(is_hot)), keys, how, match_nulls
    )
    return shuffle_joined_df.union(broadcast_joined_df)


def hot_keys_sql(
    facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> str | None:
    """Return a SQL predicate matching the hot keys, if ``facts`` has any and the join needs a shuffle."""
    if is_broadcastable(lookup_df) or not _should_split_hot_keys(
        facts, lookup_df, keys
    ):
        return None
    condition, _ = find_hot_keys(facts, keys)
    return condition


def find_hot_keys(
    facts: DataFrame, keys: Sequence[str], num_tasks: int = 0
) -> tuple[str | None, float]:
    """Return a SQL predicate matching the hot keys (None if there are none) and their fraction of the rows.

    Detection uses a frequent-items sketch of the key hashes. A collision only marks an extra key as hot.
    For a shuffle into ``num_tasks`` tasks, a key that would fill a quarter of a task also counts as hot.
    """
    min_k, max_k = HOT_KEY_LIMITS
    top_k = min(
        max(
            int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            4 * num_tasks,
            min_k,
        ),
        max_k,
    )
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    frequent_items, row_count = facts.selectExpr(
        f"approx_top_k({key_hash}, {top_k}, {4 * top_k})", "count(*)"
    ).first()
    hot_counts = {
        f"{key}L": count for key, count in frequent_items if count * top_k > row_count
    }
    return (
        (
            f"{key_hash} IN ({', '.join(hot_counts)})",
            sum(hot_counts.values()) / row_count,
        )
        if hot_counts
        else (None, 0.0)
    )


def is_broadcastable(df: DataFrame, *, unhinted: bool = False) -> bool:
    """Return whether ``df`` fits the broadcast limit, without running a job. An unknown size counts as too large.

    For an ``unhinted`` join, it must also fit Spark's auto-broadcast threshold.
    """
    if df.isStreaming:
        return False
    spark = df.sparkSession
    auto_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    limit = int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(auto_threshold)))
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size_bytes <= (min(limit, auto_threshold) if unhinted else limit)


def prune_columns(df: DataFrame, expressions: Iterable[str]) -> DataFrame:
    """Drop columns that no expression could reference, so that they do not inflate the size estimate."""
    return df.selectExpr(*map(quoted, find_referenced_columns(df.columns, expressions)))


def assign_round_robin(
    df: DataFrame, members_df: DataFrame, team: str, member: str, turn: str
) -> DataFrame:
    """Assign each row a ``member`` of its ``team``, or null if the team has no members.

    With a team's n members sorted in ascending order, the row gets the member at index ``turn`` mod n.
    """
    team_sizes_df = members_df.groupBy(team).agg(F.count("*").alias("_team_size"))
    member_index = (
        row_number().over(Window.partitionBy(team).orderBy(member)).cast("bigint") - 1
    )
    indexed_members_df = members_df.select(team, member_index.alias("_seat"), member)
    assigned_df = lookup(df, team_sizes_df, [team], "left").withColumn(
        "_seat", pmod(turn, "_team_size")
    )
    return lookup(assigned_df, indexed_members_df, [team, "_seat"], "left").drop(
        "_team_size", "_seat"
    )


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
) -> DataFrame:
    if not match_nulls:
        return df.join(lookup_df, list(keys), how)
    key_aliases = {key: f"_their_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(condition), how
    ).drop(*key_aliases.values())


def _should_split_hot_keys(
    facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> bool:
    """Return whether to split hot keys. Streams cannot be pre-counted, and mismatched key types hash differently."""
    if facts.isStreaming or is_broadcastable(facts):
        return False
    return (
        facts.select(*map(quoted, keys)).dtypes
        == lookup_df.select(*map(quoted, keys)).dtypes
    )
