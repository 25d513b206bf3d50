"""Message delivery checks: missing and duplicate results, late messages, and consumer lag."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from hearthcast.functions.times import MINUTE_MS, millis_between, utc_day
from hearthcast.operators.lookup import Lookup, with_count_below
from hearthcast.operators.messages import filter_messages_with_id
from hearthcast.parallel import run_concurrently
from hearthcast.sources.retention import RetainedTopic
from hearthcast.sources.tables import TOPICS, read_balanced, read_table
from hearthcast.sources.topics import open_table_topic
from hearthcast.storage import resolve_job_dir, materialize
from hearthcast.streaming.consumers import COMMIT_ORDER

LATENESS_THRESHOLD_MS = 10 * MINUTE_MS
OFFSETS_PER_BLOCK = 65_536

# The consumer group that reads each house topic.
HOUSE_CONSUMER_GROUPS = {
    "house_requests": "house_scorer",
    "house_predictions": "dashboard",
}


def reconcile_requests_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile request and result counts per sender and id, aggregating a union instead of joining."""
    requests_df, results_df = (
        filter_messages_with_id(read_balanced(spark, data_dir, topic)).select(
            "sender_id", "id", lit(is_request).alias("is_request")
        )
        for topic, is_request in (
            ("district_requests", True),
            ("district_results", False),
        )
    )
    n_requests = col("n_requests")
    n_results = col("n_results")
    status = (
        when(n_requests == 0, "stray")
        .when(n_results == 0, "unanswered")
        .when(n_results == n_requests, "matched")
        .when(n_results < n_requests, "short")
        .otherwise("surplus")
    )
    return (
        requests_df.unionByName(results_df)
        .groupBy("sender_id", "id")
        .agg(
            count_if("is_request").alias("n_requests"),
            count_if(~col("is_request")).alias("n_results"),
        )
        .withColumn("status", status)
    )


def with_max_prior_timestamp(
    messages_df: DataFrame, block_offsets: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Add ``newest_before``: the maximum ``record_ts`` at any lower offset in the same topic partition.

    Topics have few partitions, so each is split into offset blocks for parallelism. The running maximum
    of the preceding blocks is carried into each block as a seed row that sorts before its messages.
    """
    block_keys = ["topic_partition", "block"]
    blocks_df = messages_df.withColumn(
        "block", expr(f"topic_offset div {block_offsets}")
    )
    prior_blocks_window = (
        Window.partitionBy("topic_partition")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        blocks_df.groupBy(*block_keys)
        .agg(F.max("record_ts").alias("newest"))
        .select(
            *block_keys, F.max("newest").over(prior_blocks_window).alias("record_ts")
        )
        .withColumn("topic_offset", (col("block") - 1) * block_offsets)
    )
    prior_offsets_window = (
        Window.partitionBy(*block_keys)
        .orderBy("topic_offset")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocks_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumn("newest_before", F.max("record_ts").over(prior_offsets_window))
        .filter(col("message_id").isNotNull())
        .drop("block")
    )


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions timestamped more than ten minutes before one at a lower offset in the same partition."""
    messages_df = with_max_prior_timestamp(
        read_table(spark, data_dir, "house_predictions").drop("payload")
    )
    lateness_df = messages_df.withColumn(
        "lateness_ms", millis_between("record_ts", "newest_before")
    )
    late_df = lateness_df.filter(col("lateness_ms") > LATENESS_THRESHOLD_MS)
    return late_df.select(
        "message_id", "topic_partition", "sender_id", "newest_before", "lateness_ms"
    )


def _with_bucket_index(
    messages_df: DataFrame,
    boundaries_df: DataFrame,
    join_keys: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the number of distinct ``cut`` values below ``value_col`` with matching ``join_keys``."""
    boundary_lookup = Lookup(
        boundaries_df.groupBy(*join_keys).agg(
            sort_array(collect_set("cut")).alias("cuts")
        ),
        join_keys,
    )
    max_boundaries = boundary_lookup.rows.agg(F.max(size("cuts"))).first()[0] or 0
    joined_df = boundary_lookup.attach(
        messages_df, spread_by="topic_offset", how="left"
    )
    return with_count_below(
        joined_df, output_col, "cuts", value_col, max_boundaries
    ).drop("cuts")


def _explode_offset_prefixes(offset: Column, bit: int) -> Column:
    """Explode ``offset`` into the nodes of a 64-bit binary trie where its path takes the ``bit`` branch.

    One offset exceeds another if and only if they share a node where the first takes 1 and the second takes 0.
    """
    unsigned_offset = offset.bitwiseXOR(lit(-(2**63)))

    def build_node(level: Column) -> Column:
        high_bits = call_function("shiftrightunsigned", unsigned_offset, level)
        return when(
            high_bits.bitwiseAND(1) == bit,
            struct(level.alias("level"), shiftright(high_bits, 1).alias("prefix")),
        )

    return explode(
        array_compact(transform(sequence(lit(0), lit(63)), build_node))
    ).alias("node")


def compute_consumer_backlog(
    commits_df: DataFrame,
    messages_df: DataFrame,
    block_offsets: int = OFFSETS_PER_BLOCK,
) -> DataFrame:
    """Compute the backlog size and oldest message age at the last commit per group, partition and day.

    Messages are bucketed by day, offset block and the commit boundaries within each. All messages in a bucket
    are pending at the same commits, so only bucket aggregates are shuffled. A bucket matches each commit below
    its offset at exactly one trie node, where a time-ordered running sum counts it. This avoids a range join.
    """
    partition_keys = ["topic_name", "topic_partition"]
    commit_cols = ["group_name", *partition_keys, "day", "next_offset", "committed_at"]
    commits_by_day = commits_df.groupBy(
        "group_name", *partition_keys, utc_day("committed_at").alias("day")
    )
    daily_commits_df = materialize(
        commits_by_day.agg(F.max(struct(*COMMIT_ORDER, "next_offset")).alias("last"))
        .select("*", "last.*")
        .select(commit_cols)
    )
    last_read_offset = col("next_offset") - 1
    offset_boundaries_df = daily_commits_df.select(
        *partition_keys, last_read_offset.alias("cut")
    ).withColumn("block", expr(f"cut div {block_offsets}"))
    time_boundaries_df = daily_commits_df.select(
        *partition_keys, "day", col("committed_at").alias("cut")
    )
    bucketed_df = messages_df.withColumns(
        {
            "block": expr(f"topic_offset div {block_offsets}"),
            "day": utc_day("record_ts"),
        }
    )
    bucketed_df = _with_bucket_index(
        bucketed_df,
        offset_boundaries_df,
        [*partition_keys, "block"],
        "topic_offset",
        "offset_band",
    )
    bucketed_df = _with_bucket_index(
        bucketed_df,
        time_boundaries_df,
        [*partition_keys, "day"],
        "record_ts",
        "time_band",
    )
    bucket_stats_df = bucketed_df.groupBy(
        *partition_keys, "block", "offset_band", "day", "time_band"
    ).agg(
        count("*").alias("n"),
        F.min("topic_offset").alias("offset"),
        F.min("record_ts").alias("oldest"),
    )
    bucket_nodes_df = bucket_stats_df.select(
        *partition_keys,
        "n",
        "oldest",
        col("oldest").alias("at"),
        _explode_offset_prefixes(col("offset"), 1),
    )
    commit_nodes_df = daily_commits_df.select(
        *commit_cols,
        col("committed_at").alias("at"),
        _explode_offset_prefixes(last_read_offset, 0),
    )
    running_window = Window.partitionBy(*partition_keys, "node").orderBy("at")
    cumulative_df = bucket_nodes_df.unionByName(
        commit_nodes_df, allowMissingColumns=True
    ).withColumns(
        {
            "n": F.sum("n").over(running_window),
            "oldest": F.min("oldest").over(running_window),
        }
    )
    backlog_by_commit = cumulative_df.filter(col("committed_at").isNotNull()).groupBy(
        commit_cols
    )
    return backlog_by_commit.agg(
        coalesce(F.sum("n"), lit(0)).alias("n_waiting"),
        millis_between(F.min("oldest"), "committed_at").alias("oldest_wait_ms"),
    ).drop("committed_at")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consumer lag of each scorer and monitor at its last commit of each day."""
    topic_dfs = [
        read_table(spark, data_dir, name).select(
            lit(name).alias("topic_name"),
            "topic_partition",
            "topic_offset",
            "record_ts",
        )
        for name in TOPICS
    ]
    return compute_consumer_backlog(
        read_table(spark, data_dir, "consumer_commits"),
        reduce(DataFrame.unionByName, topic_dfs),
    )


def expire_topic_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply 24-hour retention to working copies of the house topics and count messages that expire unconsumed."""
    job_dir = resolve_job_dir(spark, out_dir)
    commits_df = read_table(spark, data_dir, "consumer_commits")

    def apply_retention(topic_name: str) -> DataFrame:
        group_commits_df = commits_df.filter(
            (col("topic_name") == topic_name)
            & (col("group_name") == HOUSE_CONSUMER_GROUPS[topic_name])
        )
        committed_offset = max_by("next_offset", struct(*COMMIT_ORDER)).alias(
            "next_offset"
        )
        topic = RetainedTopic(
            spark,
            f"{job_dir}/{topic_name}",
            open_table_topic(spark, data_dir, topic_name),
        )
        report_df = topic.expire(
            group_commits_df.groupBy("topic_partition").agg(committed_offset)
        )
        return report_df.select(lit(topic_name).alias("topic_name"), "*")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, apply_retention, HOUSE_CONSUMER_GROUPS),
    )
