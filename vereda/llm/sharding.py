"""Assign documents to size-bounded shards with extendible hashing, using only DataFrame functions.

A row's *address* is a leading 1 bit followed by 62 bits of its key's hash. A bucket of depth ``d`` holds
the addresses that share their first ``d`` hash bits, and its id is that prefix including the leading 1:
bucket 1 is the root, and bucket ``n`` splits into ``2n`` and ``2n + 1``. Only oversized buckets are
split (Fagin, Nievergelt, Pippenger and Strong, "Extendible hashing", 1979), so as the corpus grows,
a document either stays in its shard or moves to one of that shard's descendants.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.operators.frames import union_all
from vereda.storage.scratch import stage, stage_counted, workspace

SHARD_BYTES = 64 << 20

_HASH_BITS = 62
# Number of additional hash bits examined in each pass over the rows of oversized buckets.
_BITS_PER_PASS = 4
_ID_BYTES = 8
# The slot number determines the partition id, so it must fit in an int.
_SLOT_BITS = 30
_MAX_TASKS = 1 << 19


def stored_bytes() -> Column:
    """Return a document's size in bytes: its id plus its UTF-8 text, counting a null text as 0."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + _ID_BYTES


def _hash_address(*key_cols: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key_cols), 64 - _HASH_BITS).bitwiseOR(
        F.lit(1 << _HASH_BITS)
    )


def _bucket_at_depth(address_col: str, depth: Column | int) -> Column:
    return F.call_function("shiftright", F.col(address_col), _HASH_BITS - F.lit(depth))


def _compute_bucket_stats(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate the row count, total bytes, and ``lowest`` and ``highest`` address of each bucket."""
    sums = [F.sum(name).alias(name) for name in ("n_rows", "n_bytes")]
    return df.groupBy(*group_cols).agg(
        *sums, F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    )


def _find_leaf_buckets(df: DataFrame, max_bytes: int) -> DataFrame:
    """Return the leaf buckets (unsplit buckets whose parents split) with their ``depth`` and statistics.

    Each pass aggregates rows at its maximum depth and rolls the totals up to the shallower depths, which
    resolves several levels of splits at once. The first pass goes slightly deeper than uniformly
    distributed data would need. Later passes only scan the rows of buckets that are still oversized.
    """
    should_split = (F.col("n_bytes") > max_bytes) & (F.col("lowest") < F.col("highest"))
    with workspace(df.sparkSession) as scratch:
        df = scratch.stage(
            df.selectExpr(
                "1 AS n_rows", "n_bytes", "address AS lowest", "address AS highest"
            )
        )
        uniform_depth = (
            (df.agg(F.sum("n_bytes")).first()[0] or 0) // max_bytes
        ).bit_length()
        leaf_dfs, min_depth = [], 0
        for max_depth in count(uniform_depth + _BITS_PER_PASS // 2, _BITS_PER_PASS):
            max_depth = min(max_depth, _HASH_BITS)
            deepest_stats_df = _compute_bucket_stats(
                df, _bucket_at_depth("lowest", max_depth)
            )
            exploded_df = deepest_stats_df.withColumn(
                "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
            )
            buckets_df = scratch.stage(
                _compute_bucket_stats(
                    exploded_df,
                    _bucket_at_depth("lowest", F.col("depth")).alias("shard"),
                    "depth",
                )
            )
            children_df = buckets_df.filter(should_split).selectExpr(
                "explode(array(2 * shard, 2 * shard + 1)) AS shard"
            )
            reachable_df = buckets_df.filter(F.col("depth") == min_depth).union(
                buckets_df.join(children_df, "shard", "left_semi")
            )
            leaf_dfs.append(reachable_df.filter(~should_split))
            oversized_df = buckets_df.filter(
                should_split & (F.col("depth") == max_depth)
            ).select("shard")
            if oversized_df.isEmpty():
                return stage(union_all(leaf_dfs))
            df = scratch.stage(
                df.join(
                    oversized_df,
                    _bucket_at_depth("lowest", max_depth) == F.col("shard"),
                    "left_semi",
                )
            )
            min_depth = max_depth + 1


def _salt_addresses(df: DataFrame, hot_addresses_df: DataFrame) -> DataFrame:
    """Salt the rows at hot addresses so each gets its own address. Salted rows are staged so task retries cannot change them."""
    skewed_df = df.join(hot_addresses_df, "address", "left_semi")
    salted_df = stage(
        skewed_df.withColumn(
            "address", _hash_address("address", F.monotonically_increasing_id())
        )
    )
    return df.join(hot_addresses_df, "address", "left_anti").unionByName(salted_df)


def assign_shards(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key: str = "doc_id",
    size: Column | None = None,
) -> DataFrame:
    """Add ``n_bytes``, ``shard`` and shard ``depth`` columns, co-locating each shard's rows in one partition.

    Existing columns with those names are replaced. No shard exceeds ``max_bytes``, as measured by ``size``
    (``stored_bytes`` by default), unless it holds a single oversized row. A shard of exactly ``max_bytes``
    is not split. Rows with the same key, including null, share a shard if they fit and are otherwise
    salted across shards. Empty input produces no shards. The rows are shuffled once.
    """
    if max_bytes < 1:
        raise ValueError("a shard must be able to hold at least one byte")
    n_bytes = (
        stored_bytes() if size is None else F.greatest(size.cast("bigint"), F.lit(0))
    )
    hashed_df = docs.select(
        F.struct("*").alias("row"),
        _hash_address(key).alias("address"),
        n_bytes.alias("n_bytes"),
    )
    directory_df = _find_leaf_buckets(hashed_df, max_bytes)
    hot_addresses_df = directory_df.filter(
        (F.col("n_bytes") > max_bytes) & (F.col("n_rows") > 1)
    ).selectExpr("lowest AS address")
    hot_addresses_df, n_hot_keys = stage_counted(hot_addresses_df)
    if n_hot_keys:
        hashed_df = _salt_addresses(hashed_df, hot_addresses_df)
        directory_df = _find_leaf_buckets(hashed_df, max_bytes)

    # Index the directory by the hash prefix length that all shards use. Each slot lists the few shards under its prefix.
    common_depth = min(directory_df.agg(F.min("depth")).first()[0] or 0, _SLOT_BITS)
    slots = directory_df.groupBy(
        _bucket_at_depth("lowest", common_depth).cast("int").alias("slot")
    )
    slots = slots.agg(F.collect_list(F.struct("shard", "depth")).alias("shards"))
    num_partitions = min(1 << common_depth, _MAX_TASKS)
    assigned_df = hashed_df.withColumn(
        "slot", _bucket_at_depth("address", common_depth).cast("int")
    ).repartitionById(num_partitions, "slot")
    assigned_df = assigned_df.join(
        slots.repartitionById(num_partitions, "slot"), "slot"
    )
    matching_shard = F.filter(
        "shards",
        lambda entry: _bucket_at_depth("address", entry["depth"]) == entry["shard"],
    )
    assigned_df = assigned_df.select("row", "n_bytes", F.inline(matching_shard))
    row = F.col("row")
    for name in ("n_bytes", "depth", "shard"):
        row = row.withField(name, F.col(name))
    return assigned_df.select(row.alias("row")).select("row.*")


def write_shards(assigned_df: DataFrame, path: str) -> DataFrame:
    """Write ``assign_shards`` output to a new directory, one Parquet file per ``shard=<n>`` partition, and read it back."""
    assigned_df.write.partitionBy("shard").parquet(path)
    return assigned_df.sparkSession.read.schema(assigned_df.schema).parquet(path)
