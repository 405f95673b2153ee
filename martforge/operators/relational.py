"""Reusable relational operators built from DataFrame primitives.

All of them stay inside Spark's optimizer: joins are equi-joins on computed
keys (so Catalyst and adaptive execution pick broadcast or sort-merge from
runtime sizes), and per-key choices are aggregations with map-side partial
combine, so a hot key never has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.text import col_of, match_key, sql_name
from martforge.session import materialize

#: Stored bytes of a table of which one task gets the rows. In memory, sorted and
#: joined with texts, they take some forty times as much.
TASK_BYTES = 8 * 1024 * 1024

#: What Spark takes as the size of rows that it can't measure.
UNKNOWN_SIZE = 2 ** 63 - 1


def prefix_key(c: Column | str, n: int) -> Column:
    """Key of the first ``n`` characters, ignoring case and trailing blanks.

    Joining on it drops code modifiers: ``'70001 26'`` keys as ``'70001'``."""
    name = sql_name(c)
    if name:
        return F.expr(f"lower(rtrim(substring({name}, 1, {int(n)})))")
    return match_key(F.substring(col_of(c), 1, n))


def membership_flags(base: DataFrame, key: str, sets: Mapping[str, DataFrame]) -> DataFrame:
    """Add one 'Y'/'N' column per named key set: 'Y' when ``key`` is in it.

    The sets are tagged, unioned and reduced to one row per key, then joined
    once, instead of one join per set."""
    tagged = None
    names = list(sets)
    for name, df in sets.items():
        part = df.selectExpr(f"`{key}`", *[f"{'true' if n == name else 'false'} AS `{n}`" for n in names])
        tagged = part if tagged is None else tagged.unionByName(part)
    flags = tagged.groupBy(key).agg(*[F.max(n).alias(n) for n in names])
    joined = base.join(flags, on=key, how="left")
    return joined.selectExpr(
        *[f"`{c}`" for c in base.columns],
        *[f"CASE WHEN coalesce(`{n}`, false) THEN 'Y' ELSE 'N' END AS `{n}`" for n in names],
    )


def best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 payload: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (NULL lowest).

    Written as a ``max`` over a struct, a partial aggregation: each task keeps
    one candidate per key before the shuffle, so skewed keys stay cheap."""
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(p).alias(p) for p in payload])
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def unpivot_slots(df: DataFrame, ids: Sequence[str], slots: Sequence[str],
                  value_name: str, slot_name: str = "slot") -> DataFrame:
    """Turn repeating slot columns into rows (slot number, value), keeping NULLs."""
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias(slot_name), F.col(s).alias(value_name))
        for i, s in enumerate(slots)
    ])
    return df.select(*ids, F.inline(entries))


def left_join_skipping_nulls(left: DataFrame, right: DataFrame,
                             pairs: Sequence[tuple[str, str]], spread_by: str) -> DataFrame:
    """Left equi-join that doesn't gather rows with a NULL key in one task.

    A NULL key can never match, but a shuffled join still sends every such
    row to the one partition that NULL hashes to; when a large share of rows
    has no key (charges without an appointment, say) that task holds them
    all. Here these rows are dealt by a hash of ``spread_by`` in place of the
    first key, which must be a bigint, and are kept from matching anything."""
    (first, first_right), *others = pairs
    on = (F.coalesce(first, F.xxhash64(spread_by)) == F.col(first_right)) & F.col(first).isNotNull()
    for lcol, rcol in others:
        on = on & (F.col(lcol) == F.col(rcol))
    return left.join(right, on, "left")


def sequence_within(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    name: str = "seq", partitions: int | None = None) -> DataFrame:
    """1-based position of each row within its ``keys`` group by ``order``.

    ``order`` must break all ties (end it with a unique column). A plain
    window would put each group in one task; here the rows are
    range-partitioned on (keys, order), so a hot group is split over many
    tasks. Each task numbers its piece of a group, and the rows of the same
    group in lower partitions (a small per-partition count table) give the
    offset."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once, since the ranges come from a sample and could differ if dealt again.
    ranged = materialize(df.repartitionByRange(n, *keys, *order).withColumn("_pid", F.spark_partition_id()), "ranged")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy(*order)))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_cnt"))
               .withColumn("_off", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0).cast("long")))
               .select(F.col("_pid").alias("_opid"), *[F.col(k).alias(f"_o_{k}") for k in keys], "_off"))
    on = F.col("_pid") == F.col("_opid")
    for k in keys:
        on = on & F.col(k).eqNullSafe(F.col(f"_o_{k}"))
    return (local.join(offsets, on, "inner")
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("int"))
            .drop("_pid", "_local", "_opid", "_off", *[f"_o_{k}" for k in keys]))


def dealt(df: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over as many tasks as the stored size of ``table`` asks
    for, where ``table`` is the one that most of its rows come from.

    Adaptive execution merges partitions until each has 64 MB as shuffled. Of
    wide rows that is far more in memory, and the more the larger the tables are.
    It keeps a number of partitions that is given. Small tables, and those
    of unknown size, are left to it."""
    spark = df.sparkSession
    stored = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(stored.apply(i).stats().sizeInBytes() for i in range(stored.size()))
    tasks = -(-size // TASK_BYTES)
    if tasks <= spark.sparkContext.defaultParallelism or size >= UNKNOWN_SIZE:
        return df
    return df.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def new_rows(candidates: DataFrame, prior: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Insert-only load step: the candidates whose key is absent from the
    prior mart. Plain equality, so a NULL key never matches and its row is
    always new. No prior mart means everything is new."""
    if prior is None:
        return candidates
    return candidates.join(prior.select(*keys), list(keys), "left_anti")


def role_lookup(df: DataFrame, dim: DataFrame, dim_key: str, dim_value: str,
                slots: Mapping[str, str]) -> DataFrame:
    """Join one dictionary once per slot column: ``slots`` maps each key
    column of ``df`` to the name of the looked-up value column (NULL when the
    key is NULL or unknown). Meant for fixed-size dictionaries, which the
    planner broadcasts."""
    out = df
    for i, (key_col, value_col) in enumerate(slots.items()):
        lookup = dim.select(F.col(dim_key).alias(f"_rk{i}"), F.col(dim_value).alias(value_col))
        out = out.join(lookup, F.col(key_col) == F.col(f"_rk{i}"), "left").drop(f"_rk{i}")
    return out
