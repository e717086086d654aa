"""DataFrame helpers for adding columns without name collisions and for joining on skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.sources.storage import checkpoint

MAX_BROADCAST_BYTES = 16 << 20


def unique_column_name(df: DataFrame, name: str = "_work") -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Compute a struct once and add each of its fields as a column."""
    temp_col = unique_column_name(df)
    with_struct = df.withColumn(temp_col, struct_col)
    return with_struct.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def record(**fields: Column) -> Column:
    """Build a struct with named fields. It can be used as a null-safe join key."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def nulls_last_key(value: Column) -> Column:
    """Build a non-null key that preserves equality and sorts null values last."""
    return record(missing=value.isNull(), value=value)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division of non-negative values."""
    return F.call_function("div", dividend, F.lit(divisor))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt(df: DataFrame, *salt_by: Column | str) -> Column:
    """Return a salt that spreads a group over all shuffle partitions. ``salt_by`` must vary within the group."""
    return F.pmod(F.xxhash64(*salt_by), F.lit(get_shuffle_partitions(df))).cast("int")


def replicate_rows(rows: DataFrame, key: str, copies: Column, name: str) -> DataFrame:
    """Repeat each row ``copies`` times, numbered from 0 in the column ``name``. ``key`` identifies an input row.

    Copy indices are repartitioned in chunks, so the largest array holds only about sqrt(``copies``) elements.
    """
    chunk_start = F.col(name)
    chunk_size = F.ceil(F.sqrt(copies))
    chunks = rows.filter(copies > 0).withColumn(
        name, F.explode(F.sequence(F.lit(0), copies - 1, chunk_size))
    )
    repartitioned = chunks.repartition(get_shuffle_partitions(rows), key, name)
    return repartitioned.withColumn(
        name,
        F.explode(
            F.sequence(chunk_start, F.least(chunk_start + chunk_size, copies) - 1)
        ),
    )


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add per-``key`` aggregates to each row, like a window function, but without moving a group to one partition.

    Results are partially aggregated within tasks, then replicated only to the salts that occur in their group.
    """
    salted = rows.withColumn("_salt", salt(rows, salt_by))
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    aggregated = salted.groupBy(key).agg(
        F.collect_set("_salt").alias("_salt"), *agg_exprs
    )
    return salted.join(
        aggregated.withColumn("_salt", F.explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per ``key``, salting on ``salt_by`` to spread skewed keys across tasks."""
    salted = rows.withColumn("_salt", salt(rows, salt_by))
    return salted.join(
        salted.select(key, "_salt").distinct().join(lookup_df, key), [key, "_salt"], how
    ).drop("_salt")


def lookup_as_struct(
    rows: DataFrame, key: Column, lookup_df: DataFrame, name: str, how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df`` on its column ``key`` and add the matching row as the struct ``name``.

    The lookup table is broadcast if its measured size is small, to avoid shuffling wide rows. Otherwise it is shuffled.
    """
    lookup = checkpoint(lookup_df.select(F.struct("*").alias(name)))
    size_bytes = lookup.agg(F.sum(F.octet_length(F.to_json(name)))).first()[0] or 0
    return rows.join(
        F.broadcast(lookup) if size_bytes <= MAX_BROADCAST_BYTES else lookup,
        key == F.col(name)["key"],
        how,
    )
