"""DataFrame helpers shared by the corpus operators: text hashing, materialisation and joins."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilocast.operators.skew import null_safe_join, get_shuffle_partitions
from kilocast.session import configured
from kilocast.storage.scratch import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def content_digest(content: Column | str) -> Column:
    """Hash content to a 16-byte join key. An 8-byte hash would collide across billions of texts."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def document_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Build a composite document key from the id and text hash, as ids may be duplicate or null."""
    return {"id": F.col(id_column), "version": F.xxhash64(text_column)}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its mapping key, for use in a ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, clean up its shuffle files and read it back."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    build_columns: Callable[[Column], dict[str, Column]],
    salt_by: Column | None = None,
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per key, and add columns derived from the match.

    ``join_keys`` maps each lookup key column to an expression on ``df``; the join is null-safe.
    ``build_columns`` receives the matched row as a struct, which is null for unmatched rows.

    For skewed keys, set ``salt_by`` to an expression that varies among rows with the same key.
    Salting spreads those rows across all partitions and replicates each lookup row only for the
    salt values that need it, at the cost of scanning ``df`` twice.
    """
    if salt_by is not None:
        salt = F.pmod(
            F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df.sparkSession))
        )
        salted_keys_df = df.select(
            *alias_columns(join_keys), salt.alias("_salt")
        ).distinct()
        lookup_df = null_safe_join(salted_keys_df, lookup_df, [*join_keys], "inner")
        join_keys = {**join_keys, "_salt": salt}
    key_col = unique_column_name(df, "key")
    match_col = unique_column_name(df, "match")
    keyed_df = df.withColumn(key_col, F.struct(*alias_columns(join_keys)))
    conditions = [
        F.col(key_col)[name].eqNullSafe(F.col(match_col)[name]) for name in join_keys
    ]
    joined_df = keyed_df.join(
        lookup_df.select(F.struct(*lookup_df.columns).alias(match_col)),
        conditions,
        "left",
    )
    return joined_df.withColumns(build_columns(F.col(match_col))).drop(
        key_col, match_col
    )


def deduplicate_by_key(
    df: DataFrame, lookup_df: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Keep one row of ``df`` per key in ``lookup_df``, deduplicating locally before the shuffle."""
    key_col, match_col, row_num_col = (
        unique_column_name(df, name) for name in ("key", "match", "place")
    )
    keyed_df = df.withColumn(key_col, F.struct(*alias_columns(keys)))
    ranked_df = keyed_df.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    keys_df = lookup_df.select(F.struct(*keys).alias(match_col))
    deduped_df = ranked_df.filter(F.col(row_num_col) == 1)
    return deduped_df.join(
        keys_df, F.col(key_col) == F.col(match_col), "left_semi"
    ).drop(key_col, row_num_col)
