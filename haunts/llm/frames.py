"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    transform,
    xxhash64,
)

from haunts.plans.joins import repartition_for_fan_out

# Broadcast threshold as a count of numeric values, equivalent to tens of megabytes in memory.
MOST_BROADCAST_NUMBERS = 1_000_000


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id, text``, dropping rows with a null id and replacing null text with an empty string."""
    return documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it for each array element."""
    return transform(array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row, even if a downstream filter references one of its fields.
    """
    new_cols = inline(array(struct_col))
    new_names = {name.lower() for name in df.select(new_cols).columns}
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in new_names),
        new_cols,
    )


def quoted(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def broadcast_if_small(df: DataFrame, n_values: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if its numeric value count, ``n_values``, is within the threshold.

    Broadcasting avoids shuffling the text on the other side of the join. Larger tables use a regular join.
    """
    return broadcast(df) if n_values <= MOST_BROADCAST_NUMBERS else df


def filter_documents_by_id(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``, which should be cheap to count."""
    return documents.join(
        broadcast_if_small(ids.select("doc_id"), ids.count()), "doc_id", "semi"
    )


def exclude_documents_by_id(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``, which should be cheap to count."""
    remaining = documents.join(
        broadcast_if_small(ids.select("doc_id"), ids.count()), "doc_id", "anti"
    )
    return remaining.select(*map(quoted, documents.columns))


def sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows: those with the smallest ``key`` hashes.

    A pre-filter limits the shuffle to about ``2 * size`` rows, regardless of the table size.
    """
    normalized_hash = xxhash64(key) / 2.0**64 + 0.5
    return (
        df.filter(normalized_hash <= 2 * size / max(df.count(), 1))
        .orderBy(normalized_hash, key)
        .limit(size)
    )


def apply_build_probe_kernel(
    df: DataFrame, key_cols: Sequence[str], kernel: Callable, schema: str
) -> DataFrame:
    """Apply a ``kernel`` that uses ``iter_build_probe_groups``, grouped by ``key_cols``. ``visiting`` flags probe rows."""
    return (
        repartition_for_fan_out(df, *key_cols)
        .sortWithinPartitions(*key_cols, "visiting")
        .mapInArrow(kernel, schema)
    )
