"""Single-scan profiles for any table: shape, null counts, value ranges, distinct counts and frequent values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.sketches import merge_sketches

# HLL sketches with 2**14 registers use at most 16 KB and have a relative error of about 0.8%.
SKETCH_PRECISION = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, null and non-null counts, and the table's dimensions."""
    row_count = F.count("*")
    profiles = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.nullable).alias("nullable"),
            F.count(field.name).alias("non_null_count"),
        )
        for position, field in enumerate(df.schema, start=1)
    )
    return (
        df.agg(row_count.alias("total_rows"), F.array(*profiles).alias("profiles"))
        .select("total_rows", F.inline("profiles"))
        .select(
            "column_name",
            "position",
            "data_type",
            "nullable",
            "total_rows",
            F.lit(len(df.columns)).alias("total_columns"),
            "non_null_count",
            (F.col("total_rows") - F.col("non_null_count")).alias("null_count"),
        )
    )


def value_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with each column's min and max. Nulls are ignored and NaN sorts above any number."""
    agg_funcs = {"min": F.min, "max": F.max}
    return df.agg(
        *(
            func(name).alias(f"{prefix}_{name}")
            for name in columns
            for prefix, func in agg_funcs.items()
        )
    )


def preview(df: DataFrame, order: Sequence[Column | str], num_rows: int) -> DataFrame:
    """Return the first `num_rows` rows, sorted by `order` so that the preview is deterministic."""
    return df.orderBy(*order).limit(num_rows)


def estimate_distinct_values(df: DataFrame) -> DataFrame:
    """Estimate the number of distinct non-null values in each column.

    Values are hashed first because HLL sketches skip empty strings and do not accept floats.
    """
    columns = df.columns
    sketch_aggs = {
        name: F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), SKETCH_PRECISION
        )
        for name in columns
    }
    return (
        merge_sketches(df, [], sketch_aggs, F.hll_union_agg)
        .unpivot([], columns, "column_name", "sketch")
        .select(
            "column_name", F.hll_sketch_estimate("sketch").alias("distinct_estimate")
        )
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.002
) -> DataFrame:
    """Return all values with a relative frequency of at least `min_support` in a column, and none below half that.

    Each task keeps a frequent-items sketch per column, sized so that the frequency error is below a
    quarter of `min_support`. Only the sketches are shuffled, regardless of cardinality.
    """
    max_items_tracked = F.lit(int(16 / min_support))
    string_values = df.select(*(F.col(name).cast("string") for name in columns))
    sketches = merge_sketches(
        string_values.unpivot([], columns, "column_name", "value"),
        ["column_name"],
        {
            "sketch": F.call_function(
                "approx_top_k_accumulate", "value", max_items_tracked
            )
        },
        lambda name: F.call_function("approx_top_k_combine", name, max_items_tracked),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(int(2 / min_support))
    )
    is_frequent = F.col("value").isNotNull() & (
        F.col("rows_estimate") >= 0.75 * min_support * df.count()
    )
    return sketches.select(
        "column_name", F.inline(top_items).alias("value", "rows_estimate")
    ).filter(is_frequent)
