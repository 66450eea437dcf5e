"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendhouse.functions.draws import RowRandomGenerator
from lendhouse.operators.joins import lookup_join
from lendhouse.sources.scratch import materialize

# Number of buckets for the low end of the sample key range, which almost always contains the whole sample.
LOW_BUCKETS = 256

_SAMPLE_KEY_RANGE = 2**62


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_column: str, one_in: int, seed: int
) -> DataFrame:
    """Sample ceil(stratum size / `one_in`) rows from each stratum and add a `stratum_size` column.

    Each row gets a seeded random key, and the rows with the lowest keys are selected. Per-bucket counts
    identify the buckets containing those rows, so only they are shuffled and ranked, each independently.
    All high keys share an overflow bucket, which in practice is only needed for small strata.
    """
    bucket_width = 4 * _SAMPLE_KEY_RANGE // (one_in * LOW_BUCKETS)
    sample_key = RowRandomGenerator(seed, id_column).integer(
        "ticket", 0, _SAMPLE_KEY_RANGE - 1
    )
    bucket = F.expr(f"least(_ticket div {bucket_width}, {LOW_BUCKETS})")
    bucketed_df = df.select(sample_key.alias("_ticket"), "*").withColumn(
        "_bucket", bucket
    )

    # Struct comparison makes the match on strata null-safe. The hash provides a join key that can be salted.
    bucket_key = F.struct(*strata, "_bucket")
    bucket_hash = F.xxhash64(*strata, "_bucket").alias("_fingerprint")
    stratum_window = Window.partitionBy(*strata)
    selected_buckets = materialize(
        bucketed_df.groupBy(*strata, "_bucket")
        .count()
        .select(
            bucket_hash,
            bucket_key.alias("_cell"),
            F.sum("count").over(stratum_window).alias("stratum_size"),
            (
                F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col("count")
            ).alias("_before"),
        )
        .withColumn(
            "_wanted", F.expr(f"(stratum_size + {one_in - 1}) div {one_in} - _before")
        )
        .filter("_wanted > 0")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*strata, "_bucket").orderBy("_ticket", id_column)
    )
    return (
        lookup_join(
            bucketed_df.select("*", bucket_hash),
            selected_buckets,
            "_fingerprint",
            "inner",
            where=bucket_key == F.col("_cell"),
        )
        .withColumn("_place", rank_in_bucket)
        .filter("_place <= _wanted")
        .select(*df.columns, "stratum_size")
    )
