"""Block-wise processing of texts that need a wide lookup row, or many lookup rows, for each word.

A join would replicate those rows for every occurrence of the word. Instead, texts are hash-partitioned into blocks of
bounded size, and a word's rows are sent once to each block that contains it. The lookup table is never held in full
in one place.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.skew import lookup_join, repartition_evenly
from filmstrata.sources.scratch import materialize
from filmstrata.sources.shipping import ship_package

WORDS_PER_BLOCK = 1_000_000


class TextBlocks:
    """Materialized texts with `id` and `words` columns, hash-partitioned into blocks."""

    def __init__(self, texts: DataFrame):
        ship_package(texts.sparkSession)
        [total_size] = texts.agg(F.zeroifnull(F.sum(F.size("words") + 1))).first()
        self._texts = texts
        self._block = F.pmod(F.xxhash64("id"), F.lit(total_size // WORDS_PER_BLOCK + 1))
        block_words = texts.select(
            self._block.alias("block"), F.explode("words").alias("word")
        ).distinct()
        self._needed = materialize(block_words, "block_words")

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        word_lookup: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block's texts and the materialized `word_lookup` rows whose `word` occurs in them."""
        texts = self._texts.withColumn("block", self._block)
        block_lookup = lookup_join(
            self._needed, word_lookup, ["word"], spread_by=["block"], row_bytes=256
        )
        blocks = (
            repartition_evenly(texts, "block")
            .groupBy("block")
            .cogroup(repartition_evenly(block_lookup, "block").groupBy("block"))
        )
        return blocks.applyInArrow(
            lambda block, lookup_rows: func(block.drop("block"), lookup_rows), schema
        )
