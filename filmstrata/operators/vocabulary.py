"""Dictionary encoding of words as integer IDs, which makes texts small enough to shuffle repeatedly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.ranking import with_row_number
from filmstrata.operators.skew import lookup_join
from filmstrata.sources.scratch import materialize


def build_vocabulary(texts: DataFrame) -> DataFrame:
    """Materialize each `word` with its document frequency (`count`) and an ID (`number`) in ascending frequency order."""
    doc_frequencies = (
        texts.select(F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
    )
    numbered = with_row_number(
        materialize(doc_frequencies, "word_counts"), ["count", "word"]
    )
    return materialize(
        numbered.select("word", "count", F.col("position").cast("int").alias("number")),
        "vocabulary",
    )


def encode_words(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return (id, words) rows of sorted word IDs, keeping duplicates. Texts with no in-vocabulary words are dropped."""
    tokens = texts.select("id", F.explode("words").alias("word"))
    encoded = lookup_join(
        tokens, vocabulary.select("word", "number"), ["word"], spread_by=["id"]
    )
    return encoded.groupBy("id").agg(
        F.sort_array(F.collect_list("number")).alias("words")
    )
