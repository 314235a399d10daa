"""Low-dimensional text embeddings in which texts with related words are close (latent semantic analysis).

The top singular vectors of the document-term matrix are found by subspace iteration (Halko, Martinsson and
Tropp, "Finding Structure with Randomness", 2011). The matrix is never materialized: each entry is a word weight times
a text weight, so the texts' word ids are enough. Matrix products are computed per block of texts and summed by word.
Every word of every text therefore contributes, and only a small Gram matrix is collected to the driver.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.blocks import TextBlocks
from filmstrata.operators.sparse import to_list_array
from filmstrata.operators.vocabulary import build_vocabulary, encode_words
from filmstrata.sources.scratch import freeing_shuffles, materialize, scratch_scope

# Power iterations (products with the matrix and its transpose) per pass. Word vectors are orthonormalised after a pass.
PRODUCTS_PER_PASS = (3, 3)

# Extra dimensions that help the requested ones converge faster.
OVERSAMPLING_DIMENSIONS = 10

_WORD_VECTORS_SCHEMA = "word int, rarity double, weight double, vector array<double>"


def _weighted_sum(vector_size: int) -> Column:
    sums = ", ".join(f"sum(weight * vector[{axis}])" for axis in range(vector_size))
    return F.expr(f"array({sums})").alias("vector")


def _dot_with_vector(direction: Column) -> Column:
    return F.aggregate(
        F.zip_with(direction, "vector", lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _orthonormalise(words: DataFrame, vector_size: int) -> DataFrame:
    """Rotate word vectors onto their principal axes, by descending eigenvalue, and scale each axis to unit norm."""
    by_axis = words.select(
        "vector", F.posexplode("vector").alias("axis", "weight")
    ).groupBy("axis")
    gram = np.array(
        [
            vector
            for _, vector in sorted(by_axis.agg(_weighted_sum(vector_size)).collect())
        ]
    )
    eigenvectors, eigenvalues, _ = np.linalg.svd(gram, hermitian=True)
    scales = np.where(eigenvalues > 1e-13 * eigenvalues[0], eigenvalues, np.inf) ** -0.5
    projection = F.from_json(
        F.lit(str((eigenvectors * scales).T.tolist())), "array<array<double>>"
    )
    return materialize(
        words.withColumn("vector", F.transform(projection, _dot_with_vector)),
        "word_vectors",
    )


class _MatrixBlock:
    """The document-term matrix rows for a block of texts, and their product with the word vectors."""

    def __init__(self, texts: pa.Table, words: pa.Table, mean_total: float):
        self.columns = (
            pc.index_in(pc.list_flatten(texts["words"]), words["word"])
            .to_numpy()
            .astype(np.intp)
        )
        self.sizes = pc.list_value_length(texts["words"]).to_numpy()
        offsets = np.cumsum(self.sizes) - self.sizes

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(word_values[self.columns], offsets)

        self.text_weights = (
            sum_per_text(words["rarity"].to_numpy()) + mean_total
        ) ** -0.5
        axes = (
            pc.list_flatten(words["vector"]).to_numpy().reshape(len(words), -1).T
            * words["weight"].to_numpy()
        )
        self.text_axes = [sum_per_text(axis) * self.text_weights for axis in axes]


def _with_vectors(table: pa.Table, axes: list[np.ndarray]) -> pa.Table:
    return table.append_column(
        "vector",
        to_list_array(np.column_stack(axes).ravel(), np.full(len(table), len(axes))),
    )


def _compute_text_vectors(
    texts: pa.Table, words: pa.Table, mean_total: float, dimensions: int
) -> pa.Table:
    return _with_vectors(
        texts.select(["id"]),
        _MatrixBlock(texts, words, mean_total).text_axes[:dimensions],
    ).sort_by("id")


def _compute_word_sums(texts: pa.Table, words: pa.Table, mean_total: float) -> pa.Table:
    """Compute one block's partial product with the matrix and its transpose, not yet scaled by the word weights."""
    block = _MatrixBlock(texts, words, mean_total)
    axes = [
        np.bincount(block.columns, np.repeat(axis * block.text_weights, block.sizes))
        for axis in block.text_axes
    ]
    return _with_vectors(words.select(["word", "rarity", "weight"]), axes)


def embed(texts: DataFrame, dimensions: int, seed: int) -> DataFrame:
    """Embed rows (id, words) as (id, vector). `texts` must be materialized and non-empty, with distinct words per row.

    Words are weighted by inverse document frequency, which down-weights stop words without a cut-off. Entries are
    divided by the square roots of their row and column sums, each regularised by adding its mean (Qin and Rohe, 2013).
    Rarer topics then weigh nearly as much as common ones, but a few texts with unique words cannot dominate a dimension.
    """
    vector_size = dimensions + OVERSAMPLING_DIMENSIONS
    text_count = texts.count()
    with freeing_shuffles(texts.sparkSession), scratch_scope() as keep:
        vocabulary = build_vocabulary(texts)
        blocks = TextBlocks(
            materialize(encode_words(texts, vocabulary), "numbered_texts")
        )
        idf = F.ln((text_count + 1) / F.col("count"))
        vocabulary_size, grand_total = vocabulary.agg(
            F.count("*"), F.sum(idf * F.col("count"))
        ).first()
        weight = idf / F.sqrt(idf * F.col("count") + grand_total / vocabulary_size)
        mean_total = grand_total / text_count

        random_vector = F.transform(
            F.sequence(F.lit(1), F.lit(vector_size)),
            lambda axis: F.hash("word", axis, F.lit(seed)) / 2**31,
        )
        vectors = vocabulary.select("number", idf, weight, random_vector).toDF(
            "word", "rarity", "weight", "vector"
        )
        for num_iterations in PRODUCTS_PER_PASS:
            for _ in range(num_iterations):
                sums = blocks.apply(
                    partial(_compute_word_sums, mean_total=mean_total),
                    vectors,
                    _WORD_VECTORS_SCHEMA,
                )
                vectors = materialize(
                    sums.groupBy("word", "rarity", "weight").agg(
                        _weighted_sum(vector_size)
                    ),
                    "products",
                )
            vectors = _orthonormalise(vectors, vector_size)
        embed_block = partial(
            _compute_text_vectors, mean_total=mean_total, dimensions=dimensions
        )
        embeddings = blocks.apply(
            embed_block, vectors, f"id {dict(texts.dtypes)['id']}, vector array<double>"
        )
        return keep(materialize(embeddings.repartition("id"), "text_vectors"))
