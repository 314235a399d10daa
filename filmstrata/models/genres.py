"""Predict genres from plot summaries, for films that have none and so are excluded from the genre reports.

The model is multinomial naive Bayes, stored as two tables and applied to blocks of films. It covers every word and
genre in the training set, while storing only the (word, genre) pairs that occur.
"""

import logging

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.lists import distinct_names
from filmstrata.models.holdout import TEST, TRAIN, Predictions, in_split, assign_split
from filmstrata.models.words import has_min_overview_length, tokenize_overview
from filmstrata.operators.blocks import TextBlocks
from filmstrata.operators.skew import lookup_join
from filmstrata.operators.sparse import Cells, dot_products, get_parent_indices
from filmstrata.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# Additive smoothing applied to every (word, genre) count.
SMOOTHING = 0.1


def _fixed_point_log(value: Column) -> Column:
    """Return the log in integer millionths. Integer sums are order-independent, so equal overviews get equal scores."""
    return F.round(F.ln(value) * 1e6).cast("long")


def _fit_naive_bayes(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each genre's log `prior` and `unseen`-word log-likelihood, and each seen word's `gains` over `unseen`."""
    examples = train.select(
        "words",
        (1 / F.size("genres")).alias("weight"),
        F.explode("genres").alias("genre"),
    )
    occurrences = examples.withColumn("word", F.explode("words")).groupBy(
        "word", "genre"
    )
    gains = materialize(
        occurrences.agg(
            _fixed_point_log(1 + F.sum("weight") / SMOOTHING).alias("gains")
        ),
        "word_gains",
    )
    vocabulary_size = max(gains.select("word").distinct().count(), 1)
    unseen = _fixed_point_log(
        SMOOTHING
        / (F.sum(F.col("weight") * F.size("words")) + SMOOTHING * vocabulary_size)
    )
    genres = examples.groupBy("genre").agg(
        _fixed_point_log(F.sum("weight")).alias("prior"), unseen.alias("unseen")
    )
    return materialize(genres, "genres"), gains


def _score_block(texts: pa.Table, model: pa.Table) -> pa.Table:
    """Replace `words` with the top-scoring genre seen with any of them in training. Ties go to the last by name."""
    films = texts.drop("words")
    if not len(model):
        return films.append_column(
            "predicted_genre", pa.nulls(len(texts), model["genre"].type)
        )
    genres = (
        model.group_by(["genre", "prior", "unseen"])
        .aggregate([])
        .sort_by([("genre", "descending")])
    )
    vocabulary = model["word"].unique()
    indices = pc.index_in(model["genre"], genres["genre"]), pc.index_in(
        model["word"], vocabulary
    )
    gains = Cells(
        len(genres),
        *(index.to_numpy() for index in indices),
        model["gains"].to_numpy().astype(float),
    )

    words = (
        pc.index_in(pc.list_flatten(texts["words"]), vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    rows = get_parent_indices(texts["words"])[words >= 0]
    known_word_counts = np.bincount(rows, minlength=len(texts))
    top_indices = np.empty(len(texts), int)
    prior = genres["prior"].to_numpy()
    unseen = genres["unseen"].to_numpy()
    for batch_rows, total_gains in dot_products(
        Cells(len(texts), rows, words[words >= 0], np.ones(len(rows))), gains
    ):
        scores = np.where(
            total_gains > 0,
            prior + known_word_counts[batch_rows, None] * unseen + total_gains,
            -np.inf,
        )
        top_indices[batch_rows] = scores.argmax(axis=1)
    return films.append_column(
        "predicted_genre",
        genres["genre"].take(pa.array(top_indices, mask=known_word_counts == 0)),
    )


def _with_predicted_genre(
    texts: DataFrame, genres: DataFrame, gains: DataFrame
) -> DataFrame:
    """Add `predicted_genre`, chosen from genres seen with any of the film's words, defaulting to the most common."""
    model = materialize(
        lookup_join(gains, genres, ["genre"], spread_by=["word"]), "model"
    )
    schema = f"{texts.drop('words').schema.toDDL()}, predicted_genre string"
    scored = TextBlocks(texts).apply(_score_block, model, schema)
    [most_common] = genres.agg(F.max_by("genre", F.struct("prior", "genre"))).first()
    return scored.withColumn(
        "predicted_genre", F.coalesce("predicted_genre", F.lit(most_common))
    )


def suggest_genres(films: DataFrame) -> Predictions:
    """Predict a genre for every film with an overview, using all its words; evaluated by hit rate.

    A film with several genres is a training example for each, with its weight split evenly among them.
    """
    genres = distinct_names("genres")
    tokenized = films.filter(has_min_overview_length()).select(
        "id",
        assign_split(F.size(genres) > 0),
        genres.alias("genres"),
        tokenize_overview().alias("words"),
    )
    with scratch_scope() as keep:
        texts = materialize(tokenized, "overviews")
        scored = keep(
            materialize(
                _with_predicted_genre(
                    texts, *_fit_naive_bayes(texts.filter(in_split(TRAIN)))
                ),
                "suggestions",
            )
        )
    is_hit = F.array_contains("genres", F.col("predicted_genre"))
    [hit_rate] = scored.filter(in_split(TEST)).agg(F.avg(is_hit.cast("int"))).first()
    log.info("genre suggestions: hit rate on the test films is %s", hit_rate)
    return Predictions(scored.drop("genres"), hit_rate)
