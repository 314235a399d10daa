"""Find films with similar plot summaries by TF-IDF cosine similarity.

Pairing all films that share a word would be quadratic. Instead, each film is indexed by its highest-weighted words and
compared with each word's champion list, the films in which that word has the highest weight (Manning, Raghavan and
Schütze, "Introduction to Information Retrieval", 2008). Each task computes exact cosines within a posting list and
emits only the top matches, so candidate pairs are never shuffled. The champion list size and the number of indexed
words grow until results on a sample approach an exact search, so quality does not degrade as the catalogue grows.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.ranking import top_k_per_group
from filmstrata.operators.skew import (
    SALT_COUNT_COLUMN,
    HotKeys,
    find_hot_keys,
    is_hot,
    lookup_join,
    repartition_evenly,
)
from filmstrata.operators.sparse import (
    Cells,
    to_list_array,
    dot_products,
    get_parent_indices,
)
from filmstrata.operators.vocabulary import build_vocabulary, encode_words
from filmstrata.sources.scratch import freeing_shuffles, materialize, scratch_scope
from filmstrata.sources.shipping import ship_package

log = logging.getLogger(__name__)

FIRST_CHAMPIONS = 32
INITIAL_WORDS_PER_FILM = 4

# Films ranked below the champions are also compared within chunks of this size, which catches duplicate overviews.
STRETCH_FILMS = 128

# On a sample of this many films, the total similarity must reach this fraction of the exact search's total.
SAMPLE_FILMS = 100
REQUIRED_SHARE = 0.95

# Index more words per film once doubling the champions closes less than this fraction of the remaining gap.
MIN_IMPROVEMENT = 0.15

FILMS_PER_MERGE = 20_000

_MATCH_SORT_ORDER = [
    ("id", "ascending"),
    ("cosines_max", "descending"),
    ("others", "ascending"),
]
_VECTORS_SCHEMA = "id long, words array<int>, counts array<int>, length double"
_MATCHES_SCHEMA = "id long, others array<long>, cosines array<double>"


@dataclass(frozen=True)
class _CosineScorer:
    """Executor-side scoring. Word ids are ordered by document frequency, so a small range table can look it up."""

    k: int
    film_count: int
    first_numbers: np.ndarray
    frequencies: np.ndarray

    def _frequency(self, words: np.ndarray) -> np.ndarray:
        encoded = pc.dictionary_encode(words)
        range_indices = (
            np.searchsorted(self.first_numbers, encoded.dictionary.to_numpy(), "right")
            - 1
        )
        return self.frequencies[range_indices][encoded.indices.to_numpy()]

    def vectors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each film's words and counts by descending weight. Words unique to a film only add to its norm."""
        for batch in batches:
            rows = get_parent_indices(batch["words"])
            words = batch["words"].flatten().to_numpy()
            starts = np.flatnonzero(
                np.diff(rows, prepend=-1) | np.diff(words, prepend=-1)
            )
            rows, words, counts = (
                rows[starts],
                words[starts],
                np.diff(starts, append=len(words)).astype(np.int32),
            )
            doc_freq = self._frequency(words)
            weights = counts * np.log(self.film_count / doc_freq)
            order = np.lexsort((-weights, rows))
            order = order[doc_freq[order] > 1]
            sizes = np.bincount(rows[order], minlength=len(batch))
            norms = np.sqrt(np.bincount(rows, weights**2))
            columns = [
                batch["id"],
                to_list_array(words[order], sizes),
                to_list_array(counts[order], sizes),
                norms,
            ]
            yield pa.record_batch(columns, ["id", "words", "counts", "length"])

    def cells(self, films: pa.Table) -> Cells:
        """Return the films' L2-normalised TF-IDF weights as a sparse matrix."""
        rows = get_parent_indices(films["words"])
        words, counts = (
            pc.list_flatten(films[name]).to_numpy() for name in ("words", "counts")
        )
        weights = counts * np.log(self.film_count / self._frequency(words))
        return Cells(
            len(films), rows, words, weights / films["length"].to_numpy()[rows]
        )

    def nearest(
        self, films: Cells, film_ids: np.ndarray, candidates: Cells, ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the ids and cosines of each film's top `k` candidates; a cosine of 0 marks an empty slot."""
        match_ids = np.zeros((films.height, self.k + 1), np.int64)
        cosines = np.zeros((films.height, self.k + 1))
        for rows, products in dot_products(films, candidates):
            row_indices = np.arange(len(products))
            for rank in range(self.k + 1):
                top_indices = products.argmax(axis=1)
                match_ids[rows, rank], cosines[rows, rank] = (
                    ids[top_indices],
                    products[row_indices, top_indices],
                )
                products[row_indices, top_indices] = 0
        return self._strongest(
            match_ids, np.where(match_ids == film_ids[:, None], 0, cosines)
        )

    def _strongest(
        self, match_ids: np.ndarray, cosines: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        top_indices = np.argsort(-cosines, kind="stable")[:, : self.k]
        return np.take_along_axis(match_ids, top_indices, 1), np.take_along_axis(
            cosines, top_indices, 1
        )

    def search_list(self, postings: pa.Table, num_champions: int) -> pa.Table:
        """Return the matches within one posting list for the query films, those flagged in `asks`."""
        postings = postings.sort_by([("prominence", "descending"), ("id", "ascending")])
        is_query = postings["asks"].to_numpy()
        ids = postings["id"].to_numpy()
        cells = self.cells(postings)
        query_indices = np.flatnonzero(is_query)
        query_ids = ids[is_query]
        queries = cells if is_query.all() else self.cells(postings.take(query_indices))
        match_ids, cosines = self.nearest(
            queries, query_ids, cells.between(0, num_champions), ids
        )
        for start in range(num_champions, len(postings), STRETCH_FILMS):
            low, high = np.searchsorted(query_indices, [start, start + STRETCH_FILMS])
            if high > low:
                chunk = cells.between(start, start + STRETCH_FILMS)
                new_ids, new_cosines = self.nearest(
                    queries.between(low, high), query_ids[low:high], chunk, ids[start:]
                )
                combined = np.hstack([match_ids[low:high], new_ids]), np.hstack(
                    [cosines[low:high], new_cosines]
                )
                match_ids[low:high], cosines[low:high] = self._strongest(*combined)
        return _to_matches_table(query_ids, match_ids, cosines)

    def merge(self, matches: pa.Table) -> pa.Table:
        """Deduplicate the matches and return one row per film with its top `k`, most similar first."""
        ids = matches["id"].to_numpy()
        flattened = {
            name: pc.list_flatten(matches[name]) for name in ("others", "cosines")
        }
        pairs = pa.table(
            {"id": ids[get_parent_indices(matches["others"])], **flattened}
        )
        pairs = pairs.group_by(["id", "others"], use_threads=False).aggregate(
            [("cosines", "max")]
        )
        pairs = pairs.combine_chunks().sort_by(_MATCH_SORT_ORDER)
        film_ids = np.unique(ids)
        starts = np.searchsorted(pairs["id"].to_numpy(), film_ids)
        sizes = np.diff(starts, append=len(pairs))
        in_top_k = np.arange(len(pairs)) - np.repeat(starts, sizes) < self.k
        lists = (
            to_list_array(pairs[name].to_numpy()[in_top_k], sizes.clip(max=self.k))
            for name in ("others", "cosines_max")
        )
        return pa.table([film_ids, *lists], ["id", "others", "cosines"])


def _to_matches_table(
    ids: np.ndarray, match_ids: np.ndarray, cosines: np.ndarray
) -> pa.Table:
    is_match = cosines > 0
    lists = (
        to_list_array(values[is_match], is_match.sum(axis=1))
        for values in (match_ids, cosines)
    )
    return pa.table([ids, *lists], ["id", "others", "cosines"])


def _build_plot_vectors(films: DataFrame, k: int) -> tuple[DataFrame, _CosineScorer]:
    """Return materialized vectors for films that share a word of nonzero weight with another, and their scorer."""
    overview = F.lower("overview")
    tokenized = films.filter(overview != "nan").select(
        "id", F.regexp_extract_all(overview, F.lit(r"\p{L}+"), 0)
    )
    with scratch_scope() as keep:
        texts = materialize(tokenized.toDF("id", "words"), "overviews").filter(
            F.size("words") > 0
        )
        film_count = texts.count()
        vocabulary = build_vocabulary(texts).filter(F.col("count") < film_count)
        # Safe to collect: the number of distinct counts is below sqrt(2 * sum of counts).
        ranges = np.array(
            sorted(vocabulary.groupBy("count").agg(F.min("number")).collect()), int
        ).reshape(-1, 2)
        scorer = _CosineScorer(
            k, film_count, first_numbers=ranges[:, 1], frequencies=ranges[:, 0]
        )
        encoded = encode_words(texts, vocabulary).withColumn(
            "id", F.col("id").cast("long")
        )
        vectors = encoded.mapInArrow(scorer.vectors, _VECTORS_SCHEMA).filter(
            F.size("words") > 0
        )
        return keep(materialize(vectors, "plot_vectors")), scorer


def _build_postings(vectors: DataFrame, words: int | None = None) -> DataFrame:
    """Index each film by its top `words` words, or all. For a given word, `prominence` is proportional to weight."""
    top_words = F.slice("words", 1, words) if words else F.col("words")
    postings = vectors.select("*", F.posexplode(top_words).alias("rank", "word"))
    return postings.withColumn(
        "prominence", F.get("counts", "rank") / F.col("length")
    ).drop("rank")


def _top_postings(
    postings: DataFrame, groups: list[str], num_champions: int
) -> DataFrame:
    return top_k_per_group(
        postings, groups, [F.desc("prominence"), "id"], num_champions
    ).drop("place")


def _search_postings(
    postings: DataFrame, hot_keys: HotKeys, num_champions: int, scorer: _CosineScorer
) -> DataFrame:
    """Find the matches in every posting list. Hot words are salted, with their champions replicated to each bucket."""
    salted = hot_keys.mark(postings).withColumn(
        "part", F.pmod(F.xxhash64("id"), SALT_COUNT_COLUMN).cast("int")
    )
    if hot_keys.count:
        champions = _top_postings(
            _top_postings(salted.filter(is_hot()), ["word", "part"], num_champions),
            ["word"],
            num_champions,
        )
        other_salts = F.array_remove(
            F.sequence(F.lit(0), F.col(SALT_COUNT_COLUMN) - 1), F.col("part")
        )
        salted = salted.unionByName(
            champions.withColumn("part", F.explode(other_salts)).withColumn(
                "asks", F.lit(False)
            )
        )
    posting_lists = repartition_evenly(
        salted.drop(SALT_COUNT_COLUMN), "word", "part"
    ).groupBy("word", "part")
    return posting_lists.applyInArrow(
        lambda group: scorer.search_list(group, num_champions), _MATCHES_SCHEMA
    )


def _top_matches(matches: DataFrame, scorer: _CosineScorer) -> DataFrame:
    batched = matches.withColumn(
        "batch",
        F.pmod(F.xxhash64("id"), F.lit(scorer.film_count // FILMS_PER_MERGE + 1)),
    )
    return batched.groupBy("batch").applyInArrow(
        lambda batch: scorer.merge(batch.drop("batch")), _MATCHES_SCHEMA
    )


def _total_similarity(matches: DataFrame, scorer: _CosineScorer) -> float:
    return sum(sum(row.cosines) for row in _top_matches(matches, scorer).collect())


def _tune_search(
    vectors: DataFrame, num_champions: int, scorer: _CosineScorer
) -> tuple[int, int, HotKeys]:
    """Tune the champions per word and words per film on a sample, and return both with the resulting hot keys."""
    sample_df = materialize(
        vectors.orderBy(F.xxhash64("id")).limit(SAMPLE_FILMS), "sample"
    )
    sample = sample_df.toArrow()

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = scorer.cells(sample)
        query_ids = sample["id"].to_numpy()
        for batch in map(pa.table, batches):
            nearest = scorer.nearest(
                queries, query_ids, scorer.cells(batch), batch["id"].to_numpy()
            )
            yield from _to_matches_table(query_ids, *nearest).to_batches()

    exact_score = _total_similarity(
        vectors.mapInArrow(search_exact, _MATCHES_SCHEMA), scorer
    )
    target_score = REQUIRED_SHARE * exact_score
    is_query = F.col("id").isin(sample["id"].to_pylist())
    num_words = INITIAL_WORDS_PER_FILM
    previous_score = 0.0
    film_count = vectors.count()
    hot_keys = find_hot_keys(_build_postings(vectors, num_words), ["word"], film_count)
    while True:
        postings = _build_postings(vectors, num_words).join(
            F.broadcast(_build_postings(sample_df, num_words).select("word")),
            "word",
            "semi",
        )
        score = _total_similarity(
            _search_postings(
                postings.withColumn("asks", is_query), hot_keys, num_champions, scorer
            ),
            scorer,
        )
        log.info(
            "%d champions of %d words find similarity %.2f out of %.2f",
            num_champions,
            num_words,
            score,
            exact_score,
        )
        if score >= target_score:
            return num_champions, num_words, hot_keys
        if score - previous_score < MIN_IMPROVEMENT * (target_score - previous_score):
            num_words = math.ceil(1.5 * num_words)
            hot_keys = find_hot_keys(
                _build_postings(vectors, num_words), ["word"], film_count
            )
        num_champions = min(2 * num_champions, film_count)
        previous_score = score


def _backfill_matches(
    matches: DataFrame, vectors: DataFrame, num_champions: int, scorer: _CosineScorer
) -> DataFrame:
    """Search again for films with fewer than `k` matches, using all their words and champions from the full index."""
    is_incomplete = F.size("others") < scorer.k
    incomplete = materialize(matches.filter(is_incomplete), "short_matches")
    if incomplete.isEmpty():
        return matches
    queries = _build_postings(
        materialize(
            lookup_join(vectors, incomplete.select("id"), ["id"], ["id"], how="semi"),
            "asking",
        )
    )
    query_words = materialize(queries.select("word").distinct(), "wanted_words")
    candidates = lookup_join(
        _build_postings(vectors).select("id", "word", "prominence"),
        query_words,
        ["word"],
        ["id"],
        how="semi",
    )
    champions = _top_postings(candidates, ["word"], num_champions).join(
        queries.select("id", "word"), ["id", "word"], "anti"
    )
    champions = lookup_join(
        vectors, materialize(champions, "champions"), ["id"], ["id"]
    )
    postings = queries.withColumn("asks", F.lit(True)).unionByName(
        champions.withColumn("asks", F.lit(False))
    )
    new_matches = _search_postings(
        postings, find_hot_keys(queries, ["word"]), num_champions, scorer
    )
    return materialize(
        matches.filter(~is_incomplete).unionByName(
            _top_matches(incomplete.unionByName(new_matches), scorer)
        ),
        "matches",
    )


def find_similar_plots(films: DataFrame, k: int = 5) -> DataFrame:
    """Return rows (id, place, similar_id, similarity): per film, `k` films with similar overviews, most similar first.

    Words are lower-cased runs of letters, and a word that occurs in every overview has zero weight. A film gets
    fewer than `k` rows only if fewer than `k` films share a word of nonzero weight with it.
    """
    ship_package(films.sparkSession)
    min_champions = max(FIRST_CHAMPIONS, k + 1)
    with freeing_shuffles(films.sparkSession), scratch_scope() as keep:
        vectors, scorer = _build_plot_vectors(films, k)
        num_champions, num_words, hot_keys = _tune_search(
            vectors, min_champions, scorer
        )
        candidates = _search_postings(
            _build_postings(vectors, num_words).withColumn("asks", F.lit(True)),
            hot_keys,
            num_champions,
            scorer,
        )
        matches = keep(
            _backfill_matches(
                materialize(_top_matches(candidates, scorer), "matches"),
                vectors,
                min_champions,
                scorer,
            )
        )
    ranked = matches.select(
        "id", "cosines", F.posexplode("others").alias("rank", "similar_id")
    )
    rank = F.col("rank") + 1
    similarity = F.get("cosines", "rank")
    return ranked.select(
        "id", rank.alias("place"), "similar_id", similarity.alias("similarity")
    )
