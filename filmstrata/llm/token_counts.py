"""Compute token counts for a unigram model without materializing the tokens.

Texts are split into pre-tokens (a word and its leading spaces), whose boundaries no piece crosses. Each task
inserts unseen pre-tokens into a trie. A node stores the Viterbi forward score of its prefix (the log-probability
of the best segmentation) and that segmentation's token count. The dynamic programming step therefore runs once
per shared prefix, and a cached pre-token costs one lookup. Using a task-local trie instead of a corpus-wide one
avoids shuffling every word.
"""

import math
import re
from array import array
from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.columns import utf8, with_struct_fields
from filmstrata.llm.tasks import make_row_udf
from filmstrata.llm.vocabulary import Vocabulary

# Reset the trie once it reaches this many nodes (about 100 MB). Resetting does not affect token counts.
MAX_TRIE_NODES = 600_000
# Longer prefixes are rarely shared, so they are scored but not stored in the trie.
MAX_TRIE_DEPTH = 128

# As in SentencePiece, an out-of-vocabulary character scores this much less than the rarest piece.
UNKNOWN_PENALTY = 10

_PRE_TOKEN_PATTERN = re.compile(r" +[^ ]*")
_COUNTS_SCHEMA = "n_pre_tokens long, n_tokens long"


def unigram_scores(vocabulary: Vocabulary) -> dict[str, float]:
    """Return each piece's log-probability. The integer ranks of a BPE model are converted using Zipf's law."""
    scores = {
        piece: score
        for piece, score in zip(vocabulary.pieces, vocabulary.scores)
        if piece
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    normalizer = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {piece: -math.log(rank * normalizer) for rank, piece in enumerate(scores, 1)}


class ForwardTrie(dict):
    """Cache of token counts by pre-token. A miss is computed from the longest prefix already in the trie."""

    def __init__(self, scores: Mapping[str, float], max_nodes: int = MAX_TRIE_NODES):
        super().__init__()
        self._max_nodes = max_nodes
        self._longest_piece = max(map(len, scores))
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        # Index every suffix of each piece so that the search for longer pieces can stop early.
        self._endings = {
            piece[start:]: -math.inf for piece in scores for start in range(len(piece))
        } | dict(scores)
        self._start_afresh()

    def _start_afresh(self) -> None:
        self.clear()
        self._children: dict[int, int] = {}
        self._scores, self._counts = array("d", [0]), array("q", [0])

    @property
    def node_count(self) -> int:
        """Number of prefixes with a cached forward score, including the empty prefix."""
        return len(self._scores)

    def _forward(
        self, pre_token: str, end: int, prefix_states: Sequence[tuple[float, int]]
    ) -> tuple[float, int]:
        """Compute the best score and token count of `pre_token[:end]` from the preceding `prefix_states`."""
        suffix_scores = self._endings
        last_char = pre_token[end - 1]
        best_score, count, start = -math.inf, 0, end
        if suffix_scores.get(last_char, best_score) == best_score:
            prefix_score, prefix_count = prefix_states[-1]
            best_score = prefix_score + self._unknown_score
            count = prefix_count + len(last_char.encode())
        for prefix_score, prefix_count in reversed(prefix_states):
            start -= 1
            if (score := suffix_scores.get(pre_token[start:end])) is None:
                break
            if (score := score + prefix_score) >= best_score:
                best_score, count = score, prefix_count + 1
        return best_score, count

    def __missing__(self, pre_token: str) -> int:
        if self.node_count >= self._max_nodes:
            self._start_afresh()
        children = self._children
        scores = self._scores
        counts = self._counts
        node = 0
        prefix_states = deque([(0.0, 0)], self._longest_piece)
        for end, character in enumerate(pre_token[:MAX_TRIE_DEPTH], 1):
            edge = node * 0x110001 + ord(character)
            if (node := children.get(edge)) is None:
                node = children[edge] = len(scores)
                score, count = self._forward(pre_token, end, prefix_states)
                scores.append(score)
                counts.append(count)
            prefix_states.append((scores[node], counts[node]))
        for end in range(MAX_TRIE_DEPTH + 1, len(pre_token) + 1):
            prefix_states.append(self._forward(pre_token, end, prefix_states))
        _, count = prefix_states[-1]
        if len(pre_token) <= MAX_TRIE_DEPTH:
            self[pre_token] = count
        return count


def count_tokens(
    docs: DataFrame, scores: Mapping[str, float], max_trie_nodes: int = MAX_TRIE_NODES
) -> DataFrame:
    """Add `n_pre_tokens` and `n_tokens`, the length of the most likely segmentation of each row's `text`.

    `scores` maps pieces to log-probabilities. As in SentencePiece, a space is prepended to each text. An
    out-of-vocabulary character counts as one token per byte. Ties are broken by the longest final piece.

    Null and empty texts have zero tokens, and long texts and words are not truncated. Rows are processed
    independently, so duplicates are preserved. Input columns are kept unless an output column has the same name.
    """
    # Each Python worker deserializes its own copy and keeps populating it across tasks.
    broadcast_trie = docs.sparkSession.sparkContext.broadcast(
        ForwardTrie(scores, max_trie_nodes)
    )

    def count_text_tokens(text: bytes) -> tuple[int, int]:
        pre_tokens = (
            _PRE_TOKEN_PATTERN.findall(" " + text.decode(errors="replace"))
            if text
            else []
        )
        return len(pre_tokens), sum(map(broadcast_trie.value.__getitem__, pre_tokens))

    return with_struct_fields(
        docs,
        make_row_udf(count_text_tokens, _COUNTS_SCHEMA)(utf8("text")),
        _COUNTS_SCHEMA,
    )


def aggregate_token_counts(
    token_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate `count_tokens` output into document, pre-token and token totals. Null keys form their own group."""
    totals = (F.sum(name).alias(name) for name in ("n_pre_tokens", "n_tokens"))
    return token_counts.groupBy(*group_cols).agg(
        F.count("*").alias("n_documents"), *totals
    )
