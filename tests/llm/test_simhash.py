import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from filmstrata.llm.pigeonring import Pigeonring
from filmstrata.llm.queries import simhash_components
from filmstrata.llm.simhash import drop_near_duplicates, group_near_duplicates, simhash
from filmstrata.llm.tables import read_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    lower_ascii,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows


def compute_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bits = "".join(f"{value:064b}" for value in hashes)
    return sum(
        1 << 63 - bit for bit in range(64) if 2 * bits[bit::64].count("1") > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance=2):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def cluster_brute_force(rows):
    doc_fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    ids_by_component = {}
    for doc_id, fingerprint in doc_fingerprints:
        ids_by_component.setdefault(components[fingerprint], []).append(doc_id)
    component_stats = {
        key: (min(set(members) - {None}, default=None), len(members))
        for key, members in ids_by_component.items()
    }
    return [
        (doc_id, fingerprint, *component_stats[components[fingerprint]])
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_probes_and_chain_filter_have_no_false_negatives(distance):
    ring = Pigeonring(distance)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(distance + 1)
        for bits in combinations(range(64), count)
    ]
    differences = np.array(flip_masks, np.uint64)
    matched = set()
    for start, mask in ring.probes:
        candidates = differences[differences & np.uint64(mask) == 0]
        matched.update(
            candidates[
                ring.viable(candidates, np.full(len(candidates), start, np.uint64))
            ].tolist()
        )
    assert matched == set(flip_masks)


def test_chains_over_threshold_are_pruned_before_verification():
    differences = np.array([1 << 24, 3 << 24, 1 << 16, 255 << 56], np.uint64)
    assert Pigeonring(2).viable(differences, np.zeros(4, np.uint64)).tolist() == [0, 3]


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(60)]
    perturbed = {
        centre ^ sum(1 << bit for bit in rng.sample(range(63), n))
        for centre in centres
        for n in range(5)
    }
    fingerprints = perturbed | {-(2**63) + low_bits for low_bits in range(512)}
    edges = collect_sorted_rows(
        Pigeonring(2)
        .links(frame(spark, "fingerprint long", [(value,) for value in fingerprints]))
        .distinct()
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert len(edges) < len(find_near_duplicate_pairs(fingerprints)) / 4


def test_groups_match_brute_force_on_edge_cases(spark, either_path):
    original = generate_text(1, 1500)
    texts = [f"{original} {generate_text(seed, seed % 9)}" for seed in range(40)] + [
        "One two",
        "one  TWO",
        generate_text(2, 120_000),
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        *[(5, texts[5])] * 9,
        (None, original),
        (None, "only without an id"),
    ]
    grouped_rows = group_near_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, rows), "fingerprint", "root", "key_id"
        )
    ).collect()
    actual = [
        (doc_id, fingerprint % 2**64, *rest)
        for doc_id, fingerprint, *rest in grouped_rows
    ]
    assert sort_rows(actual) == sort_rows(cluster_brute_force(rows))


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    docs_df = make_documents_df(spark, [(1, "é b c")])
    assert collect_sorted_rows(
        docs_df.select(simhash("text") == F.xxhash64("text"))
    ) == [(True,)]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (7, "a b c"),
        (3, "A b c"),
        (3, "A b c"),
        (None, "a b c"),
        (9, None),
        (8, ""),
        (None, "x y"),
        (None, "x y"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "place", "key_id", "root"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df) == [
        (*row, *["clash"] * 4) for row in [(None, "x y"), (3, "A b c"), (8, "")]
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, data_dir):
    expected = cluster_brute_force(
        collect_sorted_rows(read_documents(spark, data_dir), "doc_id", "text")
    )
    assert collect_sorted_rows(simhash_components(spark, data_dir)) == [
        (row[0], f"{row[1]:016x}", *row[2:]) for row in expected
    ]
