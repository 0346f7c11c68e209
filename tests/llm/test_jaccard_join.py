import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
    with_copies,
)
from tests.support import collect_tuples
from vereda.llm.jaccard_join import (
    deduplicate_similar,
    count_links,
    find_similar_pairs,
    find_similarity_components,
)
from vereda.llm.parcels import ShuffleConfig
from vereda.llm.skip_index import probe_cells

FINE_GRAINED_OPTIONS = {
    "grain": ShuffleConfig(block_bytes=3000, bucket_bytes=8000),
    "per_part": 48,
}
RELAY_OPTIONS = {"grain": ShuffleConfig(block_bytes=3000, bucket_bytes=8000, fan_out=3)}


def expected_classes(texts, width, threshold):
    shingle_sets = {
        doc_id: brute_force.shingles(text, width) for doc_id, text in enumerate(texts)
    }
    component_ids = brute_force.components(
        shingle_sets, brute_force.links(shingle_sets, threshold)
    )
    return {
        doc_id: (len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    }


def test_skip_index_returns_exactly_the_pairs_passing_positional_filter():
    rng = random.Random(1)
    sizes = [rng.randint(20, 30) for _ in range(300)]
    entries = [
        {
            "cell": set_id % 3,
            "name": set_id,
            "size": size,
            "rest": size - rng.randint(0, 6),
            "is_probe": set_id % 2 == 0,
        }
        for set_id, size in enumerate(sizes)
    ]
    expected = {
        tuple(sorted((probe["name"], entry["name"])))
        for probe in entries[::2]
        for entry in entries[1::2]
        if probe["cell"] == entry["cell"]
        and entry["size"] <= probe["size"]
        and 9 * min(probe["rest"], entry["rest"]) >= 4 * (probe["size"] + entry["size"])
    }
    actual = pa.Table.from_batches(
        probe_cells(pa.Table.from_pylist(entries), Fraction(4, 5))
    ).to_pylist()
    assert {(pair["a"], pair["b"]) for pair in actual} == expected


@pytest.mark.parametrize(
    ("width", "threshold", "tuning"),
    [
        (4, 0.85, {}),
        (5, 0.8, FINE_GRAINED_OPTIONS),
        (1, 0.5, FINE_GRAINED_OPTIONS),
        (2, 1, {}),
        (4, 0.85, RELAY_OPTIONS),
    ],
)
def test_components_match_brute_force(spark, width, threshold, tuning):
    texts = with_copies(seed=width)
    components_df = find_similarity_components(
        documents(spark, texts), width, threshold, **tuning
    )
    assert collect_by_doc_id(
        components_df, "n_shingles", "component_id"
    ) == expected_classes(texts, width, threshold)


@pytest.mark.parametrize(
    ("width", "threshold", "tuning"),
    [(4, 0.85, {}), (3, 0.7, {**FINE_GRAINED_OPTIONS, "per_part": 4})],
)
def test_similar_pairs_match_brute_force(spark, width, threshold, tuning):
    texts = with_copies(seed=10 + width)
    shingle_sets = {
        doc_id: brute_force.shingles(text, width) for doc_id, text in enumerate(texts)
    }
    links = brute_force.links(shingle_sets, threshold)
    set_ids = brute_force.components(
        shingle_sets, [pair for pair, similarity in links.items() if similarity == 1]
    )

    pairs = find_similar_pairs(documents(spark, texts), width, threshold, **tuning)
    assert collect_by_doc_id(pairs.members, "set_id") == set_ids
    assert collect_tuples(pairs.links) == sorted(
        (a, b, links[a, b]) for a, b in links if (set_ids[a], set_ids[b]) == (a, b)
    )
    degrees = Counter(doc_id for pair in links for doc_id in pair)
    assert collect_by_doc_id(count_links(pairs), "n_links") == {
        doc_id: degrees[doc_id] for doc_id in shingle_sets
    }


def test_handles_threshold_boundary_transitive_chains_and_long_texts(spark):
    rng = random.Random(3)
    terms = [f"w{number}" for number in range(400)]
    at_threshold = [terms[:20], terms[:17]]
    below_threshold = [terms[30:49], terms[30:46]]
    chain = [terms[start : start + 40] for start in range(100, 220, 3)]
    long_text = prose(rng, 200_000)
    texts = [
        *map(" ".join, at_threshold + below_threshold + chain),
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    component_ids = collect_by_doc_id(
        find_similarity_components(documents(spark, texts), 1, 0.85), "component_id"
    )
    assert [component_ids[doc_id] for doc_id in range(len(texts))] == [
        0,
        0,
        2,
        3,
        *[4] * 40,
        44,
        44,
    ]


def test_deduplicate_keeps_one_row_per_component_and_preserves_columns(spark):
    texts = ["a b", "A b", "a b", None, "", "a b", "c"]
    ids = [5, 3, 3, 1, 2, None, 9]
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated_df = deduplicate_similar(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (9,),
        (None,),
    ]


def test_deduplicate_keeps_dissimilar_texts_with_same_id(spark, as_if_large):
    docs_df = documents(
        spark, ["c d", "a b", "a b", "e f", "e f", None, None], [1, 1, 3, 2, 3, 4, 4]
    )
    assert collect_tuples(deduplicate_similar(docs_df), "doc_id", "text") == [
        (1, "a b"),
        (1, "c d"),
        (2, "e f"),
        (4, None),
    ]


def test_rows_with_duplicate_ids_are_clustered_by_text(spark):
    texts = with_copies(seed=7, originals=20)
    ids = [row // 4 for row in range(len(texts))]
    expected = [
        (ids[row], size, ids[root])
        for row, (size, root) in expected_classes(texts, 5, 0.8).items()
    ]
    assert collect_tuples(
        find_similarity_components(documents(spark, texts, ids))
    ) == sorted(expected)


def test_deduplicate_avoids_shuffling_texts_with_few_duplicates(spark):
    deduplicated_df = deduplicate_similar(documents(spark, ["a b", "a b", "c d"]))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2]
    assert (
        "hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input(spark):
    assert find_similarity_components(documents(spark, [])).collect() == []


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similarity_components(documents(spark, []), threshold=0)
