import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import DOCS, make_documents, values_by_doc_id, random_words
from tests.support.frames import row_multiset, make_df, read_rows
from tillhouse.llm import jaccard_join as join_module
from tillhouse.llm import queries, rows
from tillhouse.llm.jaccard_join import JoinSettings, drop_near_duplicates, jaccard_join
from tillhouse.llm.lsh_forest import Forest, Tries


def brute_force_clusters(
    texts, shingle_size: int = 5, threshold: float = 0.8
) -> list[tuple[int, int]]:
    """Return each text's cluster id and link count by comparing all pairs."""
    tokenized = [(text or "").lower().split() for text in texts]
    shingles = [
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    cluster_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if (overlap := len(shingles[a] & shingles[b])) and overlap / (
            len(shingles[a]) + len(shingles[b]) - overlap
        ) >= threshold:
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            if (ids_to_merge := sorted({cluster_ids[a], cluster_ids[b]}))[1:]:
                cluster_ids = [
                    ids_to_merge[0] if cluster_id == ids_to_merge[1] else cluster_id
                    for cluster_id in cluster_ids
                ]
    return list(zip(cluster_ids, link_counts))


def test_clusters_chains_ties_and_edge_cases_match_brute_force_with_small_blocks(spark):
    rng = random.Random(0)
    cluster_words, chain_words, shared_prefix, tie_words, long_doc = (
        random_words(rng, size) for size in (120, 500, 40, 15, 100_000)
    )

    def mutate(words: list[str], n_edits: int) -> list[str]:
        edit_positions = {rng.randrange(len(words)) for _ in range(n_edits)}
        return [
            f"x{rng.random()}" if n in edit_positions else word
            for n, word in enumerate(words)
        ]

    word_lists = [
        *(mutate(cluster_words, rng.randint(0, 3)) for _ in range(200)),
        *(chain_words[start : start + 100] for start in range(0, 400, 8)),
        *(shared_prefix + random_words(rng, rng.randint(1, 60)) for _ in range(100)),
        tie_words[:12],
        tie_words[:14],
        long_doc,
        mutate(long_doc, 50),
        long_doc[:50_000] + chain_words,
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "two words more",
        "a " * 9,
        "a " * 5,
    ]
    texts = [*map(" ".join, word_lists), *edge_cases]
    rng.shuffle(texts)
    docs = make_documents(spark, texts)
    expected = brute_force_clusters(texts)
    for block_texts in (16, 4):
        assert (
            values_by_doc_id(
                jaccard_join(docs, JoinSettings(block_texts=block_texts)),
                "class_id",
                "n_links",
            )
            == expected
        )
    deduplicated_df = drop_near_duplicates(docs, JoinSettings(block_texts=4))
    assert values_by_doc_id(deduplicated_df, "doc_id") == sorted(
        {cluster_id for cluster_id, _ in expected}
    )


@pytest.fixture
def moved(monkeypatch) -> list[int]:
    """Record the number of texts each search shuffles to its tiles."""
    original_tiles = join_module._tiles
    row_counts = []

    def tiles_spy(*args):
        row_counts.append((tiles_df := original_tiles(*args).checkpoint()).count())
        return tiles_df

    monkeypatch.setattr(join_module, "_tiles", tiles_spy)
    return row_counts


def test_counts_links_in_dense_clusters_without_pairwise_comparison(spark, moved):
    first, second = (random_words(random.Random(seed), 150) for seed in range(2))

    def make_cluster(words: list[str], size: int) -> list[str]:
        return [
            " ".join([*words[: n % 150], f"x{n}", *words[n % 150 + 1 :]])
            for n in range(size)
        ]

    # The outlier is too far from the consensus to be counted with the dense cluster, but links to every member.
    outlier = " ".join(first + second[:20])
    texts = [
        *make_cluster(first, 3_000),
        *make_cluster(first, 10),
        outlier,
        *make_cluster(second, 1_000),
        " ".join(first[:100]),
    ]
    actual = values_by_doc_id(
        jaccard_join(make_documents(spark, texts), JoinSettings(block_texts=32)),
        "class_id",
        "n_links",
    )
    assert actual == [(0, 3_010)] * 3_011 + [(3_011, 999)] * 1_000 + [(4_011, 0)]
    assert sum(moved) < 3 * len(texts)


def test_deduplicating_large_cluster_has_bounded_shuffle_volume(spark, moved):
    words = random_words(random.Random(0), 200)
    texts = [
        *(" ".join([*words, f"x{n}"]) for n in range(4_000)),
        " ".join(words[:150]),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, texts), JoinSettings(block_texts=32)
    )
    assert values_by_doc_id(deduplicated_df, "doc_id") == [0, 4_000]
    assert sum(moved) < 5 * len(texts)


def test_similar_documents_match_brute_force_on_sample_data(spark, samples):
    docs = sorted(
        read_rows(samples / "sf0.001", "documents"), key=lambda doc: doc["doc_id"]
    )
    result_df = queries.similar_documents(spark, str(samples / "sf0.001"))
    assert values_by_doc_id(result_df, "class_id", "n_links") == brute_force_clusters(
        [doc["text"] for doc in docs]
    )


def test_keeps_one_id_per_cluster_and_all_columns_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(rows, "BROADCAST_IDS", 0)
    expected = [
        ("a", 1, "p q r s", 0),
        ("a", 1, "p q r s", 0),
        ("c", None, "p q r s", 0),
        ("d", 9, None, 0),
    ]
    docs = make_df(
        spark, f"class_id string, {DOCS}, id int", [*expected, ("b", 4, "s r q p t", 0)]
    )
    assert row_multiset(
        drop_near_duplicates(docs, JoinSettings(shingle_words=1, threshold=0.7))
    ) == row_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents(spark, [])).isEmpty()


def test_recall_matches_predicted_probability_at_each_prefix_depth():
    forest = Forest(trees=4, top_depth=4)
    rng = np.random.default_rng(0)
    n_pairs = 2_000
    elements = rng.integers(1 << 63, size=(n_pairs, 100), dtype=np.uint64)
    offsets = np.arange(n_pairs + 1) * 90
    left, right = (
        forest.labels(part.ravel(), offsets)
        for part in (elements[:, :90], elements[:, 10:])
    )
    for depth in forest.depths:
        matches = Tries(forest, right).sharing_prefix(left, depth)
        assert (
            matches.sum()
            == matches.trace()
            == pytest.approx(forest.chance(0.8, depth) * n_pairs, rel=0.05)
        )


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        Forest.reaching(0.999, threshold=0.1, trees=4)
