import random

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import DOCS, make_documents, random_words
from tests.support.frames import row_multiset, make_df, get_executed_plan, read_rows
from tillhouse.llm import queries
from tillhouse.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
    substring_edit_distance,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = "Which river, of the 3 named, flows north?"


def reference_edit_distance(item: list, text: list) -> int:
    """Return the minimum edit distance from ``item`` to any substring of ``text``, using dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=100),
)
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert substring_edit_distance(item, text) == reference_edit_distance(item, text)


def test_fuzzy_matching_meets_target_recall_without_false_positives(spark):
    rng = random.Random(0)
    items = [random_words(rng, size) for size in (5, 8, 15, 15, 24, 39, 60, 64, 150)]
    texts, expected = [], set()
    for doc_id in range(900):
        item = items[item_id := doc_id % len(items)]
        mutated = list(item)
        for _ in range(
            rng.choice([1, len(item) // 5, len(item) // 5, len(item) // 3 + 1])
        ):
            pos = rng.randrange(len(mutated))
            mutated[pos : pos + 1] = rng.choice(
                [[], ["other"], ["other", mutated[pos]]]
            )
        texts.append(
            random_words(rng, rng.randrange(9))
            + mutated
            + random_words(rng, rng.randrange(9))
        )
        if (distance := reference_edit_distance(item, texts[-1])) <= len(item) // 5:
            expected.add((doc_id, item_id, len(item), distance))

    benchmark = make_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    actual = set(
        find_contamination(
            make_documents(spark, map(" ".join, texts)), benchmark
        ).collect()
    )
    assert actual <= expected and len(actual) >= 0.99 * len(expected) > 600


def test_matching_ignores_case_and_formatting_and_scans_long_texts_fully(spark):
    texts = [
        None,
        "",
        "which river of the",
        "3 named flows north",
        "WHICH!! RIVER## of\nthe 3 named flows NORTH",
        " ".join(random_words(random.Random(1), 300_000)) + f" {QUESTION}",
        f"{QUESTION} " * 500,
        "too short",
    ]
    items = [
        (7, QUESTION),
        (7, QUESTION),
        (None, QUESTION.upper()),
        (8, None),
        (9, "too short"),
    ]
    matches_df = find_contamination(
        make_documents(spark, texts),
        make_df(spark, BENCHMARK_SCHEMA, items),
        MatchSettings(block_bytes=50),
    )
    assert row_multiset(matches_df) == row_multiset(
        (doc_id, item_id, 8, 0) for doc_id in (4, 5, 6) for item_id in (7, None)
    )
    assert "Exchange" not in get_executed_plan(matches_df)


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_input(spark):
    clean_rows = [(2, "calm", "x"), (2, "calm", "x"), (3, None, None)]
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(0, QUESTION)])
    docs = make_df(
        spark,
        f"{DOCS}, item_id string",
        [(1, QUESTION, "x"), (1, QUESTION, "x"), *clean_rows],
    )
    assert row_multiset(drop_contaminated(docs, benchmark)) == row_multiset(clean_rows)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 5
    assert drop_contaminated(docs.limit(0), benchmark).isEmpty()


def test_benchmark_leaks_match_substring_search_on_sample_data(spark, samples):
    docs, items = (
        read_rows(samples / "sf0.01", name) for name in ("documents", "benchmark")
    )
    expected = [
        (d["doc_id"], i["item_id"])
        for d in docs
        for i in items
        if i["text"].lower() in d["text"].lower()
    ]
    assert row_multiset(
        queries.benchmark_leaks(spark, str(samples / "sf0.01")).select(
            "doc_id", "item_id"
        )
    ) == row_multiset(expected)
