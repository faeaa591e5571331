"""Tests for value counts over gold tables."""

from collections import Counter

from tests.support.frames import row_multiset, make_df
from tillhouse.analytics.values import value_counts


def test_partitions_scale_with_value_count_and_skewed_branch_counts_are_exact(spark):
    rows = [
        ("head" if n % 10 else None, n // 2, "Pix" if n % 3 else None)
        for n in range(2000)
    ]
    gold = make_df(
        spark, "filial string, n_venda bigint, `forma.pgto` string", rows
    ).coalesce(1)
    columns = ("filial", "text"), ("n_venda", "number"), ("forma.pgto", "text")
    expected = Counter(
        (row[0], *column, str(value))
        for row in rows
        for column, value in zip(columns, row)
        if value is not None
    )

    counts = value_counts(gold, values_per_task=300)

    assert row_multiset(counts) == row_multiset(
        (*key, n_rows) for key, n_rows in expected.items()
    )
    assert counts.rdd.getNumPartitions() == 20
    assert value_counts(gold.limit(0)).isEmpty()
