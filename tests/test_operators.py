import random
from collections import Counter
from contextlib import ExitStack
from itertools import accumulate, combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import model
from tests.support.frames import row_multiset, make_df, get_executed_plan
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.joins import broadcast_if_small, join_null_safe
from tillhouse.operators.running import with_running_totals
from tillhouse.operators.sales import filter_dated_sales
from tillhouse.operators.schemas import conform_to_schema, wider_type
from tillhouse.session import setting
from tillhouse.sources.tables import load
from tillhouse.storage.scratch import get_checkpoint_folder


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast joins and lower AQE thresholds so small inputs get large-scale query plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2kb",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1kb",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2kb",
    }
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(setting(spark, key, value))
        yield


def test_skewed_partition_is_split_when_joining_rows_to_their_aggregate(
    spark, as_if_large
):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "sha1(string(id)) AS load"
    )
    key_counts = df.groupBy("key").count()
    joined = join_null_safe(df.checkpoint(), key_counts, ["key"])

    assert Counter(row["count"] for row in joined.collect()) == {
        10_000: 10_000,
        1: 20_000,
    }
    assert "skew=true" in get_executed_plan(joined)


@pytest.mark.parametrize("n_groups, is_broadcast", [(5, True), (5000, False)])
def test_aggregate_is_broadcast_based_on_measured_size(spark, n_groups, is_broadcast):
    df = spark.range(20_000).select((F.col("id") % n_groups).alias("key"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", 1000):
        joined = join_null_safe(
            df, broadcast_if_small(df.groupBy("key").count()), ["key"]
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined)) == is_broadcast
        assert joined.count() == 20_000


def test_running_totals_continue_across_blocks(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", "a", None]), n, rng.randint(-5, 9))
        for n in range(300)
    ]
    amounts = {"so_far": F.col("x"), "rank": F.lit(1)}
    result = with_running_totals(
        make_df(spark, "g string, n int, x int", rows),
        amounts,
        ["g"],
        ["n"],
        F.expr("n div 7"),
    )

    expected = [
        (*row, sum(x for *_, x in group), len(group), running_total, rank)
        for group in model.group_by_key(rows, lambda row: row[0]).values()
        for rank, (row, running_total) in enumerate(
            zip(group, accumulate(x for *_, x in group)), 1
        )
    ]
    assert row_multiset(result) == row_multiset(expected)


def test_connected_components_handles_long_chains_and_hubs_across_partitions(
    spark, as_if_large
):
    nodes = random.Random(0).sample(range(-3000, 3000), 3000)
    chain = nodes[:2000]
    star = nodes[2000:2990]
    ring = nodes[2990:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring),
    ]

    roots = connected_components(
        make_df(spark, "a bigint, b bigint", [*edges, *edges[:9], (9999, 9999)])
    )

    assert row_multiset(roots) == row_multiset(
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    )


def test_frequent_itemsets_match_brute_force_subset_counts(spark):
    rng = random.Random(0)
    baskets = [sorted(rng.sample(range(-2, 10), rng.randint(1, 8))) for _ in range(80)]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 9)
        for itemset in combinations(basket, size)
    )
    basket_items = make_df(
        spark,
        "basket int, item bigint",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )

    result = {
        tuple(row["items"]): row.n_baskets
        for row in frequent_itemsets(basket_items, 5).collect()
    }

    assert result == {itemset: count for itemset, count in counts.items() if count >= 5}


def test_one_basket_with_every_product_adds_no_multi_item_itemsets(spark):
    basket_items = [(item * 5 + n, item) for item in range(1500) for n in range(4)] + [
        (-1, item) for item in range(1500)
    ]
    result = frequent_itemsets(
        make_df(spark, "basket int, item bigint", basket_items), 5
    )
    assert row_multiset(result.select(F.size("items"), "n_baskets")) == row_multiset(
        [(1, 5)] * 1500
    )


@pytest.mark.parametrize(
    "left, right, wider",
    [
        ("int", "bigint", "bigint"),
        ("bigint", "double", "double"),
        ("void", "date", "date"),
        ("boolean", "double", "string"),
    ],
)
def test_type_widening_is_commutative(left, right, wider):
    assert wider_type(left, right) == wider_type(right, left) == wider


def test_sales_plan_parses_strings_once_and_prunes_columns(spark, samples):
    sales = filter_dated_sales(
        load(spark, str(samples / "sf0.001"), "seller_master"), "valor_total"
    )
    plan = get_executed_plan(
        sales.filter("valor_total > 0 AND filial = '01'")
        .groupBy("sale_date")
        .sum("valor_total")
    )
    assert plan.count("regexp_replace(valor_total") == plan.count("concat_ws") == 1
    assert "EqualTo(filial,01)" in plan
    assert "struct<data_venda:string,valor_total:string,filial:string>" in plan


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_local_mode_uses_configured_checkpoint_dir_or_falls_back_to_temp_dir(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = []
    local_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )

    get_checkpoint_folder(
        SimpleNamespace(
            conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=local_context
        )
    )
    get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=local_context))

    assert checkpoint_dirs == ["hdfs:///shared", *map(str, tmp_path.iterdir())]


def test_doubles_widen_to_strings_without_scientific_notation(spark):
    expected = [
        "7891234567890",
        "10000000",
        "-12345678.5",
        "0.0001",
        "-0.000012",
        "0",
        "100",
        "1" + "0" * 40,
        None,
    ]
    df = make_df(spark, "n double", [(text and float(text),) for text in expected])
    assert [
        row.n for row in conform_to_schema(df, {"n": "string"}).collect()
    ] == expected
