"""Customer analytics. The source reports identify customers by name only."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import normalize_text
from tillhouse.operators.columns import with_columns_computed_once
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.partitioning import repartition_if_small
from tillhouse.operators.sales import (
    count_and_revenue_aggs,
    filter_dated_sales,
    with_amounts,
)
from tillhouse.storage.scratch import materialize

WALK_IN_CUSTOMER = "CLIENTE PADRAO"
CUSTOMER_KEY = ["filial", "customer"]
_DIGEST_LENGTH = 64


def filter_named_customer_sales(sales: DataFrame) -> DataFrame:
    """Add the normalized name as ``customer`` and drop sales to unnamed or walk-in customers."""
    return with_columns_computed_once(
        sales, {"customer": normalize_text("cliente")}
    ).filter(~F.col("customer").isin("", WALK_IN_CUSTOMER))


def compute_customer_rfm(sales: DataFrame) -> DataFrame:
    """Compute recency, frequency, monetary value (RFM) and main seller per branch and named customer."""
    purchases = filter_dated_sales(filter_named_customer_sales(sales))
    latest_sale_date = purchases.agg(F.max("sale_date")).scalar()
    return (
        with_amounts(purchases, "valor_total")
        .groupBy(CUSTOMER_KEY)
        .agg(
            *count_and_revenue_aggs(),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            F.mode("vendedor", deterministic=True).alias("main_seller"),
        )
        .withColumn("recency_days", F.datediff(latest_sale_date, "last_date"))
        .select(
            *CUSTOMER_KEY,
            "n_sales",
            "revenue",
            "first_date",
            "last_date",
            "recency_days",
            "main_seller",
        )
    )


def estimate_distinct_customers(
    sales: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct customer counts over a cube of branch and month.

    One HyperLogLog sketch is built per branch and month, then merged for the subtotals and grand
    total. At 14 bits the standard error is 0.8%.
    """
    return (
        filter_dated_sales(filter_named_customer_sales(sales))
        .groupBy("filial", "sale_month")
        .agg(
            F.count("*").alias("n_sales"),
            F.hll_sketch_agg("customer", precision_bits).alias("sketch"),
        )
        .cube("filial", "sale_month")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
    )


def _single_edit_edges(names: DataFrame) -> DataFrame:
    """Return edges between ``id`` values that connect all of a branch's names at edit distance 1.

    Each name is indexed by itself and by every single-character deletion variant. Names that
    produce the same variant by deleting the same position differ by one substitution, and a name
    equal to the variant is one deletion from all of them. Each group is linked to a single hub
    rather than pairwise, and its size is bounded by the alphabet size times the name length.
    """
    name, delete_pos = F.col("customer"), F.col("cut")
    variant = F.concat(F.left(name, delete_pos - 1), F.substr(name, delete_pos + 1))
    # Hash long variants, otherwise shuffle size would be quadratic in the name length.
    is_short = F.octet_length("variant") < _DIGEST_LENGTH
    variant_key = F.when(is_short, F.col("variant")).otherwise(F.sha2("variant", 256))
    variant_index = (
        repartition_if_small(names)
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length(name))))
        .withColumn("variant", variant)
        .select("id", "cut", "filial", variant_key.alias("variant"))
        .withColumn("sort_key", F.xxhash64("filial", "variant"))
    )
    variant_window = Window.partitionBy("sort_key", "filial", "variant").orderBy(
        delete_pos
    )
    exact_match_id = F.min(F.when(delete_pos == 0, F.col("id"))).over(variant_window)
    substitution_hub_id = F.min("id").over(variant_window.rangeBetween(0, 0))
    return variant_index.select(
        "id", F.coalesce(exact_match_id, substitution_hub_id).alias("hub")
    ).filter("id != hub")


def cluster_customer_names(sales: DataFrame) -> DataFrame:
    """Cluster each branch's customer names by chains of single edits, with the most frequent as canonical."""
    name_counts = (
        filter_named_customer_sales(sales)
        .groupBy(CUSTOMER_KEY)
        .agg(F.count("*").alias("n_sales"))
    )
    names = materialize(name_counts.withColumn("id", F.monotonically_increasing_id()))
    components = connected_components(_single_edit_edges(names)).withColumnRenamed(
        "node", "id"
    )
    members = names.join(components, "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )
    clusters = members.groupBy("root").agg(
        F.min(F.struct(-F.col("n_sales"), "customer"))["customer"].alias(
            "canonical_name"
        ),
        F.count("*").alias("cluster_size"),
    )
    return join_null_safe(members, clusters, ["root"]).select(
        *name_counts.columns, "canonical_name", "cluster_size"
    )


def segment_customers(
    sales: DataFrame, n_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Segment customers across all branches using k-means on standardized, log-transformed RFM features."""
    feature_columns = ["recency_days", "n_sales", "revenue"]
    customers = materialize(
        compute_customer_rfm(sales).select(*CUSTOMER_KEY, *feature_columns)
    )
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in feature_columns
    ]
    n_customers, means, stddevs = customers.agg(
        F.count("*"),
        F.array(*map(F.mean, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    if not n_customers:
        return customers.withColumn("segment", F.lit(0))
    scaled_features = F.array(
        *(
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in zip(log_features, means, stddevs)
        )
    )
    customer_features = customers.withColumn(
        "features", array_to_vector(scaled_features)
    )
    # maxIter is effectively unlimited, so training stops only at the convergence tolerance.
    model = KMeans(
        k=n_segments, seed=seed, maxIter=2**31 - 1, tol=0.01, predictionCol="segment"
    ).fit(customer_features)
    return model.transform(customer_features).drop("features")
