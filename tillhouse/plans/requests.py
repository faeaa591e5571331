"""Derive the branches and files requested by refresh runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS
from tillhouse.functions.branches import branch_list, branch_slug
from tillhouse.functions.keys import dated_key, master_key


def explode_run_branches(runs: DataFrame) -> DataFrame:
    """Explode ``perfis`` into one row per run and item, with ``item_no``, ``perfil`` (name) and ``filial`` (slug)."""
    exploded = runs.select(
        "*", F.posexplode(branch_list("perfis")).alias("item_no", "perfil")
    )
    return exploded.withColumn("filial", branch_slug("perfil")).drop("perfis")


def parse_branch_list(spark: SparkSession, branch_names: str) -> DataFrame:
    """Parse a comma-separated branch list into distinct slugs. An empty list yields the default branch."""
    return (
        explode_run_branches(
            spark.range(1, numPartitions=1).select(F.lit(branch_names).alias("perfis"))
        )
        .select("filial")
        .distinct()
    )


def get_requested_files(runs: DataFrame) -> DataFrame:
    """Return one row per requested feed, branch and batch date, with ``n_runs`` and each layer's object key."""
    branch = F.col("filial")
    batch_date = F.col("batch_date")
    feed_keys = [
        F.struct(
            F.lit(feed.name).alias("feed"),
            dated_key(feed, branch, batch_date).alias("bronze_key"),
            dated_key(feed, branch, batch_date, "parquet").alias("silver_key"),
            master_key(feed, branch).alias("gold_key"),
        )
        for feed in FEEDS
    ]
    return (
        explode_run_branches(runs)
        .groupBy("filial", F.to_date("started_at").alias("batch_date"))
        .agg(F.count_distinct("run_id").alias("n_runs"))
        .select("*", F.inline(F.array(feed_keys)))
    )
