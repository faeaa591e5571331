from tillhouse.llm.rows import sample_per_label


def test_downsamples_frequent_labels_and_keeps_thousands_of_rare_labels(spark):
    label_expr = "CASE WHEN id < 3000 THEN string(id) WHEN id < 23000 THEN 'frequent' END AS label"
    sample_df = sample_per_label(
        spark.range(24_000).selectExpr("id", label_expr), "label", "id", per_label=500
    )
    counts = dict(sample_df.groupBy("label").count().collect())
    assert 400 < counts.pop("frequent") < 600
    assert counts == dict.fromkeys(map(str, range(3_000)), 1)
