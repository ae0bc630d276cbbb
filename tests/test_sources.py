from telemark.operators.quality import mistyped_counter_values
from telemark.sources.tables import report_lines, spread


def test_a_coarse_scan_is_spread_over_all_shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        # As many splits as task slots may still be a few large row groups.
        rows = spread(spark.range(0, 900, 1, 5), "id")
        assert rows.rdd.getNumPartitions() == 9
        assert max(rows.rdd.glom().map(len).collect()) < 180
        assert spread(spark.range(0, 900, 1, 12), "id").rdd.getNumPartitions() == 12
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_counter_values_are_checked_in_as_many_tasks_as_shuffles_have(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        spark.range(0, 90, 1, 5).selectExpr("id AS seq", "'{}' AS value").write.parquet(scratch + "/report_lines.parquet")
        lines = report_lines(spark, scratch)
        assert lines.rdd.getNumPartitions() == 9
        assert mistyped_counter_values(lines).collect() == []
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
