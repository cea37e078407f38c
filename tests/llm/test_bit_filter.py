from pyspark.sql import functions as F

from ontime.llm.bit_filter import with_possible


def test_no_partner_is_missed(spark):
    df = spark.range(0, 20_000).selectExpr("if(id = 7, NULL, id) AS id", "'t' AS text")
    found = with_possible(df, spark.range(0, 20_000, 10), "id")
    assert found.columns == ["id", "text", "possible"] and found.count() == 20_000
    assert found.where("id % 10 = 0 AND NOT possible").count() == 0
    assert found.where("possible").count() < 2_100


def test_no_keys(spark):
    assert with_possible(spark.range(5), spark.range(0), "id").where("possible").count() == 0


def test_a_saved_result_leaves_no_shuffle_files(spark, scratch):
    import time

    from ontime.llm.durable import saved, written

    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in files.split("\n") if "shuffle_" in f and f.endswith(".data")}

    for save in (saved, lambda df: written(df, "shuffle-test")):
        before = shuffled()
        result = save(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
        until = time.time() + 10  # Spark removes them in the background
        while shuffled() - before and time.time() < until:
            time.sleep(0.1)
        assert not shuffled() - before
        assert result.count() == 7
