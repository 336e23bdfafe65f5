from pyspark.sql import functions as F

from tidewater.llm.staging import stored


def shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, value = shuffle_files(spark), spark.conf.get(setting, None)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    table = stored(counts, "counts")
    assert shuffle_files(spark) <= before and spark.conf.get(setting, None) == value
    assert table.agg(F.sum("count")).first()[0] == 1000
