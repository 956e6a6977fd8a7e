import time

from stratus.llm.storage import stored


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def test_stored_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    table = stored(spark.range(1000).repartition(3, "id"), "numbers")
    end = time.time() + 10
    while shuffle_files(spark) - before and time.time() < end:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert table.count() == 1000
