"""The shared working folder comes from the session's setting; each run gets its own folder."""

from tillroll.session import run_dir, shared_dir


def test_shared_folder_is_read_from_the_session(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_dir(spark).rstrip("/") == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_each_run_gets_a_new_folder(spark):
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    assert first.startswith(shared_dir(spark).rstrip("/")) and second.startswith(shared_dir(spark).rstrip("/"))
    spark.range(3).write.parquet(first)
    assert spark.read.parquet(first).count() == 3
