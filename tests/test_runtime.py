from shelfrank.runtime import checkpoint_dir, work_dir


def test_checkpoint_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    folder = checkpoint_dir(spark)
    assert configured.rstrip("/").split("/")[-1] in folder


def test_work_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    a, b = work_dir(spark, "t"), work_dir(spark, "t")
    assert a != b
    assert a.startswith(checkpoint_dir(spark)) and b.startswith(checkpoint_dir(spark))
