"""Session helpers."""

from cdrlake.session import object_store_conf


def test_object_store_conf_global_and_per_bucket():
    # Made-up endpoint and keys for the test.
    conf = object_store_conf("http://store:9000", "key", "secret", ssl=False)
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert conf["spark.hadoop.fs.s3a.access.key"] == "key"
    scoped = object_store_conf("https://s3.example", bucket="lake")
    assert set(scoped) == {"spark.hadoop.fs.s3a.bucket.lake.endpoint",
                           "spark.hadoop.fs.s3a.bucket.lake.path.style.access",
                           "spark.hadoop.fs.s3a.bucket.lake.connection.ssl.enabled"}
