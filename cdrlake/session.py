"""Session settings and the shared work folder.

Jobs that write intermediate or final tables need a folder every executor can
reach.  The cluster names it in ``spark.checkpoint.dir``; we read it from the
session and only fall back to a private temporary folder in local mode, where
the driver and the executors share one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a data team would put in spark-defaults for these jobs: adaptive
# execution re-plans joins and coalesces partitions at run time, and splits
# skewed join partitions (one business account holds a tenth of all calls).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Iterative operators checkpoint every round: let Spark delete checkpoint
    # files once their DataFrames are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (per-customer pairs, per-series values) can be large:
    # keep it in RocksDB and checkpoint only the changes of each batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "cdrlake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The SparkContext, or None on a session without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def _is_local(spark: SparkSession) -> bool:
    sc = _context(spark)
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode, a private
    temporary folder is created and registered; on a cluster a missing
    setting is an error, since a machine-local folder would not be shared.
    """
    sc = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc is not None:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for "
                "checkpoints and intermediate tables")
        root = tempfile.mkdtemp(prefix="cdrlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    root = checkpoint_root(spark)
    return f"{root}/cdrlake/{purpose}/{uuid.uuid4().hex}"


def object_store_conf(endpoint: str, access_key: str | None = None,
                      secret_key: str | None = None, path_style: bool = True,
                      ssl: bool = True, bucket: str | None = None) -> dict[str, str]:
    """Session settings for an S3-compatible store reached through ``s3a://``.

    Pass the result as ``build_session(extra=...)`` (or to spark-submit as
    ``--conf``).  With ``bucket``, the settings apply to that bucket only.
    Keys are taken from the arguments; leave them out to use the cluster's
    own credential providers.
    """
    prefix = f"spark.hadoop.fs.s3a.bucket.{bucket}." if bucket else "spark.hadoop.fs.s3a."
    conf = {
        prefix + "endpoint": endpoint,
        prefix + "path.style.access": str(path_style).lower(),
        prefix + "connection.ssl.enabled": str(ssl).lower(),
    }
    if access_key is not None and secret_key is not None:
        conf[prefix + "access.key"] = access_key
        conf[prefix + "secret.key"] = secret_key
        conf[prefix + "aws.credentials.provider"] = \
            "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"
    return conf
