"""Session construction and shared storage locations.

Jobs that store tables (loads, reports, stream sinks, incremental merges)
write below one shared folder.  On a cluster that folder is the one named by
``spark.checkpoint.dir``, which every executor can reach; ``casebook.output.dir``
overrides it.  A machine-local fallback is only taken in local mode.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "casebook.output.dir"


def build_session(
    master: str | None = None,
    app_name: str = "casebook",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the settings these jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions and turns joins against small measured sides into broadcasts at
    runtime.  Session time is UTC so that any time-zone dependent expression
    agrees with the stored instants; the jobs themselves compute UTC offsets
    explicitly wherever a contract names UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and stream checkpoints.

    Order: ``casebook.output.dir``, then ``spark.checkpoint.dir`` (or a
    checkpoint folder set on the context).  When none is set and the session
    runs in local mode, a fresh scratch folder is created and registered as the
    checkpoint folder; on a cluster an unset location is an error, because a
    machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can "
            "reach, or set casebook.output.dir"
        )
    scratch = tempfile.mkdtemp(prefix="casebook-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir().rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``output_path(spark, "loads", "ledger")``."""
    return "/".join([shared_dir(spark), "casebook", *parts])
