"""Spark session settings for warehouse jobs and shared work folders.

Jobs that store intermediate tables (the daily snapshot by range, the customer
merge, the streaming payment fact) write under the folder the cluster names in
spark.checkpoint.dir, which must be shared storage on a cluster.  Only when the
setting is absent in a local run or a test is a fresh local folder created.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every warehouse job relies on: adaptive execution (partition
# coalescing, skew-join splitting, broadcast switching at run time), and UTC as
# the session zone so nothing depends on the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the URI it was set to.

    A session whose tasks all run on this machine may leave it unset and gets a
    fresh local folder; on a cluster an unset folder is an error, because every
    executor would write to its own disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="lendlake-")
        spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A folder for one job's stored state under the shared folder."""
    return os.path.join(shared_dir(spark), name, run_id or uuid.uuid4().hex)
