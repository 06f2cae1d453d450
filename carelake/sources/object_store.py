"""Settings for an S3-compatible object store, taken from the standard AWS environment variables."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Maps environment variables to Hadoop S3A configuration keys.
_ENV_TO_S3A_KEY = {
    "AWS_ENDPOINT_URL": "fs.s3a.endpoint",
    "AWS_REGION": "fs.s3a.endpoint.region",
    "AWS_ACCESS_KEY_ID": "fs.s3a.access.key",
    "AWS_SECRET_ACCESS_KEY": "fs.s3a.secret.key",
    "AWS_SESSION_TOKEN": "fs.s3a.session.token",
}


def object_store_settings(environment: Mapping[str, str]) -> dict[str, str]:
    """Build S3A settings from environment variables.

    A custom endpoint is treated as a self-hosted store: path-style access is enabled, and TLS is used
    unless the endpoint starts with ``http://``.
    """
    settings = {
        key: environment[env_var]
        for env_var, key in _ENV_TO_S3A_KEY.items()
        if environment.get(env_var)
    }
    if endpoint := settings.get("fs.s3a.endpoint"):
        settings["fs.s3a.path.style.access"] = "true"
        settings["fs.s3a.connection.ssl.enabled"] = (
            "false" if endpoint.startswith("http://") else "true"
        )
    return settings


def configure_object_store(spark: SparkSession) -> None:
    """Configure ``s3a://`` access using settings and credentials from the process environment."""
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    for key, value in object_store_settings(os.environ).items():
        hadoop_conf.set(key, value)
