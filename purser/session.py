"""SparkSession setup for the CLI and state store configuration for streaming queries."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The streaming jobs never evict keys, so their state is unbounded and should be stored on disk.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    name: str = "purser", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the Spark UI disabled, unless `settings` enables it."""
    conf = {"spark.ui.enabled": "false", **(settings or {})}
    return SparkSession.builder.appName(name).config(map=conf).getOrCreate()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this block, unless configured otherwise.

    A streaming query copies the session config at startup, so it is safe to restore it on exit.
    """
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
