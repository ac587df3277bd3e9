"""SparkSession helpers and the default configuration that the jobs rely on."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Tables can be heavily skewed towards one partner, order or entry. Split skewed join partitions
    # even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Postings can arrive arbitrarily late, so streaming state never expires and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # A period close or streaming job runs hundreds of stages; enlarge the codegen cache to avoid evictions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def apply_defaults(spark: SparkSession) -> None:
    """Apply runtime defaults for options that are not already set. None of them affects query results."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_stateful_session(spark: SparkSession) -> SparkSession:
    """Return `spark` if it is configured for stateful streaming, otherwise a configured clone.

    The caller's session is not modified. Streaming keeps one state store per shuffle partition and never coalesces
    them, so local mode defaults to one partition per core instead of Spark's 200.
    """
    defaults = dict(RUNTIME_DEFAULTS)
    if is_single_machine(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return clone_session(spark, missing_settings) if missing_settings else spark


def create_low_memory_session(spark: SparkSession) -> SparkSession:
    """Clone the session with low-memory settings for long jobs whose steps read the output of earlier steps.

    Spark estimates table size from file size, but a compressed id column can be 100 times larger in memory.
    The clone therefore applies the caller's broadcast threshold only to AQE's runtime shuffle statistics.
    It also retains shorter plan descriptions for completed queries, and cleans up each step's shuffle files.
    """
    static_key = "spark.sql.autoBroadcastJoinThreshold"
    aqe_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    settings = {
        static_key: "-1",
        aqe_key: spark.conf.get(aqe_key, None) or spark.conf.get(static_key),
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return clone_session(spark, settings)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a new session with the configuration of `spark` and the given overrides."""
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(overrides)
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def build_session(
    app_name: str = "ledgerspark", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource configuration come from the cluster or `settings`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark
