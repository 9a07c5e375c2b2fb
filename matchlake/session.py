"""Helpers for creating Spark sessions and running independent jobs concurrently in one session."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

# These settings don't affect results, so the library also works in a session created without them.
SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Input arrives as many small files. Spark's default 4 MB open cost would limit each task to 32 files.
    "spark.sql.files.openCostInBytes": str(256 * 2**10),
    # Size the codegen cache for the several hundred classes that a rebuild generates and iterations reuse.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression doubles the number of JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(name: str = "matchlake") -> SparkSession:
    """Return the active session or create one. Master, resources and the shared folder come from ``spark-submit``."""
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(name).config(map=SPARK_CONF).getOrCreate()
    )


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``conf_overrides``, without affecting concurrent jobs."""
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **conf_overrides,
    }.items() - new_session.conf.getAll.items():
        # Spark rejects changes to application-level settings, which both sessions already share.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent jobs concurrently so that one job's straggler tasks don't leave the cluster idle.

    Waits for all jobs, then returns their results in submission order or raises the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
