"""Build a SparkSession with the library's recommended settings.

Any classic (non-Connect) session also works, provided adaptive query execution stays enabled:
the library relies on it to split partitions skewed by a hot key or a large table.
"""

import io
import threading
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from quayside.sources.scratch import new_folder

_ARCHIVE_NAME = "quayside-library.zip"
_ship_lock = threading.Lock()

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join for lines and headers when header partitions are small, avoiding a sort.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    # By default, Spark launches one file listing task per path, up to 10,000.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One import exceeds the default cache size of 100, so each batch would recompile every plan.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, which casting many columns would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "quayside", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and shared directory come from the Spark configuration."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=SETTINGS | dict(settings or {})).getOrCreate()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors so Python workers can import it without installing it."""
    package_dir = Path(__file__).parent
    submitted_as_archive = not package_dir.is_dir()
    with _ship_lock:
        already_shipped = any(
            uri.endswith(_ARCHIVE_NAME) for uri in spark.sparkContext.listFiles
        )
        if not already_shipped and not submitted_as_archive:
            staging_dir = new_folder(spark, "code")
            spark.sparkContext.addPyFile(
                staging_dir.write_file(_ARCHIVE_NAME, _zip_package(package_dir))
            )
            staging_dir.remove_on_exit()


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()
