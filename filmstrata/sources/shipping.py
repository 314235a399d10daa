"""Makes the library's Python functions available inside Spark tasks."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from filmstrata.sources.folders import write_bytes
from filmstrata.sources.scratch import scratch_folder

_applications_with_package: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to the executors once per application, so it does not have to be installed there."""
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_package:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    folder = scratch_folder(spark, "package")
    path = f"{folder}/{Path(folder).name}.zip"
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _applications_with_package.add(sc.applicationId)
