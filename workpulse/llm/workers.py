"""Makes this package importable in the session's Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import workpulse

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> SparkSession:
    """Send the package to the workers, once for each application; return the session."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        root = Path(workpulse.__file__).parent
        archive = os.path.join(tempfile.mkdtemp(prefix="workpulse-package-"), "workpulse.zip")
        with zipfile.ZipFile(archive, "w") as out:
            for file in sorted(root.rglob("*.py")):
                out.write(file, file.relative_to(root.parent))
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
    return spark
