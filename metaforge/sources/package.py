"""Make this package importable in Python workers.

This module imports little, as every worker that runs the package's code loads it.
"""

from __future__ import annotations

import os
import sys
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``metaforge`` importable by Python workers of this SparkContext.

    The package is zipped from its installed location and added with
    ``addPyFile``, which Spark copies to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    above = os.path.dirname(package)
    path = os.path.join(tempfile.mkdtemp(prefix="metaforge-pyfiles-"), "metaforge.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, above))
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)
    if above not in sys.path:
        sys.path.append(above)
