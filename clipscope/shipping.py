"""Sending this package to the executors, whose Python functions import it."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

import clipscope

_SENT: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Add the package's source to the running application's files, once.

    Operators with Python functions call this themselves, so jobs need no
    ``--py-files`` and executors no installation of this package.
    """
    context = (spark or SparkSession.getActiveSession()).sparkContext
    if context.applicationId in _SENT:
        return
    root = os.path.dirname(clipscope.__file__)
    archive = os.path.join(tempfile.mkdtemp(prefix="clipscope-"), "clipscope_source.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(root):
            for name in sorted(names):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.join("clipscope", os.path.relpath(path, root)))
    context.addPyFile(archive)
    _SENT.add(context.applicationId)
