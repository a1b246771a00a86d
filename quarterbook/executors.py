"""Make this package importable by the Python workers of a running session.

Executor-side Python (ZIP and workbook codecs) pickles functions of this
package by reference, so the workers must be able to import it.  When the
package is not installed on the executors, it is zipped once per session
into the shared folder and added with ``addPyFile``.
"""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from quarterbook import storage

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _shipped:
        return
    from quarterbook.tables import shared_folder

    package = Path(__file__).resolve().parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in sorted(package.rglob("*")):
            if path.is_file() and "__pycache__" not in path.parts:
                archive.write(path, Path(package.name) / path.relative_to(package))
    target = f"{shared_folder(spark)}/quarterbook-package-{uuid.uuid4().hex}.zip"
    with storage.open_output(target) as out:
        out.write(buffer.getvalue())
    sc.addPyFile(target)
    _shipped.add(key)
