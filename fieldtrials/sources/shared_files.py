"""Binary files in storage that all executors share, opened inside tasks.

Paths are those of Spark's settings: plain absolute paths or URIs (``file:``,
``hdfs:``, ``s3:``, ``gs:``), resolved by Arrow's file systems.
"""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager

from pyarrow import fs


def open_input(url: str):
    """A readable binary stream of ``url``."""
    system, path = fs.FileSystem.from_uri(url)
    return system.open_input_stream(path, compression=None)


@contextmanager
def open_output(url: str):
    """A writable binary stream that becomes ``url`` once it is complete.

    Bytes go to a name of this attempt's own first, so a task that is lost or
    runs twice never leaves half a file under the final name."""
    system, path = fs.FileSystem.from_uri(url)
    system.create_dir(os.path.dirname(path), recursive=True)
    attempt = f"{path}.{uuid.uuid4().hex}.tmp"
    with system.open_output_stream(attempt, compression=None) as stream:
        yield stream
    system.move(attempt, path)
