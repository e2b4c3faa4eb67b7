"""Files that tasks write and read directly, on any storage all executors share.

Spark's writers cover tables; archives and record files have layouts of their own. A file is
written under a private name and moved into place when complete, so a task that is repeated after a
lost executor replaces its own file and readers never see half of one.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterable

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def storage(uri: str):
    """File system and path of a location: a plain path, ``file:``, ``hdfs:``, ``s3:`` and the like."""
    from pyarrow import fs

    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", uri)
    return fs.FileSystem.from_uri(uri)


def local_path(uri: str) -> str:
    """Path of a shared folder that every machine has mounted, as memory mapping needs one."""
    if uri.startswith("file:") or "://" not in uri:
        return re.sub(r"^file:/*", "/", uri)
    raise ValueError(f"memory-mapped files need a shared folder mounted on every machine, not {uri}")


def write_file(folder: str, name: str, chunks: Iterable[bytes]) -> int:
    """Write one file of ``folder`` and return its size in bytes."""
    system, path = storage(folder)
    system.create_dir(path, recursive=True)
    private, size = f"{path}/.{name}.{uuid.uuid4().hex}", 0
    with system.open_output_stream(private) as out:
        for chunk in chunks:
            out.write(chunk)
            size += len(chunk)
    system.move(private, f"{path}/{name}")
    return size


def open_file(folder: str, name: str):
    """Readable, seekable stream of one file."""
    system, path = storage(folder)
    return system.open_input_file(f"{path}/{name}")
