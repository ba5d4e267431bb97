"""Files that tasks write into shared storage."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from vitrine.functions.lineage import ensure_checkpoint_dir


def scratch(spark: SparkSession, name: str) -> str:
    """URI of a new folder in the shared checkpoint folder of the session."""
    uri = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    system, path = resolve(uri)
    system.create_dir(path)
    return uri


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; Hadoop writes local ones with one slash."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(uri)


@contextmanager
def publish(uri: str) -> Iterator[pa.NativeFile]:
    """A file that gets its name when it is complete, so a lost or repeated
    task never leaves half a file under it."""
    system, path = resolve(uri)
    folder, _, name = path.rpartition("/")
    draft = f"{folder}/_{uuid.uuid4().hex}-{name}"
    with system.open_output_stream(draft) as out:
        yield out
    system.move(draft, path)
