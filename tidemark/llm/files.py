"""Binary files that tasks write to, and read from, the storage all executors share."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _located(address: str) -> tuple[fs.FileSystem, str]:
    if address.startswith("file:"):
        return fs.LocalFileSystem(), "/" + address.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(address) if "://" in address else (fs.LocalFileSystem(), address)


def write_arrays(folder: str, arrays: list[np.ndarray]) -> str:
    """Write arrays one after another to a new file and return its address.

    A repeated or lost task leaves a file that no result names; it does no harm.
    """
    store, path = _located(folder)
    store.create_dir(path, recursive=True)
    name = uuid.uuid4().hex
    with store.open_output_stream(f"{path}/{name}") as out:
        for array in arrays:
            out.write(np.ascontiguousarray(array).view(np.uint8).data)
    return f"{folder}/{name}"


def mapped(address: str) -> np.ndarray:
    """The bytes of a file, memory-mapped. A remote file is copied first; the copy goes with the map."""
    store, path = _located(address)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=np.uint8, mode="r")
    with tempfile.NamedTemporaryFile() as local:
        with store.open_input_stream(path) as source:
            while block := source.read(1 << 24):
                local.write(block)
        local.flush()
        return np.memmap(local.name, dtype=np.uint8, mode="r")
