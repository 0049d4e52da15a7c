"""Files of the library's own formats in a folder that every executor reaches.

The folder may be a plain path or a URI of any store that pyarrow opens.  A task writes under a
name of its own attempt and then renames, so a repeated task replaces a file whole and readers
never see half of one.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyarrow import fs


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file:///"):
        path = "file:///" + path[len("file:/"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


@contextmanager
def written_whole(folder: str, name: str) -> Iterator:
    """An output stream whose file appears under ``name`` once all is written."""
    store, root = _opened(folder)
    store.create_dir(root, recursive=True)
    draft = f"{root}/_{name}.{uuid.uuid4().hex[:8]}"
    with store.open_output_stream(draft, compression=None) as out:
        yield out
    store.move(draft, f"{root}/{name}")


def remove_folder(folder: str) -> None:
    """Remove a folder that this run has made, if it is there."""
    store, root = _opened(folder)
    if store.get_file_info(root).type == fs.FileType.Directory:
        store.delete_dir(root)


@contextmanager
def opened(path: str) -> Iterator:
    """A seekable input file."""
    store, where = _opened(path)
    with store.open_input_file(where) as source:
        yield source


def write_arrays(folder: str, name: str, **arrays: np.ndarray) -> None:
    """Write arrays that :func:`mapped` opens by the same folder, name and key."""
    for key, values in arrays.items():
        with written_whole(folder, f"{name}.{key}.npy") as out:
            buffer = io.BytesIO()
            np.lib.format.write_array_header_1_0(buffer, np.lib.format.header_data_from_array_1_0(values))
            out.write(buffer.getvalue())
            out.write(np.ascontiguousarray(values))


def mapped(folder: str, name: str, key: str) -> np.ndarray:
    """An array of :func:`write_arrays`: mapped from a file system, read whole from other stores."""
    store, root = _opened(folder)
    path = f"{root}/{name}.{key}.npy"
    if isinstance(store, fs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with store.open_input_file(path) as source:
        return np.load(io.BytesIO(source.read()))
