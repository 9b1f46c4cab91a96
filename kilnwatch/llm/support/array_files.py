"""Files of named arrays that tasks write to a shared folder and map into memory.

A file is in Arrow's IPC format, with one row and one column per array or number. Tasks reach it through PyArrow, so
the folder may be a mounted disk, HDFS or an object store. Only a mounted disk can be mapped; elsewhere a file is
fetched whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import fields, is_dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from kilnwatch.llm.support.succinct import (
    AddressableCodes,
    Bitmap,
    EliasFano,
    PackedInts,
)

_COMPONENT_TYPES = (AddressableCodes, Bitmap, EliasFano, PackedInts)


def save(uri: str, value: object) -> None:
    """Write a dataclass of arrays, numbers and further dataclasses. The file appears whole or not at all."""
    batch = pa.record_batch(dict(_flatten_to_columns("", value)))
    file_system, path = fs.FileSystem.from_uri(uri)
    folder, name = path.rsplit("/", 1)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with (
        file_system.open_output_stream(draft) as sink,
        pa.ipc.new_file(sink, batch.schema) as writer,
    ):
        writer.write_batch(batch)
    file_system.move(draft, path)


def load[T](uri: str, kind: type[T], parts: Iterable[type] = ()) -> T:
    """Read back a ``kind`` without copying its arrays. It may hold the compact arrays and the classes in ``parts``."""
    file_system, path = fs.FileSystem.from_uri(uri)
    mounted = isinstance(file_system, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if mounted else file_system.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    classes = {known.__name__: known for known in (kind, *parts, *_COMPONENT_TYPES)}

    def read(name: str) -> object:
        column = batch[name]
        if pa.types.is_large_list(column.type):
            return column.values.to_numpy()
        if pa.types.is_string(column.type):
            stored = classes[column[0].as_py()]
            return stored(
                **{field.name: read(f"{name}.{field.name}") for field in fields(stored)}
            )
        return column[0].as_py()

    return read("")


def _flatten_to_columns(name: str, value: object) -> Iterator[tuple[str, pa.Array]]:
    if is_dataclass(value):
        yield name, pa.array([type(value).__name__])
        for field in fields(value):
            yield from _flatten_to_columns(
                f"{name}.{field.name}", getattr(value, field.name)
            )
    elif isinstance(value, np.ndarray):
        yield name, pa.LargeListArray.from_arrays([0, len(value)], pa.array(value))
    else:
        yield name, pa.array([value])
