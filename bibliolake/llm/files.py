"""Arrays in files of a folder that all executors share."""

from __future__ import annotations

import io
import uuid

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession

from bibliolake.session import scratch_path


def shared_folder(spark: SparkSession, label: str) -> str:
    """The address of a new folder under the session's shared checkpoint folder."""
    folder = scratch_path(spark, label)
    return folder if "://" in folder else "file://" + folder.removeprefix("file:")


def save_arrays(folder: str, **arrays: np.ndarray) -> str:
    """Writes ``arrays`` to one new file and returns its name.

    Every call takes a new name, so a task that runs twice leaves both files
    whole; readers open the one whose name the task returned."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name, content = uuid.uuid4().hex, io.BytesIO()
    np.savez(content, **arrays)
    with store.open_output_stream(f"{path}/{name}.npz") as out:
        out.write(content.getbuffer())
    return name


def load_arrays(folder: str, name: str) -> dict[str, np.ndarray]:
    """The arrays of one file; it is closed again."""
    store, path = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{path}/{name}.npz") as source:
        return dict(np.load(io.BytesIO(source.read())))
