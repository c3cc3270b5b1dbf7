"""Store named NumPy arrays in a single Arrow file that tasks write in full and read zero-copy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs

from termtide.sources.file_tasks import FileSystems, new_file

Arrays = dict[str, np.ndarray]


def save_arrays(location: str, arrays: Arrays) -> None:
    """Write an Arrow file with one list column per array. The write is idempotent across task retries."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(arr)], arr)
            for name, arr in arrays.items()
        }
    )
    with new_file(*FileSystems().split(location)) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)


def load_arrays(location: str) -> Arrays:
    """Return views of a file's arrays. The file is memory-mapped if locally mounted, and fetched otherwise."""
    filesystem, path = FileSystems().split(location)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.column_names}
