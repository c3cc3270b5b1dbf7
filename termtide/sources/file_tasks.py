"""Executor-side functions for listing, reading and writing files.

This module imports nothing else from the package, so it can be pickled by value with the tasks and the
library does not need to be installed on executors.
"""

from __future__ import annotations

import errno
import itertools
import os
import re
import time
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyarrow import fs

LOCATION = "_location"
MISSING = "missing"
UNREADABLE = "unreadable"

# File system and S3 error codes that indicate a permanent problem with the object itself.
_LASTING_ERRNOS = {
    errno.EACCES,
    errno.EPERM,
    errno.EISDIR,
    errno.ENAMETOOLONG,
    errno.ELOOP,
}
_LASTING_S3_CODES = {"ACCESS_DENIED", "INVALID_OBJECT_STATE", "NO_SUCH_BUCKET"}
_S3_CODE = re.compile(r"AWS Error (\w+)")

# Object stores have high latency but serve requests in parallel, so each task keeps several in flight.
_OPEN_REQUESTS = 16
# Below this per-request latency, threads only add overhead on a mounted file system.
_PROMPT_SECONDS = 0.002
_BATCH_BYTES = 32 << 20
_BATCH_ENTRIES = 10_000

_Entry = tuple[str, int | None, datetime | None, bool]
LISTING = (
    f"{LOCATION} STRING, size_bytes BIGINT, modified_at TIMESTAMP, is_prefix BOOLEAN"
)
_LISTING = pa.schema(
    {
        LOCATION: pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_prefix": pa.bool_(),
    }
)


@dataclass(frozen=True)
class S3Options:
    """Connection options for an S3-compatible store. Unset options fall back to the executor's AWS configuration."""

    endpoint: str | None = None
    region: str | None = None
    access_key: str | None = None
    secret_key: str | None = field(default=None, repr=False)
    session_token: str | None = field(default=None, repr=False)
    path_style: bool = False

    def __post_init__(self) -> None:
        if self.path_style and not self.endpoint:
            raise ValueError("path-style access needs an endpoint")

    def connect(self) -> fs.FileSystem:
        """Create a client that can be used for any bucket in the store."""
        return fs.S3FileSystem(
            endpoint_override=self.endpoint,
            region=self.region,
            access_key=self.access_key,
            secret_key=self.secret_key,
            session_token=self.session_token,
            force_virtual_addressing=not self.path_style,
        )


class FileSystems:
    """Resolves locations to a file system and a path, caching one client per bucket or host."""

    def __init__(self, s3: S3Options | None = None) -> None:
        self._s3 = s3
        self._local = fs.LocalFileSystem()
        self._remote: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}

    def split(self, location: str) -> tuple[fs.FileSystem, str]:
        if location.startswith("file:"):
            return self._local, "/" + location.removeprefix("file:").lstrip("/")
        scheme, separator, rest = location.partition("://")
        if not separator:
            raise ValueError(f"not a URI: {location}")
        authority, _, key = rest.partition("/")
        scheme = "s3" if scheme == "s3a" else scheme
        if (scheme, authority) not in self._remote:
            configured = (
                (self._s3.connect(), authority) if scheme == "s3" and self._s3 else None
            )
            self._remote[scheme, authority] = configured or fs.FileSystem.from_uri(
                f"{scheme}://{authority}/"
            )
        filesystem, base_path = self._remote[scheme, authority]
        return filesystem, f"{base_path.rstrip('/')}/{key}"


def list_prefixes(
    batches: Iterable[pa.RecordBatch],
    folders: int,
    files: int,
    s3: S3Options | None = None,
) -> Iterator[pa.RecordBatch]:
    """Recursively list the files under each input prefix, and stat each input that is not a prefix.

    A task descends into at most ``folders`` subfolders and stats at most ``files`` of the mounted files it finds.
    The remaining entries are returned with a null size so they can be redistributed across tasks.
    """
    systems, pending = FileSystems(s3), deque()
    folder_counter = itertools.count()
    file_counter = itertools.count()

    def walk() -> Iterator[_Entry]:
        for row in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            if row["is_prefix"]:
                pending.append(row[LOCATION])
                while pending:
                    yield from list_folder(*pending.popleft().rsplit("/", 1))
            else:
                yield from stat_file(row[LOCATION])

    def list_folder(folder: str, name_prefix: str) -> Iterator[_Entry]:
        for name, size, modified_at, is_folder in _list_entries(
            *systems.split(f"{folder}/")
        ):
            location = f"{folder}/{name}/" if is_folder else f"{folder}/{name}"
            if not name.startswith(name_prefix):
                continue
            if is_folder and next(folder_counter) < folders:
                pending.append(location)
            elif not is_folder and size is None and next(file_counter) < files:
                yield from stat_file(location)
            else:
                yield location, size, modified_at, is_folder

    def stat_file(location: str) -> Iterator[_Entry]:
        _, path = systems.split(location)
        with suppress(FileNotFoundError):
            status = os.stat(path, follow_symlinks=os.path.isfile(path))
            yield location, status.st_size, datetime.fromtimestamp(
                status.st_mtime, UTC
            ), False

    for entries in itertools.batched(walk(), _BATCH_ENTRIES):
        yield pa.record_batch(list(map(list, zip(*entries))), schema=_LISTING)


def read_files(
    batches: Iterable[pa.RecordBatch], s3: S3Options | None = None
) -> Iterator[pa.RecordBatch]:
    """Read each row's file and append ``content`` and ``reason`` columns, yielding batches of bounded size."""
    read_file = partial(_read, FileSystems(s3))
    with ThreadPoolExecutor(_OPEN_REQUESTS) as pool:
        for batch in batches:
            offset, buffered_bytes, buffer, cache = 0, 0, [], {}
            for locations in itertools.batched(
                batch[LOCATION].to_pylist(), _OPEN_REQUESTS
            ):
                # Deduplicate reads for adjacent rows with the same location.
                uncached = list(set(locations) - cache.keys())
                cache.update(zip(uncached, _run_requests(pool, read_file, uncached)))
                cache = {location: cache[location] for location in locations}

                buffer += [cache[location] for location in locations]
                buffered_bytes += sum(
                    len(cache[location][0] or b"") for location in locations
                )
                if (
                    buffered_bytes >= _BATCH_BYTES
                    or offset + len(buffer) == batch.num_rows
                ):
                    contents, reasons = zip(*buffer)
                    output = batch.slice(offset, len(buffer)).append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    yield output.append_column("reason", pa.array(reasons, pa.string()))
                    offset, buffered_bytes, buffer = offset + len(buffer), 0, []


def write_files(
    batches: Iterable[pa.RecordBatch], s3: S3Options | None = None
) -> Iterator[pa.RecordBatch]:
    """Write each ``content`` to its location, skipping existing files, and yield the number written per batch."""
    systems = FileSystems(s3)

    def write_if_absent(contents: dict[str, pa.BinaryScalar], location: str) -> bool:
        filesystem, path = systems.split(location)
        if filesystem.get_file_info(path).is_file:
            return False
        with new_file(filesystem, path) as stream:
            stream.write(contents[location].as_buffer())
        return True

    with ThreadPoolExecutor(_OPEN_REQUESTS) as pool:
        for batch in batches:
            contents = dict(zip(batch[LOCATION].to_pylist(), batch["content"]))
            chunks = itertools.batched(contents, 4 * _OPEN_REQUESTS)
            num_written = sum(
                sum(_run_requests(pool, partial(write_if_absent, contents), chunk))
                for chunk in chunks
            )
            yield pa.record_batch({"written": pa.array([num_written], pa.int64())})


@contextmanager
def new_file(files: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open an output stream for an atomic write: the file becomes visible only once it is complete."""
    # Object store uploads become visible only on completion. Other file systems need a temporary file and a rename.
    write_path = path
    if files.type_name not in ("s3", "gcs"):
        folder = path.rpartition("/")[0]
        files.create_dir(folder)
        write_path = f"{folder}/.{uuid.uuid4().hex}.partial"
    with files.open_output_stream(write_path, compression=None) as stream:
        yield stream
    if write_path != path:
        files.move(write_path, path)


def _run_requests(
    pool: ThreadPoolExecutor, request: Callable, locations: Iterable[str | None]
) -> list:
    """Call ``request`` for each location, sequentially while mounted files respond quickly, then in the pool."""
    results = []
    remaining = deque(locations)
    start_time = time.monotonic()
    while remaining and (remaining[0] is None or remaining[0].startswith("file:")):
        results.append(request(remaining.popleft()))
        if time.monotonic() - start_time > _PROMPT_SECONDS * len(results):
            break
    return [*results, *pool.map(request, remaining)]


def _read(
    systems: FileSystems, location: str | None
) -> tuple[bytes | None, str | None]:
    """Read a file and return ``(content, None)``, or ``(None, reason)`` on a permanent error.

    Any other error, such as an outage, fails the task so that Spark retries it. This avoids rejecting
    valid messages because of transient errors.
    """
    if location is None:
        return None, MISSING
    filesystem, path = None, location
    try:
        filesystem, path = systems.split(location)
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read(), None
    except (FileNotFoundError, NotADirectoryError, ValueError):
        return None, MISSING
    except OSError as error:
        if (
            _is_permanent_error(error, location)
            or filesystem is not None
            and _is_folder(filesystem, path)
        ):
            return None, UNREADABLE
        raise OSError(f"cannot read {location}: {error}") from error


def _is_permanent_error(error: OSError, location: str) -> bool:
    # The S3 client reports its error code only in the message, after the quoted key, which can contain any text.
    key = location.split("/", 3)[-1]
    match = _S3_CODE.search(str(error).replace(f"'{key}'", ""))
    return (
        error.errno in _LASTING_ERRNOS
        if error.errno
        else bool(match) and match[1] in _LASTING_S3_CODES
    )


def _is_folder(files: fs.FileSystem, path: str) -> bool:
    with suppress(OSError):
        return files.get_file_info(path).type == fs.FileType.Directory
    return False


def _list_entries(files: fs.FileSystem, folder: str) -> Iterator[_Entry]:
    """Yield ``(name, size, mtime, is_folder)`` per entry. Mounted folders are scanned lazily, without size or mtime."""
    if not isinstance(files, fs.LocalFileSystem):
        for info in files.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
            yield info.base_name, (
                info.size if info.is_file else None
            ), info.mtime, not info.is_file
    elif os.path.isdir(folder):
        for entry in os.scandir(folder):
            yield entry.name, None, None, entry.is_dir()
