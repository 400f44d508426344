"""Executor-side file operations: list, download, verify, extract and move.

Each task function maps Arrow batches of files to Arrow batches of results. Archive members are
streamed in blocks to bound memory use. The module imports nothing from the package and is
pickled by value, so executors don't need the package installed.
"""

import hashlib
import io
import re
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from typing import Any, BinaryIO
from urllib.parse import quote
from urllib.request import Request, urlopen
from uuid import uuid4
from zipfile import ZipFile, ZipInfo

import pyarrow as pa
from pyarrow import fs

BLOCK_BYTES = 1 << 20
_ROWS_PER_BATCH = 1024
_MOST_HELD_BYTES = 64 << 20
_LONGEST_FILE_NAME = 200
_TIMEOUT_SECONDS = 120
_TRANSFER_ERRORS = (OSError, HTTPException)

Batches = Iterator[pa.RecordBatch]
Row = dict[str, Any]

_MEMBER = pa.struct(
    [
        ("entry_no", pa.int32()),
        ("member_name", pa.string()),
        ("size_bytes", pa.int64()),
        ("sha256", pa.string()),
        ("path", pa.string()),
    ]
)
AUDIT_SCHEMA = pa.schema(
    [
        ("folder", pa.string()),
        ("file_name", pa.string()),
        ("members", pa.list_(_MEMBER)),
        ("failure_detail", pa.string()),
    ]
)
BLOCK_SCHEMA = pa.schema(
    [
        ("folder", pa.string()),
        ("archive_name", pa.string()),
        ("entry_no", pa.int32()),
        ("member_name", pa.string()),
        ("block_no", pa.int32()),
        ("line_count", pa.int64()),
        ("text", pa.string()),
        ("failure_detail", pa.string()),
    ]
)
FETCHED_SCHEMA = pa.schema(
    [
        ("folder", pa.string()),
        ("file_name", pa.string()),
        ("landed_bytes", pa.int64()),
        ("failure_detail", pa.string()),
    ]
)
DOCUMENT_SCHEMA = pa.schema([("text", pa.string())])
PATH_SCHEMA = pa.schema([("path", pa.string())])
LISTING_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("size_bytes", pa.int64()),
        ("landed_at", pa.timestamp("us", "UTC")),
    ]
)
REPLY_SCHEMA = pa.schema(
    [*FETCHED_SCHEMA, ("attempt_no", pa.int64()), ("path", pa.string())]
)


class StorageError(Exception):
    """A storage failure, not a corrupt archive. It must fail the task so that Spark retries."""


def audit(batches: Batches, staging_root: str | None = None) -> Batches:
    """Verify each archive and return one row with its members or its failure detail.

    If ``staging_root`` is set, each member is extracted under it during verification.
    """
    consume = partial(_stage_member, staging_root) if staging_root else _drain_member
    rows = (
        {
            "folder": row["folder"],
            "file_name": row["file_name"],
            **_verify_archive(row, consume),
        }
        for row in _iter_rows(batches)
    )
    return _to_record_batches(rows, AUDIT_SCHEMA)


def read_blocks(batches: Batches, suffixes: tuple[str, ...], encoding: str) -> Batches:
    """Read line blocks from members matching ``suffixes``; corrupt archives yield one error row."""
    rows = (
        row
        for archive in _iter_rows(batches)
        for row in _blocks(archive, suffixes, encoding)
    )
    return _to_record_batches(rows, BLOCK_SCHEMA)


def stage_replies(batches: Batches, staging_root: str) -> Batches:
    """Verify the body of each response that hasn't already failed, and stage the valid archives."""

    def verify_and_stage(response: Row) -> Row:
        error = (
            response["failure_detail"] or _verify_archive(response)["failure_detail"]
        )
        body = response.pop("file_bytes")
        if error:
            return {**response, "failure_detail": error}
        path = _write(f"{staging_root}/{uuid4().hex}", response["file_name"], body)
        return {**response, "landed_bytes": len(body), "path": path}

    return _to_record_batches(map(verify_and_stage, _iter_rows(batches)), REPLY_SCHEMA)


def write(batches: Batches, target_root: str) -> Batches:
    """Write each file's bytes to its folder under ``target_root``."""

    def write_file(file: Row) -> Row:
        folder = f"{target_root}/{_safe_landing_name(file['folder'])}"
        return {"path": _write(folder, file["file_name"], file["file_bytes"])}

    return _to_record_batches(map(write_file, _iter_rows(batches)), PATH_SCHEMA)


def move(batches: Batches, target_root: str) -> Batches:
    """Move each ``path`` to its folder under ``target_root``. Idempotent across task retries."""

    def move_file(file: Row) -> Row:
        filesystem, source = _resolve_uri(file["path"])
        _, folder = _resolve_uri(f"{target_root}/{file['folder']}")
        target = f"{folder}/{source.rpartition('/')[2]}"
        source_info, target_info = filesystem.get_file_info([source, target])
        if source_info.is_file or not target_info.is_file:
            filesystem.create_dir(folder)
            filesystem.move(source, target)
        return file

    return _to_record_batches(map(move_file, _iter_rows(batches)), PATH_SCHEMA)


def list_files(batches: Batches, recursive: bool) -> Batches:
    """Expand each folder (a row without a size) into its non-hidden entries."""
    rows = (entry for row in _iter_rows(batches) for entry in _entries(row, recursive))
    return _to_record_batches(rows, LISTING_SCHEMA)


def list_folders(
    batches: Batches, headers: Mapping[str, str], waits: Sequence[float]
) -> Batches:
    """Fetch the WebDAV listing for each ``url``. The task fails if retries are exhausted."""
    requests = (
        _build_request("PROPFIND", folder["url"], {**headers, "Depth": "1"})
        for folder in _iter_rows(batches)
    )
    rows = (
        {"text": _run_with_retries(partial(_fetch_webdav_document, request), waits)}
        for request in requests
    )
    return _to_record_batches(rows, DOCUMENT_SCHEMA)


def fetch(
    batches: Batches,
    target_root: str,
    headers: Mapping[str, str],
    waits: Sequence[float],
) -> Batches:
    """Download each archive to its folder under ``target_root``, with ``waits`` as retry delays."""
    rows = (
        {**archive, **_fetch_archive(archive, target_root, headers, waits)}
        for archive in _iter_rows(batches)
    )
    return _to_record_batches(rows, FETCHED_SCHEMA)


def safe_file_name(member_name: str) -> str:
    """Encode a member name as a unique file name, keeping its suffix and preventing path traversal.

    A leading dot or underscore is also escaped, because Spark would treat the file as hidden.
    """
    name = re.sub(
        r"\A[._]", lambda match: f"%{ord(match[0]):X}", quote(member_name, safe="")
    )
    if 0 < len(name) <= _LONGEST_FILE_NAME:
        return name
    return f"{hashlib.sha256(name.encode()).hexdigest()}+{name[-_LONGEST_FILE_NAME // 2 :]}"


def _safe_landing_name(name: str) -> str:
    """Return ``name`` unchanged if it is a valid, non-hidden file name; otherwise sanitize it."""
    is_valid = (
        re.fullmatch(r"[^._/\0][^/\0]*", name)
        and len(name.encode()) <= _LONGEST_FILE_NAME
    )
    return name if is_valid else safe_file_name(name)


def _entries(row: Row, recursive: bool) -> Iterator[Row]:
    if row.get("size_bytes") is not None:
        yield row
        return
    filesystem, folder = _resolve_uri(row["path"])
    for info in filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
        if not info.base_name.startswith((".", "_")):
            path = f"{row['path'].rstrip('/')}/{info.base_name}"
            entry = {"path": path, "size_bytes": info.size, "landed_at": info.mtime}
            yield from _entries(entry, recursive) if recursive else [entry]


def _drain_member(archive: ZipFile, entry: ZipInfo) -> Row:
    with archive.open(entry) as member:
        while member.read(BLOCK_BYTES):
            pass
    return {}


def _stage_member(staging_root: str, archive: ZipFile, entry: ZipInfo) -> Row:
    folder = f"{staging_root}/{uuid4().hex}"
    name = safe_file_name(entry.filename)
    digest = hashlib.sha256()
    with archive.open(entry) as member, _StagedFile(folder, name) as file:
        while data := member.read(BLOCK_BYTES):
            digest.update(data)
            file.write(data)
    return {"sha256": digest.hexdigest(), "path": f"{folder}/{name}"}


def _verify_archive(
    archive: Row, consume: Callable[[ZipFile, ZipInfo], Row] = _drain_member
) -> Row:
    """Verify each member's checksum by reading it to the end with ``consume``."""
    try:
        with _open(archive) as zip_file:
            members = []
            for entry_no, entry in enumerate(zip_file.infolist()):
                if entry.is_dir():
                    _drain_member(zip_file, entry)
                    continue
                metadata = {
                    "member_name": entry.filename,
                    "size_bytes": entry.file_size,
                }
                members.append(
                    {"entry_no": entry_no, **metadata, **consume(zip_file, entry)}
                )
            return {"members": members, "failure_detail": None}
    except (StorageError, MemoryError):
        raise
    except Exception as error:
        # Catch broadly: each decompressor has its own exceptions, and corrupt headers raise others.
        return {"members": None, "failure_detail": f"{type(error).__name__}: {error}"}


def _blocks(archive: Row, suffixes: tuple[str, ...], encoding: str) -> Iterator[Row]:
    """Verify the whole archive before yielding blocks, buffering members that fit in memory."""
    remaining_bytes = _MOST_HELD_BYTES

    def buffer_member(zip_file: ZipFile, entry: ZipInfo) -> Row:
        nonlocal remaining_bytes
        if entry.file_size > remaining_bytes or not entry.filename.endswith(suffixes):
            return _drain_member(zip_file, entry)
        remaining_bytes -= entry.file_size
        return {"held": io.BytesIO(zip_file.read(entry))}

    lineage = {"folder": archive["folder"], "archive_name": archive["file_name"]}
    result = _verify_archive(archive, buffer_member)
    if result["failure_detail"]:
        yield {**lineage, "failure_detail": result["failure_detail"]}
        return
    with _open(archive) as zip_file:
        for member in result["members"]:
            if member["member_name"].endswith(suffixes):
                entry = zip_file.infolist()[member["entry_no"]]
                with member.pop("held", None) or zip_file.open(entry) as stream:
                    for block_no, block in enumerate(
                        _iter_line_blocks(stream, encoding)
                    ):
                        yield {**lineage, **member, "block_no": block_no, **block}


def _iter_line_blocks(stream: BinaryIO, encoding: str) -> Iterator[Row]:
    """Yield blocks of newline-separated lines. An empty stream yields one block with null text."""
    data = stream.read(BLOCK_BYTES)
    if not data:
        yield {"line_count": 0, "text": None}
    while data:
        text = (
            (data + stream.readline())
            .decode(encoding)
            .replace("\r\n", "\n")
            .removesuffix("\n")
        )
        yield {"line_count": text.count("\n") + 1, "text": text}
        data = stream.read(BLOCK_BYTES)


def _write(folder_uri: str, name: str, content: bytes) -> str:
    with _open_atomic_output(folder_uri, _safe_landing_name(name)) as (file, _):
        file.write(content)
    return f"{folder_uri}/{_safe_landing_name(name)}"


def _fetch_archive(
    archive: Row, target_root: str, headers: Mapping[str, str], waits: Sequence[float]
) -> Row:
    request = _build_request("GET", archive["url"], headers)
    download = partial(
        _download, request, f"{target_root}/{archive['folder']}", archive
    )
    try:
        return {"landed_bytes": _run_with_retries(download, waits)}
    except _TRANSFER_ERRORS as error:
        return {"failure_detail": f"{type(error).__name__}: {error}"}


def _build_request(method: str, url: str, headers: Mapping[str, str]) -> Request:
    request = Request(url, method=method)
    for name, value in headers.items():
        # Avoid leaking credentials to another host on a redirect.
        request.add_unredirected_header(name, value)
    return request


def _run_with_retries(transfer: Callable[[], Any], waits: Sequence[float]) -> Any:
    for delay in waits:
        try:
            return transfer()
        except _TRANSFER_ERRORS:
            time.sleep(delay)
    return transfer()


def _fetch_webdav_document(request: Request) -> str:
    with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
        if response.status != HTTPStatus.MULTI_STATUS:
            raise OSError(f"The response from {request.full_url} isn't a listing")
        return response.read().decode()


def _download(request: Request, folder: str, archive: Row) -> int:
    """Download an archive, committing it only if it passes size and checksum verification."""
    with (
        urlopen(request, timeout=_TIMEOUT_SECONDS) as response,
        _open_atomic_output(folder, _safe_landing_name(archive["file_name"])) as (
            file,
            path,
        ),
    ):
        size = 0
        while data := response.read(BLOCK_BYTES):
            size += file.write(data)
        file.close()
        if archive["remote_bytes"] not in (None, size):
            raise OSError(
                f"{size} bytes came, but {archive['remote_bytes']} are listed"
            )
        if error := _verify_archive({"path": path})["failure_detail"]:
            raise OSError(f"The response isn't a sound archive ({error})")
    return size


@contextmanager
def _open_atomic_output(
    folder_uri: str, name: str
) -> Iterator[tuple[pa.NativeFile, str]]:
    """Yield a temporary file and its URI. Rename it to ``name`` on success; delete it on error."""
    filesystem, folder = _resolve_uri(folder_uri)
    filesystem.create_dir(folder)
    temp_name = f".{uuid4().hex}.partial"
    file = filesystem.open_output_stream(f"{folder}/{temp_name}")
    try:
        with file:
            yield file, f"{folder_uri}/{temp_name}"
    except Exception:
        filesystem.delete_file(f"{folder}/{temp_name}")
        raise
    filesystem.move(f"{folder}/{temp_name}", f"{folder}/{name}")


@contextmanager
def _open(archive: Row) -> Iterator[ZipFile]:
    is_inline = "file_bytes" in archive
    source = (
        io.BytesIO(archive["file_bytes"]) if is_inline else _StoredFile(archive["path"])
    )
    with source, ZipFile(source) as zip_file:
        yield zip_file


@contextmanager
def _wrap_storage_errors(action: str) -> Iterator[None]:
    """Re-raise I/O errors as ``StorageError`` so they aren't mistaken for archive corruption."""
    try:
        yield
    except (OSError, pa.ArrowException) as error:
        raise StorageError(f"Cannot {action}") from error


class _StagedFile:
    def __init__(self, folder_uri: str, name: str) -> None:
        self._action = f"write {folder_uri}/{name}"
        with _wrap_storage_errors(self._action):
            filesystem, folder = _resolve_uri(folder_uri)
            filesystem.create_dir(folder)
            self._file = filesystem.open_output_stream(
                f"{folder}/{name}", compression=None
            )

    def write(self, data: bytes) -> None:
        with _wrap_storage_errors(self._action):
            self._file.write(data)

    def __enter__(self) -> "_StagedFile":
        return self

    def __exit__(self, *_: object) -> None:
        with _wrap_storage_errors(self._action):
            self._file.close()


class _StoredFile(io.RawIOBase):
    def __init__(self, uri: str) -> None:
        self._action = f"read {uri}"
        with _wrap_storage_errors(self._action):
            filesystem, path = _resolve_uri(uri)
            self._file = filesystem.open_input_file(path)

    def read(self, size: int = -1) -> bytes:
        with _wrap_storage_errors(self._action):
            return self._file.read(size if size >= 0 else None)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def seekable(self) -> bool:
        return True


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"\Afile:/+", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", uri), safe=":/@"))


def _iter_rows(batches: Batches) -> Iterator[Row]:
    for batch in batches:
        yield from batch.to_pylist()


def _to_record_batches(rows: Iterator[Row], schema: pa.Schema) -> Batches:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row.get("text") or "")
        if size >= BLOCK_BYTES or len(buffer) >= _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
