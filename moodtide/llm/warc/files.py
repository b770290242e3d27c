"""Stream records to and from archive files, inside a task."""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow.fs import FileSystem

from moodtide.llm.warc.records import build_warcinfo_record, parse_captures

_GZIP_LEVEL = 4


def write_files(
    records: Iterator[bytes], stem: str, date: str, file_bytes: int
) -> Iterator[str]:
    """Write `<stem>-<number>.warc.gz` files of about `file_bytes`, and yield their paths.

    Each record is a gzip member of its own, so readers can seek to it. A file gets its name only
    when it is complete, and a repeated task replaces it with the same content.
    """
    system, local_stem = _resolve_filesystem(stem)
    folder, _, prefix = local_stem.rpartition("/")
    for number, first in enumerate(records):
        suffix = f"-{number:05}.warc.gz"
        info_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, stem + suffix).urn}>"
        draft = f"{folder}/_draft-{uuid.uuid4().hex}"
        with system.open_output_stream(draft, compression=None) as output:
            size = output.write(
                _gzip_member(build_warcinfo_record(info_id, date, prefix + suffix))
            )
            size += output.write(_gzip_member(first))
            while size < file_bytes and (record := next(records, None)):
                size += output.write(_gzip_member(record))
        system.move(draft, local_stem + suffix)
        yield stem + suffix


def read_file(path: str) -> Iterator[dict]:
    """The captures in a plain or gzipped archive."""
    system, local_path = _resolve_filesystem(path)
    with system.open_input_stream(local_path, compression=None) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw)
            if path.endswith(".gz")
            else io.BufferedReader(raw)
        )
        try:
            yield from parse_captures(stream)
        except (EOFError, KeyError, ValueError, gzip.BadGzipFile) as error:
            raise ValueError(f"{path} is damaged: {error!r}") from error


def _gzip_member(record: bytes) -> bytes:
    return gzip.compress(record, _GZIP_LEVEL, mtime=0)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Arrow's file system for a full Hadoop path."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
