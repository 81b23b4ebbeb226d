"""Write files with explicit names, which Spark's built-in writers do not support."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def write_named_files(
    batches: Iterable[pa.RecordBatch], output_dir: str
) -> Iterator[pa.RecordBatch]:
    """Write each row's ``text`` to ``output_dir/file_name`` and yield the file names.

    Each file is written atomically, so a task can safely be retried at any point.
    """
    filesystem, root = FileSystem.from_uri(
        quote(output_dir.replace("s3a://", "s3://", 1), safe=":/@")
    )
    filesystem.create_dir(root)
    for batch in batches:
        for name, text in zip(batch["file_name"].to_pylist(), batch["text"]):
            if "/" in name or name in ("", ".", ".."):
                raise ValueError(f"{name!r} is not a plain file name")
            temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(text.as_buffer())
            filesystem.move(temp_path, f"{root}/{name}")
        yield batch.select(["file_name"])
