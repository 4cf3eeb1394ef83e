"""JSON-lines spool files written from Python tasks.

The folder is a URI of the shared file system (``file:``, ``hdfs://``,
``s3://`` and so on, through PyArrow's file systems) or a plain local path.
Each writer creates its own uniquely named file, so concurrent tasks and task
retries never write into the same file.  Records are buffered and flushed
when the writer closes, which delivery does before its task ends.
"""

import json
import os
import threading
import uuid


def _local_path(folder: str):
    if folder.startswith("file://"):
        return folder[len("file://"):] or "/"
    if folder.startswith("file:"):
        return "/" + folder[len("file:"):].lstrip("/")
    if "://" not in folder:
        return folder
    return None


class SpoolFile:
    """Append JSON records to a new file in ``folder``; opened on first write."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.name = None
        self._out = None
        self._lock = threading.Lock()

    def _open(self):
        self.name = name = f"part-{uuid.uuid4().hex}.jsonl"
        local = _local_path(self.folder)
        if local is not None:
            os.makedirs(local, exist_ok=True)
            return open(os.path.join(local, name), "wb")
        from pyarrow import fs

        filesystem, path = fs.FileSystem.from_uri(self.folder)
        filesystem.create_dir(path, recursive=True)
        return filesystem.open_output_stream(f"{path}/{name}")

    def write(self, record: dict) -> None:
        line = (json.dumps(record) + "\n").encode("utf-8")
        with self._lock:
            if self._out is None:
                self._out = self._open()
            self._out.write(line)

    def close(self) -> None:
        with self._lock:
            if self._out is not None:
                self._out.close()
                self._out = None
