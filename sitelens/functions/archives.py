"""Per-archive expansion of zip files, with every failure kept as a row."""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator

# One value of a binary column can't hold more.
MAX_VALUE_BYTES = (1 << 31) - 1
FAILURES = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, OSError, EOFError, ValueError, RuntimeError, NotImplementedError)


def _unsafe(name: str) -> bool:
    parts = name.replace("\\", "/").split("/")
    return name.startswith(("/", "\\")) or (len(name) > 1 and name[1] == ":") or ".." in parts


def expand_zip(content: bytes | None, dest_dir: str | None) -> list[dict]:
    """All member rows of one archive; see ``expand_members``."""
    return list(expand_members(content, dest_dir))


def expand_members(content: bytes | None, dest_dir: str | None) -> Iterator[dict]:
    """Member rows of one archive: ``member, path, n_bytes, error, data``.

    An unreadable archive gives one row with only ``error``.  Directory
    entries are skipped.  Members named with an absolute path or a ``..``
    segment, encrypted members, members too large for one value and members
    whose data fails its check get an error row and no path, so nothing lands outside
    ``dest_dir``.  Without a destination every member gets an error row.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content or b""))
        infos = zf.infolist()
    except FAILURES as exc:
        yield {"member": None, "path": None, "n_bytes": None, "error": f"unreadable archive: {exc}", "data": None}
        return
    for info in infos:
        if info.is_dir():
            continue
        name = info.filename
        row = {"member": name, "path": None, "n_bytes": None, "error": None, "data": None}
        if _unsafe(name):
            row["error"] = "member path escapes the destination"
        elif dest_dir is None:
            row["error"] = "archive has no destination folder"
        elif info.file_size > MAX_VALUE_BYTES:
            row["error"] = f"member larger than {MAX_VALUE_BYTES} bytes"
        else:
            try:
                data = zf.read(info)
                row.update(path=dest_dir + name, n_bytes=len(data), data=data)
            except FAILURES as exc:
                row["error"] = f"member data failed: {exc}"
        yield row
