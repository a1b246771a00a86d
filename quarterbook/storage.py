"""File access from executor-side Python (ZIP and workbook codecs).

Paths may be plain local paths, ``file:`` URIs or any URI that
``pyarrow.fs`` understands (HDFS, S3, GCS), so the same code runs on a
laptop and on a cluster with shared storage.
"""

from __future__ import annotations

import posixpath

import pyarrow.fs as pafs


def resolve(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("file://"):
        return pafs.LocalFileSystem(), path[len("file://") :]
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), path[len("file:") :]
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


def open_input(path: str):
    fs, p = resolve(path)
    return fs.open_input_file(p)


def open_output(path: str):
    fs, p = resolve(path)
    parent = posixpath.dirname(p)
    if parent:
        fs.create_dir(parent, recursive=True)
    return fs.open_output_stream(p)


def move(src: str, dst: str) -> None:
    fs, s = resolve(src)
    _, d = resolve(dst)
    fs.move(s, d)


def delete_file(path: str) -> None:
    fs, p = resolve(path)
    fs.delete_file(p)


def exists(path: str) -> bool:
    fs, p = resolve(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def list_files(folder: str, suffix: str = "", missing_ok: bool = True) -> list[str]:
    """Files directly inside ``folder`` whose name ends with ``suffix``, sorted by name.

    A missing folder counts as empty, or raises if not ``missing_ok``.
    """
    fs, p = resolve(folder)
    infos = fs.get_file_info(pafs.FileSelector(p, allow_not_found=missing_ok))
    prefix = folder[: len(folder) - len(p)] if folder.endswith(p) else ""
    names = sorted(
        i.path for i in infos if i.type == pafs.FileType.File and posixpath.basename(i.path).endswith(suffix)
    )
    return [prefix + n for n in names]
