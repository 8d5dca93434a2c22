"""Variants of a dataset folder for tests: symlinks to the originals plus rewritten tables."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq


def variant(src_dir: str, replace: dict[str, pa.Table] | None = None) -> str:
    """A new folder with every table of ``src_dir``, some replaced by the given Arrow tables."""
    out = tempfile.mkdtemp(prefix="hydroframe-data-")
    replace = replace or {}
    for f in glob.glob(os.path.join(src_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        if name not in replace:
            os.symlink(f, os.path.join(out, os.path.basename(f)))
    for name, table in replace.items():
        pq.write_table(table, os.path.join(out, f"{name}.parquet"))
    return out


def in_folders(src_dir: str, names: list[str]) -> str:
    """A new folder with the named tables, each a folder of three part files."""
    out = tempfile.mkdtemp(prefix="hydroframe-parts-")
    for name in names:
        table = read(src_dir, name)
        os.mkdir(os.path.join(out, f"{name}.parquet"))
        size = table.num_rows // 3 + 1
        for i in range(3):
            pq.write_table(table.slice(i * size, size), os.path.join(out, f"{name}.parquet", f"part-{i:03d}.parquet"))
    return out


def read(src_dir: str, name: str) -> pa.Table:
    return pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
