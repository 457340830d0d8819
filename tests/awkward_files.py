"""Synthetic input directory with edge-case files that generic readers mishandle."""

import os
import stat
from pathlib import Path

from tests.rows import make_line


def write_edge_case_files(directory: Path) -> dict[str, str]:
    """Write the edge-case files and return their expected ingestion statuses by file name."""
    valid_names = ["a.txt", "b.gz", "b._COPYING_", "poll-2021-01-06T17:15.txt"]
    (directory / "day=1").mkdir()
    for name in [*valid_names, ".hidden", "day=1/deep.txt"]:
        (directory / name).write_text(make_line())
    (directory / "marked.txt").write_text(f"\N{BYTE ORDER MARK}{make_line()}")
    # Use a socket file because even root cannot open it.
    os.mknod(directory / "unreadable.txt", stat.S_IFSOCK)
    (directory / "empty.txt").touch()
    statuses = {
        ".hidden": "skipped",
        "marked.txt": "rejected",
        "unreadable.txt": "rejected",
    }
    return statuses | dict.fromkeys([*valid_names, "empty.txt"], "loaded")
