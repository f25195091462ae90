"""Folders of small sample tables that tests run over."""

from __future__ import annotations

import os


def sample_dirs() -> list[str]:
    """The smallest tables, and the copy with nulls and repeats where there is one."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return [d for d in (os.path.join(root, "sf0.001"), os.path.join(root, "odd")) if os.path.isdir(d)]
