"""Static guards: the library stands alone and never deletes or overwrites data."""

from __future__ import annotations

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parents[1]
LIBRARY = sorted((ROOT / "hourcast").rglob("*.py"))
TESTS = sorted((ROOT / "tests").rglob("*.py"))


def _imports(path):
    tree = ast.parse(path.read_text())
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            yield from (a.name for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            yield node.module


def test_library_never_overwrites_or_deletes():
    banned = ['mode("overwrite")', "localCheckpoint", "shutil.rmtree", "os.remove", "unlink("]
    for path in LIBRARY:
        text = path.read_text()
        for word in banned:
            assert word not in text, (path, word)
