"""The library and its tests stand alone: they import nothing from outside the package."""

from __future__ import annotations

import pathlib
import re

ROOT = pathlib.Path(__file__).resolve().parent.parent
FORBIDDEN = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.MULTILINE)


def test_library_and_tests_import_only_the_package():
    offenders = [str(p.relative_to(ROOT)) for folder in ("millrace", "tests")
                 for p in (ROOT / folder).rglob("*.py") if FORBIDDEN.search(p.read_text())]
    assert offenders == []
