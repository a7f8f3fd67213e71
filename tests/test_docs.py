"""Check that the list of queries in the documentation is complete."""

import inspect
import re
from importlib import import_module
from pathlib import Path

ROOT = Path(__file__).parents[1]


def test_documented_queries_match_public_queries():
    queries = set()
    for path in ROOT.glob("starforge/*/queries.py"):
        if (
            path.parent / "README.md"
        ).exists():  # The package's own README lists its queries
            continue
        module = import_module(f"starforge.{path.parent.name}.queries")
        functions = inspect.getmembers(module, inspect.isfunction)
        queries |= {
            name
            for name, function in functions
            if inspect.getmodule(function) is module
        }
    documented = re.findall(
        r"^\| `(\w+)`", (ROOT / "docs/queries.md").read_text(), re.MULTILINE
    )
    assert sorted(documented) == sorted(
        name for name in queries if not name.startswith("_")
    )
