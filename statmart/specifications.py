"""Reference queries in DuckDB SQL that specify each job's expected output.

Each ``sql/<name>.sql`` next to a job selects from the raw tables or from other reference queries by name.
They are used only by the tests, which compare every job's output with its reference query.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN|UNPIVOT)\s+(\w+)")


class Specifications:
    """Reference queries loaded from the library's SQL files and any additional `folders`."""

    def __init__(self, *folders: Path):
        files = (
            file
            for folder in (Path(__file__).parent, *folders)
            for file in folder.rglob("*.sql")
        )
        self._texts = {
            file.stem: file.read_text(encoding="utf-8").strip() for file in files
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build the named query as one statement over the raw tables, with its dependencies as CTEs."""
        dependencies, pending = {}, [name]
        while pending:
            current = pending.pop()
            dependencies[current] = sorted(
                self._texts.keys() & _TABLE_NAME_PATTERN.findall(self._texts[current])
            )
            pending += [
                dependency
                for dependency in dependencies[current]
                if dependency not in dependencies
            ]
        ctes = ",\n".join(
            f"{cte} AS (\n{self._texts[cte]}\n)"
            for cte in TopologicalSorter(dependencies).static_order()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"
