"""Reference SQL, in DuckDB's dialect, for the reports built on the lake.

Each ``<report>.sql`` states what one report returns, over the input tables
registered as views under their own names. They serve as independent checks
of the DataFrame code: the tests run both and compare the rows.

The layer chain (bronze, silver, gold) is shared by most reports. It lives in
``layers.sql`` as named CTE definitions; a report writes
``{{layers:session_summary}}`` inside its ``WITH`` clause to include the chain
up to that layer.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{layers:(\w+)\}\}")


def _layer_definitions() -> list[tuple[str, str]]:
    text = (_HERE / "layers.sql").read_text()
    blocks = [b.strip() for b in re.split(r"^-- layer: ", text, flags=re.M) if b.strip()]
    out = []
    for block in blocks:
        name, body = block.split("\n", 1)
        out.append((name.strip(), body.strip()))
    return out


def _expand(match: re.Match) -> str:
    wanted = match.group(1)
    parts = []
    for name, body in _layer_definitions():
        parts.append(body)
        if name == wanted:
            return ",\n".join(parts)
    raise KeyError(f"no layer named {wanted}")


def names() -> list[str]:
    """Reports that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "layers")


def load(name: str) -> str:
    """The complete SQL text of one report."""
    return _INCLUDE.sub(_expand, (_HERE / f"{name}.sql").read_text())
