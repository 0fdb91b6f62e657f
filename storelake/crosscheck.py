"""Reference SQL that the jobs are tested against.

Each package has a ``sql`` directory with one DuckDB statement per result, written for clarity
rather than scale. A statement can include another as a subquery or expression by using a
``${name}`` placeholder.
"""

from pathlib import Path
from string import Template


def load_sql(*extra_dirs: Path) -> dict[str, str]:
    """Load the SQL in the library and ``extra_dirs``, keyed by name, with includes expanded."""
    templates = {
        path.stem: Template(path.read_text(encoding="utf-8"))
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in sorted(directory.glob("*/sql/*.sql"))
    }

    def expand(name: str) -> str:
        template = templates[name]
        includes = {key: f"(\n{expand(key)})" for key in template.get_identifiers()}
        return template.safe_substitute(includes)

    return {name: expand(name) for name in templates}
