"""Reference definitions of the queries in plain DuckDB SQL, not optimised for scale."""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_definition(name: str) -> bool:
    """Return whether ``sql/<name>.sql`` exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_definition(name: str) -> str:
    """Read ``sql/<name>.sql`` and expand its includes."""
    return expand_includes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named definition as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_definition(match[1])})", sql)
