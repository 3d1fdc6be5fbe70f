"""Reference SQL definitions of job results, written in DuckDB's dialect over the input tables.

The definitions favor clarity over scalability, and the tests compare each job's output with its
definition. Each one is stored in the ``sql`` directory next to the job's code.
``{{name}}`` includes another file, and ``{{name(x)}}`` includes it with ``x`` in place of ``$arg``.
"""

import re
from importlib.resources import files

_PACKAGES = ("functions", "jobs", "streaming")
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:\((.*?)\))?\}\}")


def expand_includes(sql: str) -> str:
    """Recursively expand the include directives in the SQL."""

    def expand_match(match: re.Match) -> str:
        name, argument = match.groups()
        return f"({expand_includes(_read_sql_file(name).replace('$arg', argument or ''))}\n)"

    return _INCLUDE_PATTERN.sub(expand_match, sql)


def load_definition(name: str) -> str:
    """Load ``<name>.sql`` and expand its includes."""
    return expand_includes(_read_sql_file(name))


def has_definition(name: str) -> bool:
    """Check whether ``<name>.sql`` exists. Approximate, sampling and model jobs have none."""
    return any(path.is_file() for path in _candidates(name))


def _candidates(name: str) -> list:
    return [
        files("rollbook") / package / "sql" / f"{name}.sql" for package in _PACKAGES
    ]


def _read_sql_file(name: str) -> str:
    for path in _candidates(name):
        if path.is_file():
            return path.read_text(encoding="utf-8").strip()
    raise FileNotFoundError(f"there is no {name}.sql")
