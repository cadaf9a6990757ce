"""Jobs: functions of ``(spark, data_dir)`` that read tables, run operators and write outputs.

Every job returns its result as a DataFrame. Jobs that write take an ``output`` folder, which
defaults to a temporary directory that lasts until the process exits. ``sql/`` contains DuckDB
reference queries for the jobs that can be expressed in SQL, and the tests compare the two.
"""

import re
from importlib.resources import files


def load_sql_statements() -> dict[str, str]:
    """Load the statements in ``sql/`` by name, expanding each ``${name}`` into a subquery."""
    folder = files(__name__) / "sql"
    templates = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in folder.iterdir()
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in sorted(templates)}
