"""Reference SQL definitions of job outputs.

Jobs whose output can be expressed in SQL have a DuckDB ``.sql`` file next to their code. These
queries favor clarity over performance, and the tests validate each job's output against them.
"""

from pathlib import Path


def load_sql_definitions() -> dict[str, str]:
    """Load all reference SQL queries, keyed by the name of the output they define."""
    files = sorted(Path(__file__).parent.glob("*/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
