"""Reference implementations of the jobs in plain DuckDB SQL.

The queries favour clarity over scalability, and the tests compare the Spark jobs' results against them. Each query is
stored in the ``sql`` folder next to its job and reads the archive tables through views of the same names.
"""

from importlib.resources import files

SHARED_RELATIONS_PATH = "operators/sql/shared_relations.sql"
SQL_DIRS = ("plans/sql", "streaming/sql")


def _find_sql_files() -> dict:
    entries = (
        entry
        for folder in SQL_DIRS
        for entry in files(__package__).joinpath(folder).iterdir()
    )
    return {entry.name.removesuffix(".sql"): entry for entry in entries}


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(_find_sql_files())


def with_shared_relations(query: str) -> str:
    """Prepend the shared CTEs, such as ``valid_ticks`` and ``names``, to a query to form a complete statement."""
    shared_sql = (
        files(__package__).joinpath(SHARED_RELATIONS_PATH).read_text(encoding="utf-8")
    )
    return f"{shared_sql}\nSELECT * FROM (\n{query}\n)"


def load_job_sql(job_name: str) -> str:
    """Load a job's reference query, including the shared CTEs."""
    return with_shared_relations(
        _find_sql_files()[job_name].read_text(encoding="utf-8")
    )
