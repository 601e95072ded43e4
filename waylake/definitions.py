"""Reference SQL definitions of each job's output.

Each package's ``sql`` folder defines its jobs' results in DuckDB SQL, querying views named after
the input tables. The queries are not written to scale: they use unbounded windows and all-pairs
comparisons. This keeps them easy to read and gives the tests an independent reference.
"""

from importlib.resources import files


def with_shared_ctes(statement: str) -> str:
    """Prepend the CTEs shared by all definitions, such as ``fixes``, to a statement."""
    shared_ctes = (
        files("waylake.records").joinpath("terms.sql").read_text(encoding="utf-8")
    )
    return f"{shared_ctes}SELECT * FROM (\n{statement})"


def load_sql_definition(package: str, name: str) -> str:
    """Load ``<package>/sql/<name>.sql`` and prepend the shared CTEs."""
    return with_shared_ctes(
        (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )
