"""DuckDB reference SQL for each query, written against the same tables and not optimized for scale.

Tests compare each ``<function name>.sql`` with the query of the same name. CTEs used by several
statements, such as ``levels``, are defined once in ``shared/``.
"""

import re
from importlib.resources import files


def _read_sql_files(folder) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text()
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(_read_sql_files(files(__name__)))


def get_query_sql(name: str) -> str:
    """Return a query's reference SQL, including the shared CTEs it needs."""
    return prepend_shared_ctes((files(__name__) / f"{name}.sql").read_text())


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs that a statement depends on, directly or transitively."""
    shared_ctes = _read_sql_files(files(__name__) / "shared")
    required_ctes = {}

    def collect_dependencies(text: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
            if name in shared_ctes and name not in required_ctes:
                collect_dependencies(shared_ctes[name])
                required_ctes[name] = shared_ctes[name]

    collect_dependencies(sql)
    cte_sql = ",\n".join(
        f"{name} AS (\n{text})" for name, text in required_ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})" if required_ctes else sql
