"""DuckDB reference SQL for the queries, used to validate the Spark jobs independently.

`<name>.sql` selects from the six datasets and the shared CTEs in `steps/`, each named after its file.
Where SQL cannot express a full result, `facts/` covers the part that it can.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def exists(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def text(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def read_fact_sql(name: str) -> str:
    return text(f"facts/{name}")


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named query."""
    return with_ctes(text(name))


def with_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs that `select_sql` depends on, in dependency order."""
    available_ctes = {
        path.stem: path.read_text()
        for path in sorted((_SQL_DIR / "steps").glob("*.sql"))
    }
    required_ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for table_name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            if table_name in available_ctes and table_name not in required_ctes:
                collect_dependencies(available_ctes[table_name])
                required_ctes[table_name] = available_ctes[table_name]

    collect_dependencies(select_sql)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in required_ctes.items()
    )
    return (
        f"WITH {definitions}\nSELECT * FROM (\n{select_sql})"
        if required_ctes
        else select_sql
    )
