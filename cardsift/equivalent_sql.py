"""Load the DuckDB SQL reference implementation of a query.

The statements live in a `sql` directory next to the code they describe. They define only the
expected result and ignore scalability, so they serve as test oracles and as concise documentation
of each query.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable


def prepend_shared_views(statement: str) -> str:
    """Define the views `history`, `delivered`, `typed`, `clean` and `curated` for a statement."""
    views_sql = (files("cardsift.sources") / "sql" / "shared_views.sql").read_text(
        encoding="utf-8"
    )
    return f"{views_sql}\nSELECT * FROM (\n{statement}\n)"


def exists(package: str, query: str) -> bool:
    return _get_sql_path(package, query).is_file()


def load(package: str, query: str) -> str:
    """Return the complete SQL statement for a query in a package such as `reports`."""
    return prepend_shared_views(
        _get_sql_path(package, query).read_text(encoding="utf-8")
    )


def _get_sql_path(package: str, query: str) -> Traversable:
    return files(f"cardsift.{package}") / "sql" / f"{query}.sql"
