"""Registry of all queries by name, with lookup of their reference SQL.

A query is a function that takes a session and a data directory, defined in a package's ``queries``
module. The DuckDB SQL used to test it is stored in the same package as ``sql/<name>.sql``.
"""

import inspect
import re
from pathlib import Path

from platewise.delivery import queries as delivery
from platewise.kitchen import queries as kitchen
from platewise.loyalty import queries as loyalty
from platewise.models import queries as models
from platewise.orders import queries as orders
from platewise.plans import queries as plans
from platewise.quality import queries as quality
from platewise.sources.tables import Query
from platewise.streaming import queries as streaming

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        loyalty,
        orders,
        delivery,
        kitchen,
        quality,
        models,
        plans,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB statement, or ``None`` if it has no SQL equivalent.

    In a SQL file, ``{{name}}`` expands to the library's SQL file of that name as a subquery.
    """
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _render_sql_template(path) if path.exists() else None


def _render_sql_template(path: Path) -> str:
    def render_subquery(match: re.Match) -> str:
        (include_path,) = Path(__file__).parent.glob(f"*/sql/{match[1]}.sql")
        return f"(\n{_render_sql_template(include_path)}\n)"

    return re.sub(
        r"\{\{(\w+)\}\}", render_subquery, path.read_text(encoding="utf-8").strip()
    )
