"""DuckDB reference queries for the per-user views in :mod:`comeback.plans.extracts`."""

from collections.abc import Iterable

SPLIT = "CASE WHEN md5('2:' || user_id) < '4ccccccd' THEN 'test' ELSE 'train' END"

USERS = f"""
SELECT *, {SPLIT} AS split FROM feature_extract
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY row_id) = 1
"""

USER_LABELS = (
    "SELECT user_id, first(y ORDER BY row_id) AS y FROM label_extract GROUP BY user_id"
)

LABELLED_USERS = f"SELECT * FROM ({USERS}) JOIN ({USER_LABELS}) USING (user_id)"


def each(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Render the template for each column (``{c}`` is its name, ``{n}`` its index) and join the results."""
    return separator.join(
        template.format(c=name, n=index) for index, name in enumerate(columns)
    )


def unpivot_sql(table: str, columns: Iterable[str], value_expr: str = "{c}") -> str:
    """Build SQL that unpivots ``columns`` into ``feature``, ``position`` and ``value``, keeping all source columns."""
    select_template = f"SELECT *, '{{c}}' AS feature, {{n}} AS position, {value_expr} AS value FROM {table}"
    return each(select_template, columns, " UNION ALL ")
