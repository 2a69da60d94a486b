"""Plain SQL statements of what the jobs return, for checking them with another engine.

Each ``<job>.sql`` file states one job's result over the raw tables, written
for DuckDB with the tables registered as views under their own names. Files
starting with ``_`` are shared fragments, pulled in by ``{name}`` or
``{name:source:keys}`` placeholders.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

HERE = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{([a-z_]+)(?::([a-z_]*):([a-z_]*))?\}")


def _id_list(column: str) -> str:
    return (
        f"list_filter(list_transform(list_filter(list_transform(string_split({column}, ','), "
        f"lambda p: trim(p, ' ')), lambda p: regexp_full_match(p, '[0-9]+')), lambda p: TRY_CAST(p AS BIGINT)), lambda x: x IS NOT NULL)"
    )


_FRAGMENTS = {
    "ad_clicks": "_ad_clicks",
    "strict_visits": "_strict_visits",
    "conditions": "parse_job_conditions",
    "task_visits": "_task_visits",
    "report_actions": "_report_actions",
    "session_touches": "_session_touches",
    "stream_bans": "_stream_bans",
    "admitted": "_admitted",
    "task_session_distribution": "task_session_distribution",
    "task_top_categories": "task_top_categories",
    "offline_report": "offline_report",
}


def _expand(text: str, src: str = "", by: str = "") -> str:
    def sub(m: re.Match) -> str:
        name, source, keys = m.group(1), m.group(2), m.group(3)
        if name == "src":
            return src
        if name == "by":
            return by
        if name == "pay_ids":
            return _id_list("pay_category_ids")
        if name == "order_ids":
            return _id_list("order_category_ids")
        if name == "pay_products":
            return _id_list("pay_product_ids")
        if name == "order_products":
            return _id_list("order_product_ids")
        body = _strip_comments((HERE / f"{_FRAGMENTS[name]}.sql").read_text())
        if source is None:
            return _expand(body)
        table = f"({_expand('{' + source + '}')})" if source in _FRAGMENTS else source
        return _expand(body, table, f"{keys}," if keys else "")

    return _PLACEHOLDER.sub(sub, text)


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def names() -> list[str]:
    """Jobs that have a SQL statement."""
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))


@cache
def sql_for(job: str) -> str:
    """The expanded SQL statement of ``job``."""
    return _expand(_strip_comments((HERE / f"{job}.sql").read_text()))
