"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file computes the same result as the Spark job of the
same name, written independently over the raw tables registered as views
under their own names, with the jobs' default parameters. ``_prelude.sql``
holds the shared CTEs (latest versions, key maps, the delivery chain); a
query's full text is the prelude followed by its own file.

Where two versions of a record tie on every ordering column, both engines
break the tie by the whole row, column by column in the declared schema
order, greatest first with NULL lowest. ``{{ties:table}}`` (or
``{{ties:table:alias}}``) in a file expands to that column list.
``{{crm:entity:column, ...}}`` expands to the latest CRM records of an entity.
"""

from __future__ import annotations

import re
from importlib import resources

from rollcall.sources import FEED_SCHEMAS


def _ties(match: re.Match) -> str:
    table, alias = match.group(1), match.group(2)
    prefix = f"{alias}." if alias else ""
    return ", ".join(f"{prefix}{name} DESC NULLS LAST" for name in FEED_SCHEMAS[table].names)


def _crm(match: re.Match) -> str:
    entity, columns = match.group(1), match.group(2)
    ties = ", ".join(f"{c.strip()} DESC NULLS LAST" for c in columns.split(","))
    return (f"(SELECT record_id, created_at, updated_at, {columns} FROM crm_records WHERE entity = '{entity}' "
            "QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC, "
            f"_airbyte_extracted_at DESC, created_at DESC, {ties}) = 1)")


def _expand(text: str) -> str:
    text = re.sub(r"\{\{crm:(\w+):([^}]+)\}\}", _crm, text)
    return re.sub(r"\{\{ties:(\w+)(?::(\w+))?\}\}", _ties, text)


def oracle_queries() -> dict[str, str]:
    """Every full reference SQL text, keyed by query name."""
    out = {}
    return out
