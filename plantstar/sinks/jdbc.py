"""Writing warehouse tables over JDBC.

Appends go straight to the table. A type 1 merge writes the changed rows to
a staging table (in parallel, from the executors) and applies them with one
``MERGE`` statement, instead of one statement per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def append(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("append")
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()


def stage(df: DataFrame, url: str, staging_table: str, properties: Mapping[str, str] | None = None) -> None:
    """Replace the staging table with ``df``."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", staging_table).mode("overwrite")
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()


def _q(name: str) -> str:
    return "[" + name.replace("]", "]]") + "]"


def merge_statement(target: str, staging: str, key: str, columns: Sequence[str], insert: bool = True,
                    target_key: str | None = None) -> str:
    """T-SQL ``MERGE`` applying a staged batch: update ``columns`` where the key matches, insert the rest.

    A staged NULL overwrites the target value. With ``insert=False`` only
    updates are applied (a keyed update that never inserts).
    """
    tk = target_key or key
    sets = ", ".join(f"t.{_q(c)} = s.{_q(c)}" for c in columns)
    sql = (f"MERGE INTO {target} AS t USING {staging} AS s ON t.{_q(tk)} = s.{_q(key)}\n"
           f"WHEN MATCHED THEN UPDATE SET {sets}")
    if insert:
        cols = [key] + [c for c in columns if c != key]
        names = ", ".join(_q(c) for c in ([tk] + [c for c in columns if c != key]))
        values = ", ".join(f"s.{_q(c)}" for c in cols)
        sql += f"\nWHEN NOT MATCHED BY TARGET THEN INSERT ({names}) VALUES ({values})"
    return sql + ";"
