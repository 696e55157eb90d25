"""Run a job's SQL statement with DuckDB over the same Parquet tables, for comparisons."""

from __future__ import annotations

import os

from quire.schemas import TABLES
from quire.sources.tables import table_path


def duckdb_rows(sql: str, tables_dir: str, extra_views: dict[str, str] | None = None):
    """Execute ``sql`` with every table of ``tables_dir`` registered as a view.

    Returns ``(column_names, rows)``.
    """
    import duckdb

    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = table_path(tables_dir, name)
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        for name, path in (extra_views or {}).items():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, cur.fetchall()
    finally:
        con.close()
