"""Reference SQL kept beside the operators, one ``<name>.sql`` file per computed relation.

Each file states in plain SQL, over views named like the tables, what one
operator returns with the standard job parameters. Tests run it on DuckDB and
compare the result with the Spark operator.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_FOLDERS = (_HERE, _HERE.parent / "streaming")

# Streams whose final result, once the whole table has arrived, is the batch relation.
SAME_AS_BATCH = {
    "stream_monthly_active_users": "monthly_active_users",
    "stream_product_unique_views": "product_unique_views",
    "stream_quarantine_bad_readings": "quarantine_bad_readings",
    "stream_missing_intervals": "missing_intervals",
    "stream_late_readings": "late_readings",
}


def reference_sql() -> dict[str, str]:
    """Map of relation name to its reference SQL text."""
    sql = {p.stem: p.read_text() for folder in _FOLDERS for p in sorted(folder.glob("*.sql"))}
    for stream, batch in SAME_AS_BATCH.items():
        sql[stream] = sql[batch]
    return dict(sorted(sql.items()))
