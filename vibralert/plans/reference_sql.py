"""DuckDB SQL stating the result of the jobs that plain SQL can express.

Each statement reads the stored tables registered as views under their own
names; tests run it next to the Spark job and compare the rows.
"""

from pathlib import Path

_HERE = Path(__file__).parent

# Job name -> file holding the SQL that computes the same rows.
REFERENCE_SQL_FILES = {
    "topic_filter": "topic_records.sql",
    "unwrap_envelopes": "envelope_fields.sql",
    "threshold_requests": "threshold_request_bodies.sql",
}


def reference_sql() -> dict:
    """Job name -> SQL text."""
    return {name: (_HERE / file).read_text() for name, file in REFERENCE_SQL_FILES.items()}
