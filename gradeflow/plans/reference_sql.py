"""Reference SQL for jobs whose result plain SQL can state.

Each ``.sql`` file beside the job modules computes, in DuckDB over the lab
tables registered as views under their names, the same rows as the job of
the same name. Tests run both and compare them.

NaN tests read ``isnan(CAST(CAST(x AS VARCHAR) AS DOUBLE))``: DuckDB can fold
a plain ``isnan(x)`` to false from Parquet column statistics that leave NaN
out, and the text round trip keeps the value's own test.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` next to the job modules."""
    return (_HERE / f"{name}.sql").read_text()
