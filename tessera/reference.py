"""Reference SQL of the jobs whose result plain SQL can state.

Each ``.sql`` file sits beside the code of the job it checks and is named
after the job. The SQL is written for DuckDB over the input tables
registered as views under their names; the tests run it and compare the
results with the Spark jobs.
"""

from __future__ import annotations

import os

PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text, for every ``.sql`` file of the package."""
    out = {}
    for folder, _, files in os.walk(PACKAGE_DIR):
        for name in sorted(files):
            if name.endswith(".sql"):
                with open(os.path.join(folder, name), encoding="utf-8") as fh:
                    out[name[:-4]] = fh.read()
    return out
