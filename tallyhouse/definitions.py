"""Reference SQL definitions of the job results, stored in the `sql` directory next to each job.

The queries run on DuckDB against the input tables and are not written to scale. The test suite
uses them to compute the expected output of the Spark jobs.
"""

from pathlib import Path


def load_sql_definitions() -> dict[str, str]:
    """Return the SQL text of every job that has a reference query, keyed by job name."""
    files = sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
