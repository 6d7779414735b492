"""Reference SQL for the jobs, run in DuckDB against views named after the input tables.

Each ``<job>.sql`` is stored next to the job's code and defines its expected output; it is not tuned for scale.
Tests compare each job with its reference query. Queries may use the views in ``shared_views.sql``.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def with_shared_views(query: str) -> str:
    return f"{(_PACKAGE_DIR / 'shared_views.sql').read_text('utf-8')}\nSELECT * FROM (\n{query}\n)"


def load_sql_statements() -> dict[str, str]:
    """Map the name of each job with a fully specified result to its reference SQL."""
    return {
        path.stem: with_shared_views(path.read_text("utf-8"))
        for path in sorted(_PACKAGE_DIR.glob("*/**/*.sql"))
    }
