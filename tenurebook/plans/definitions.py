"""Reference SQL definitions of the reports, in DuckDB's dialect.

Each ``<report>.sql``, next to the report's module, specifies the expected output and is not tuned
for scale. Analysts can run it on a small copy of the tables, and the tests compare the Spark jobs
against it. ``terms.sql`` defines the relations that these files share.
"""

from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent.parent
TERMS_FILE = Path(__file__).with_name("terms.sql")


def find_definition_files(directory: Path = PACKAGE_FOLDER) -> dict[str, Path]:
    """Return the SQL definition files under a directory, keyed by report name."""
    return {
        path.stem: path
        for path in sorted(directory.rglob("*.sql"))
        if path != TERMS_FILE
    }


def build_definition_sql(sql_file: Path) -> str:
    """Build a single SQL statement that queries views named after the source tables."""
    shared_sql, report_sql = (
        path.read_text(encoding="utf-8") for path in (TERMS_FILE, sql_file)
    )
    return f"{shared_sql}\nSELECT * FROM (\n{report_sql})"
