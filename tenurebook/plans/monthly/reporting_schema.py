"""Register the SQL routines and the slice store as persistent objects in the Spark catalog.

Once a schema is published, any session using that catalog can run::

    SELECT * FROM reporting.agent_slices WHERE date_slice = DATE '2025-11-01';
    USE reporting;  -- Spark doesn't support schema-qualified table function calls.
    SELECT * FROM deal_detail(DATE '2025-12-02');

The store and the sources are exposed as views over their paths. A view re-lists its files on every
query, so refreshed and new months appear immediately; a catalog table would cache a stale listing.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenurebook.plans.monthly.routines import (
    ROUTINES,
    SOURCES,
    build_routine_sql,
    get_view_columns,
)
from tenurebook.sources.tables import read_table, table_path
from tenurebook.stores.agent_slices import SliceStore, create_store


def publish_schema(
    spark: SparkSession,
    schema: str,
    data_dir: str,
    out_dir: str,
    as_of: date | None = None,
) -> DataFrame:
    """Publish the routines over ``data_dir`` and the store in ``out_dir``, and return the store.

    A missing store is created first, with the month that is open on ``as_of``. Republishing
    replaces the definitions without modifying stored data. Source files are validated at publish
    time; SQL can't validate files that arrive later, so publish over copies validated by
    ``copy_incremental_load``.
    """
    sources = {table: read_table(spark, data_dir, table) for table in SOURCES}
    create_store(spark, data_dir, out_dir, as_of)
    store = SliceStore(spark, out_dir)
    quoted_schema = _quote_identifier(schema)

    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted_schema}")
    for table, source_df in sources.items():
        path = _quote_identifier(table_path(spark, data_dir, table).qualified())
        columns = ", ".join(get_view_columns(table, source_df))
        spark.sql(
            f"CREATE OR REPLACE VIEW {quoted_schema}.{table} AS SELECT {columns} FROM parquet.{path}"
        )
    for routine in ROUTINES:
        definition = build_routine_sql(routine, f"{quoted_schema}.")
        spark.sql(f"CREATE OR REPLACE FUNCTION {quoted_schema}.{routine}{definition}")
    spark.sql(f"""
        CREATE OR REPLACE VIEW {quoted_schema}.agent_slices AS
        SELECT {", ".join(store.table.schema.names)}
        FROM parquet.{_quote_identifier(store.table.path.qualified())}
        WHERE EXISTS (SELECT * FROM text.{_quote_identifier(store.seal().qualified())})
        """)
    return spark.table(f"{quoted_schema}.agent_slices")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
