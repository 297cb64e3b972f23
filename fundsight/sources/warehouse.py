"""A warehouse of Parquet tables, registered in the Spark catalog for SQL access."""

import hashlib
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundsight.functions.text import quoted
from fundsight.sources import files
from fundsight.sources.raw_table import (
    MONTH_COLUMN,
    NULL_PARTITION,
    STORED_SCHEMA,
    RawTable,
    month_of,
)
from fundsight.sources.scratch import new_scratch_path
from fundsight.sources.versions import WRITE_ID, TableVersions

# Table property holding a hash of the definition, used to detect outdated catalog entries.
_DEFINITION_PROPERTY = "fundsight.definition"


class Warehouse:
    """Versioned tables under ``root``, one folder per table. A table stays readable while it is being replaced.

    With a ``database``, they are registered as external tables alongside permanent views, and switching versions takes
    a single ALTER statement. Without one, they are registered as temporary views and the shared metastore is untouched.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        if not root:
            raise ValueError("the warehouse folder is required")
        if database is not None and not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"not a valid database name: {database!r}")
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.database = database
        self._prefix = f"{database}." if database else f"fundsight_{uuid.uuid4().hex}_"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse under the shared checkpoint folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        return files.join(self.root, name)

    def catalog_name(self, name: str) -> str:
        """Return the SQL identifier of a table or view."""
        return self._prefix + name

    def is_registered(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.catalog_name(name))

    def versions(self, name: str) -> TableVersions:
        return TableVersions(self.spark, self.path(name))

    def raw_table(self, name: str) -> RawTable:
        return RawTable(self.spark, self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically overwrite a table, including its column comments, and read it back."""
        path = self.versions(name).replace(df)
        self.register(name, df.schema, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read the latest or a given version of a table written by any session. Raises if it was never built."""
        return self.versions(name).read(version)

    def register(
        self, name: str, schema: StructType, path: str, partition_by: str = ""
    ) -> None:
        """Create or refresh the catalog entry for the files currently at ``path``."""
        table = self.catalog_name(name)
        location = quoted(path)
        definition = f"({schema.toNullable().toDDL()}) USING parquet"
        if not self.database:
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {table} {definition} OPTIONS (path {location})"
            )
            return
        definition += f" PARTITIONED BY ({partition_by})" if partition_by else ""
        if self._is_defined_as(name, definition):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
            self.spark.catalog.refreshTable(table)
        else:
            self._drop_external_table(name)
            self.spark.sql(
                f"CREATE TABLE {table} {definition} LOCATION {location} {_tblproperties_clause(definition)}"
            )

    def register_raw(self, name: str) -> None:
        """Register the current version of a raw table in the catalog. Filters on its month column prune partitions.

        With a database, this is a view that selects the current partitions from a table of all published partitions.
        """
        raw = self.raw_table(name)
        view = self.catalog_name(name)
        base_table = self.catalog_name(f"{name}_partitions")
        if not self.database:
            raw.read().createOrReplaceTempView(view)
            return
        folders = raw.folders()
        schema = StructType([*STORED_SCHEMA]).add(WRITE_ID, "string")
        self.register(
            f"{name}_partitions", schema, raw.path, f"{WRITE_ID}, {MONTH_COLUMN}"
        )
        if folders:
            self.spark.sql(
                f"ALTER TABLE {base_table} ADD IF NOT EXISTS {' '.join(map(_partition_clause, folders))}"
            )
        folder_expr = f"concat('{WRITE_ID}=', {WRITE_ID}, '/{MONTH_COLUMN}=', nvl(string({MONTH_COLUMN}), '{NULL_PARTITION}'))"
        current_folders = ", ".join(map(quoted, folders or [""]))
        query = f"SELECT {', '.join(STORED_SCHEMA.names)} FROM {base_table} WHERE {folder_expr} IN ({current_folders})"
        if (
            self.is_registered(name)
            and self.spark.catalog.getTable(view).tableType == "VIEW"
        ):
            self.spark.sql(f"ALTER VIEW {view} AS {query}")
        else:
            self._drop_external_table(name)
            self.spark.sql(f"CREATE VIEW {view} AS {query}")

    def create_view(
        self, name: str, query: str, column_comments: Mapping[str, str]
    ) -> DataFrame:
        """Create or replace a view with a comment on each column. The view reflects changes to its base tables."""
        view = self.catalog_name(name)
        columns = ", ".join(
            f"{column} COMMENT {quoted(comment)}"
            for column, comment in column_comments.items()
        )
        if not self.database:
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {view} ({columns}) AS {query}"
            )
        # Spark replaces a permanent view by dropping it first, so skip views whose definition is unchanged.
        elif not self._is_defined_as(name, columns + query):
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} ({columns}) {_tblproperties_clause(columns + query)} AS {query}"
            )
        return self.spark.table(view)

    def _is_defined_as(self, name: str, definition: str) -> bool:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {quoted(self.root)}"
        )
        if not self.is_registered(name):
            return False
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.catalog_name(name)}").collect()
        )
        return properties.get(_DEFINITION_PROPERTY) == _hash_definition(definition)

    def _drop_external_table(self, name: str) -> None:
        table = self.catalog_name(name)
        if (
            self.is_registered(name)
            and self.spark.catalog.getTable(table).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{table} exists and is not an external table; dropping it could delete its data"
            )
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def _partition_clause(folder: str) -> str:
    write_id = folder.split("/")[0].partition("=")[2]
    month = month_of(folder)
    return f"PARTITION ({WRITE_ID} = {quoted(write_id)}, {MONTH_COLUMN} = {quoted(str(month)) if month else 'NULL'})"


def _tblproperties_clause(definition: str) -> str:
    return (
        f"TBLPROPERTIES ('{_DEFINITION_PROPERTY}' = '{_hash_definition(definition)}')"
    )


def _hash_definition(definition: str) -> str:
    return hashlib.sha256(definition.encode()).hexdigest()
