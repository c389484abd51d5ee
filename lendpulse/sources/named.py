"""Named data sources. Jobs refer to `lending` or `call_center`, and the configuration maps each to a location."""

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from lendpulse.errors import SourceFailure, require_name
from lendpulse.functions.times import Period
from lendpulse.operators.rows import within
from lendpulse.sources.databases import DatabaseTable, read_database
from lendpulse.sources.files import Folder
from lendpulse.sources.schemas import (
    CALL_CENTER,
    LENDING,
    RELATION_SCHEMAS,
    conform_to_schema,
    schema_of,
)
from lendpulse.sources.statements import Statement
from lendpulse.sources.tables import Table

# Read untyped formats as strings, so that type inference cannot drop leading zeros or lose decimal precision.
_TEXT_FORMAT_OPTIONS = {
    "json": {"primitivesAsString": "true", "mode": "FAILFAST"},
    "csv": {"header": "true", "mode": "FAILFAST"},
}


@dataclass(frozen=True)
class RelationMapping:
    """Overrides for a relation whose source table differs from the declared name or schema.

    `table` is the table name in the source. `columns` maps each declared column stored under a different name or
    type to a Spark SQL expression, or to `NULL` if it is missing. `options` are passed to the Spark reader.
    """

    table: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Source(ABC):
    """A folder or database that holds some of the declared relations."""

    spark: SparkSession
    name: str
    location: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    layouts: Mapping[str, RelationMapping] = field(default_factory=dict)

    @abstractmethod
    def table(self, name: str) -> Table | DatabaseTable:
        """Return a table in this source that can be cleared, appended to or upserted into."""

    @abstractmethod
    def _load(self, table_name: str, options: Mapping[str, str]) -> DataFrame:
        """Load a raw table from the source."""

    def _holds_text(self) -> bool:
        return False

    def read(self, relation: str, columns: Sequence[str] = ()) -> DataFrame:
        """Read and validate a relation's declared columns, plus any related date columns that `within` can prune by.

        If `columns` is given, only those are selected, and the other declared columns may be missing from the source.
        """
        declared_schema = schema_of(relation)
        df = self._laid_out(relation)
        selected_cols = columns or declared_schema.names
        expected_schema = StructType(
            [
                column
                for column in declared_schema
                if column.name in {*selected_cols, *df.columns}
            ]
        )
        # A timestamp computed by the mapping may not match its stored date column.
        unmapped_cols = (
            set(selected_cols)
            - self.layouts.get(relation, RelationMapping()).columns.keys()
        )
        date_cols = {
            f"{name}_{grain}" for name in unmapped_cols for grain in ("day", "month")
        }
        date_cols &= {name for name, dtype in df.dtypes if dtype == "date"}
        return conform_to_schema(
            df, expected_schema, f"{self.name}.{relation}", self._holds_text()
        ).select(*selected_cols, *sorted(date_cols))

    def read_whole(self, relation: str) -> DataFrame:
        """Read a relation and validate it against its declared schema, keeping any extra source columns."""
        schema = schema_of(relation)
        return conform_to_schema(
            self._laid_out(relation),
            schema,
            f"{self.name}.{relation}",
            parse_text=self._holds_text(),
        )

    def _laid_out(self, relation: str) -> DataFrame:
        mapping = self.layouts.get(relation, RelationMapping())
        with self.blamed_for(f"cannot read {relation}"):
            df = self._load(
                mapping.table or relation, {**self.options, **mapping.options}
            )
            return df.withColumns(
                {name: expr(expression) for name, expression in mapping.columns.items()}
            )

    def query(
        self,
        statement: str,
        parameters: Mapping[str, Any] | None = None,
        relations: Sequence[str] = (),
        periods: Mapping[str, tuple[str, Period]] | None = None,
    ) -> DataFrame:
        """Run a Spark SQL query over this source's relations.

        `parameters` are bound to `:name` markers as typed values, which prevents SQL injection. Only the relations
        that the query references are loaded. Undeclared source tables must be listed in `relations` and are read
        without schema validation. No other table is accessible, even through `IDENTIFIER(:name)`.

        `periods` maps a relation to a timestamp column and a period to filter it by before the query runs. Unlike a
        predicate in the statement, this enables pruning on a landed table.
        """
        query = Statement(self.spark, statement, parameters)
        extra_tables = {name.lower(): name for name in relations}
        table_names = sorted(query.tables())
        if unknown_tables := [
            name
            for name in table_names
            if name not in RELATION_SCHEMAS
            and not (name in extra_tables and name.isidentifier())
        ]:
            raise ValueError(
                f"list the plain names of the other tables that the statement reads: {unknown_tables}"
            )
        tables = {
            name: (
                self.read(name)
                if name in RELATION_SCHEMAS
                else self._laid_out(extra_tables[name])
            )
            for name in table_names
        }
        for name, (time_col, period) in (periods or {}).items():
            if name not in tables:
                raise ValueError(
                    f"{name} is given a period, but the statement reads only {table_names}"
                )
            tables[name] = within(tables[name], time_col, period)
        return query.run_on(tables)

    @contextmanager
    def blamed_for(self, message: str) -> Iterator[None]:
        """Re-raise Spark errors from the block as a `SourceFailure` for this source."""
        try:
            yield
        except (PySparkException, Py4JJavaError) as error:
            raise SourceFailure(self.name, message) from error


@dataclass(frozen=True)
class FolderSource(Source):
    """A source that reads each relation from a `Table` at `<name>`, falling back to the path `<name>.<format>`."""

    format: str = "parquet"

    def table(self, name: str) -> Table:
        table = self._stored(name)
        raw_file_name = f"{name}.{self.format}"
        if not table.exists() and Folder(self.spark, self.location).exists(
            raw_file_name
        ):
            raise ValueError(
                f"a new table would hide the rows of {raw_file_name} in source {self.name!r}; land it first"
            )
        return table

    def _stored(self, name: str) -> Table:
        if not re.fullmatch(r"\w[\w.-]*", require_name(name, "table")):
            raise ValueError(f"{name!r} is not a plain table name")
        return Table(self.spark, f"{self.location}/{name}")

    def _load(self, table_name: str, options: Mapping[str, str]) -> DataFrame:
        table = self._stored(table_name)
        if table.exists():
            return table.read()
        reader = self.spark.read.format(self.format).options(
            **{**_TEXT_FORMAT_OPTIONS.get(self.format, {}), **options}
        )
        return reader.load(f"{self.location}/{table_name}.{self.format}")

    def _holds_text(self) -> bool:
        return self.format in _TEXT_FORMAT_OPTIONS


@dataclass(frozen=True)
class DatabaseSource(Source):
    """A database whose `location` is a JDBC URL."""

    def table(self, name: str) -> DatabaseTable:
        return DatabaseTable(
            self.spark,
            require_name(name, "table"),
            {**self.options, "url": self.location},
        )

    def _load(self, table_name: str, options: Mapping[str, str]) -> DataFrame:
        return read_database(self.spark, table_name, {**options, "url": self.location})


class Sources:
    """Registry of configured sources, keyed by name."""

    def __init__(self, *sources: Source):
        self._by_name = {
            require_name(source.name, "source"): source for source in sources
        }

    def __getitem__(self, name: str) -> Source:
        if require_name(name, "source") not in self._by_name:
            raise ValueError(
                f"unknown source {name!r}; configured are {sorted(self._by_name)}"
            )
        return self._by_name[name]

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        """Create the lending and call center sources from a single folder of Parquet tables."""
        return cls(
            FolderSource(spark, LENDING, folder),
            FolderSource(spark, CALL_CENTER, folder),
        )

    @classmethod
    def configured(
        cls, spark: SparkSession, source_configs: Mapping[str, Mapping[str, Any]]
    ) -> "Sources":
        """Create sources from configs keyed by name: `url` or `folder` (and `format`), `options` and `relations`.

        Options can reference environment variables as `$NAME`, which keeps passwords out of the configuration.
        """
        sources = []
        for name, config in source_configs.items():
            if ("url" in config) == ("folder" in config):
                raise ValueError(f"source {name!r} needs either a url or a folder")
            mappings = {
                relation: RelationMapping(**mapping)
                for relation, mapping in config.get("relations", {}).items()
            }
            options = {
                key: os.path.expandvars(str(value))
                for key, value in config.get("options", {}).items()
            }
            common_args = (options, mappings)
            if "url" in config:
                sources.append(DatabaseSource(spark, name, config["url"], *common_args))
            else:
                sources.append(
                    FolderSource(
                        spark,
                        name,
                        config["folder"],
                        *common_args,
                        config.get("format", "parquet"),
                    )
                )
        return cls(*sources)


def load(spark: SparkSession, folder: str, relation: str) -> DataFrame:
    """Load a relation from a folder of Parquet tables and validate it against its declared schema."""
    return FolderSource(spark, str(folder), str(folder)).read(relation)
