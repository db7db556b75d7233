"""Resolve an environment to its catalog schema and storage folder."""

from __future__ import annotations

import dataclasses
import hashlib
import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from oreline.errors import JobError
from oreline.settings import Environment
from oreline.sources import files
from oreline.sources.layout import TableSpec, quote_identifier, quote_literal
from oreline.sources.tables import Table

log = logging.getLogger(__name__)

SESSION_CATALOG = "spark_catalog"


class TargetNotFoundError(JobError):
    """Raised when a job references a catalog or schema that does not exist."""


@dataclass(frozen=True)
class Schema:
    """The catalog schema holding one environment's tables. Table names are unqualified when ``is_current`` is set."""

    spark: SparkSession
    catalog: str
    name: str
    folder: str
    is_current: bool = False

    @property
    def namespace(self) -> str:
        """``catalog.schema``, quoted for SQL."""
        return f"{quote_identifier(self.catalog)}.{quote_identifier(self.name)}"

    def table(self, spec: TableSpec) -> Table:
        """Return the table defined by ``spec``, whether or not it has been published."""
        return Table(
            self.spark,
            None if self.is_current else self.namespace,
            f"{self.folder}/{spec.name}",
            spec,
        )

    def published_tables(self) -> list[Table]:
        """Return all published tables in this schema, for reading and maintenance."""
        names = (
            name
            for name in files.list_names(self.spark, self.folder)
            if name.isidentifier()
        )
        return [
            table
            for name in names
            if (table := self.table(TableSpec(name, "", ()))).exists()
        ]

    @contextmanager
    def use(self) -> Iterator[Schema]:
        """Set this as the session's current catalog and schema, restoring the previous ones on exit."""
        catalog_api = self.spark.catalog
        previous_catalog = catalog_api.currentCatalog()
        previous_schema = catalog_api.currentDatabase()
        try:
            catalog_api.setCurrentCatalog(self.catalog)
            catalog_api.setCurrentDatabase(quote_identifier(self.name))
            yield dataclasses.replace(self, is_current=True)
        finally:
            catalog_api.setCurrentCatalog(previous_catalog)
            if previous_schema:
                catalog_api.setCurrentDatabase(previous_schema)


@dataclass(frozen=True)
class Warehouse:
    """A storage folder that holds the schemas of any number of environments.

    If ``prefix`` is set, every schema is created in the session catalog under a prefixed name, isolating it from
    the tables of the real environments.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    def schema(self, environment: Environment) -> Schema:
        """Return the environment's schema, creating it if needed.

        If the catalog is not configured, log a warning and fall back to the schema ``<catalog>__<schema>`` in the
        session catalog. This keeps environments isolated on a cluster with a single catalog.
        """
        schema = self._place_of(environment)
        if not self.prefix and not self._knows(environment.catalog):
            log.warning(
                "The session has no catalog %s; %s stands in for it",
                environment.catalog,
                schema.namespace,
            )
        files.make_folder(self.spark, schema.folder)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema.namespace} LOCATION {quote_literal(schema.folder)}"
        )
        return schema

    def existing_schema(self, environment: Environment) -> Schema:
        """Like ``schema``, but raise ``TargetNotFoundError`` for a missing (e.g. misspelled) catalog or schema."""
        schema = self._place_of(environment)
        if files.exists(self.spark, schema.folder) or self.spark.catalog.databaseExists(
            schema.namespace
        ):
            return self.schema(environment)
        catalog_prefix = f"{self.prefix}{environment.catalog.lower()}__"
        folders = files.list_names(self.spark, self.root)
        has_catalog = self._knows(environment.catalog) or any(
            name.startswith(catalog_prefix) for name in folders
        )
        missing = (
            f"schema {environment.schema}"
            if has_catalog
            else f"catalog {environment.catalog}"
        )
        raise TargetNotFoundError(
            f"There is no {missing}: {environment.catalog}.{environment.schema} has not been set up"
        )

    def _place_of(self, environment: Environment) -> Schema:
        schema_name = self.prefix + flat_name(environment)
        folder = files.qualify_path(self.spark, f"{self.root}/{schema_name}")
        if not self.prefix and self._knows(environment.catalog):
            return Schema(self.spark, environment.catalog, environment.schema, folder)
        return Schema(self.spark, SESSION_CATALOG, schema_name, folder)

    def _knows(self, catalog: str) -> bool:
        return (
            catalog == SESSION_CATALOG
            or self.spark.conf.get(f"spark.sql.catalog.{catalog}", None) is not None
        )


def flat_name(environment: Environment) -> str:
    """Combine the catalog and schema names into one valid identifier, ignoring case as SQL does."""
    parts = (environment.catalog.lower(), environment.schema.lower())
    if all(
        re.fullmatch(r"[a-z0-9]+(_[a-z0-9]+)*", part) and len(part) <= 40
        for part in parts
    ):
        return "__".join(parts)
    return "env_" + hashlib.sha256(ascii(parts).encode()).hexdigest()[:24]
