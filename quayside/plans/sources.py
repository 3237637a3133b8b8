"""The ``source`` setting of the extract and control tasks."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.documents.collection import read_json_lines
from quayside.documents.selection import Selection
from quayside.errors import ConfigError
from quayside.schedule.placeholders import DatedQuery
from quayside.sources.database import Connection, fetch, query_tables
from quayside.sources.datasets import SCHEMAS, create_literal_df


@dataclass(frozen=True)
class Source:
    """Data source for a query. Exactly one of ``tables``, ``connection`` and ``documents`` must be set.

    ``tables`` maps table names to Parquet paths for Spark SQL; if it is empty, the session catalog
    is used. ``connection`` names a database, which is queried in its native SQL dialect. ``documents``
    is the path of a Parquet collection, or a glob pattern of JSON Lines files, for a document query.
    """

    tables: dict[str, str] | None = None
    connection: str | None = None
    documents: str | None = None
    split_column: str | None = None
    ranges: int = 1
    upper_bounds: tuple[int, ...] = ()
    fetch_size: int = 10_000

    def __post_init__(self):
        if [self.tables, self.connection, self.documents].count(None) != 2:
            raise ConfigError("give exactly one of tables, connection and documents")

    def check(self, spark: SparkSession, query: DatedQuery, pos_dt: date) -> None:
        """Validate the query and source settings without accessing the source."""
        bound_query = query.bind(pos_dt)
        if self.connection:
            Connection.named(self.connection)
        if self.documents:
            Selection.of(
                create_literal_df(spark, [], SCHEMAS["campaign_docs"]), bound_query
            )

    def rows(self, spark: SparkSession, query: str) -> DataFrame:
        if self.documents:
            return Selection.of(self.collection(spark), query).rows
        if self.connection:
            connection = Connection.named(self.connection)
            return fetch(
                spark,
                connection,
                query,
                self.split_column,
                self.ranges,
                self.upper_bounds,
                self.fetch_size,
            )
        return query_tables(spark, query, self.tables)

    def as_written(
        self, spark: SparkSession, query: str, column_names: Sequence[str]
    ) -> DataFrame:
        """Run SQL once, without range partitioning, to preserve row order. Its columns do not need aliases."""
        if self.connection:
            return Connection.named(self.connection).read(
                spark, query, self.fetch_size, column_names
            )
        return query_tables(spark, query, self.tables)

    def collection(self, spark: SparkSession) -> DataFrame:
        if self.documents.endswith((".json", ".jsonl", ".ndjson")):
            return read_json_lines(spark, self.documents)
        return spark.read.schema(SCHEMAS["campaign_docs"]).parquet(self.documents)
