"""Readers that load the source tables with their declared schemas."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from payment_insights.sources import schemas
from payment_insights.sources.locations import Location
from payment_insights.sources.outputs import is_write_incomplete
from payment_insights.sources.schemas import Field, TableSpec

CATALOG_PREFIX = "catalog:"


class Tables:
    """Reader for tables in a directory, or in a database specified as `catalog:<database>`.

    In a directory, each table is either a `<name>.parquet` file or directory, or a `<name>`
    directory. This lets any job read the output of a load job. A missing table raises an error.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._source = str(data_dir)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared schema, avoiding schema inference."""
        if table_name := self._name_in_catalog(spec):
            return conform_table(self.spark.table(table_name), spec)
        path = str(self.locate(spec))
        return self.spark.read.schema(spec.schema).parquet(path).select(spec.columns)

    def read_as_stored(self, spec: TableSpec) -> DataFrame:
        """Read a table with its stored schema instead of the declared one."""
        if table_name := self._name_in_catalog(spec):
            return self.spark.table(table_name)
        return self.spark.read.parquet(str(self.locate(spec)))

    def stream(self, spec: TableSpec, **options: int) -> DataFrame:
        """Read a table as a stream of its existing rows, followed by newly appended rows."""
        reader = self.spark.readStream.options(**options)
        if table_name := self._name_in_catalog(spec):
            return conform_table(reader.table(table_name), spec)
        # The streaming file source accepts a single file only if its path is a glob pattern.
        file = self.single_file(spec)
        path = f"{file.parent}/{{{file.name}}}" if file else str(self.locate(spec))
        return reader.schema(spec.schema).parquet(path).select(spec.columns)

    def locate(self, spec: TableSpec) -> Location:
        """Resolve a table's file or directory within the data directory."""
        data_dir = Location(self.spark, self._source)
        if (parquet_path := data_dir / f"{spec.name}.parquet").exists():
            return parquet_path
        if is_write_incomplete(table_dir := data_dir / spec.name):
            raise FileNotFoundError(f"the job that writes {table_dir} hasn't finished")
        if not table_dir.exists():
            raise FileNotFoundError(f"there is no table {spec.name} in {data_dir}")
        return table_dir

    def single_file(self, spec: TableSpec) -> Location | None:
        """Return the location of a single-file table, or None for a directory or catalog table."""
        if self._name_in_catalog(spec):
            return None
        return location if (location := self.locate(spec)).is_file() else None

    def _name_in_catalog(self, spec: TableSpec) -> str | None:
        if not self._source.startswith(CATALOG_PREFIX):
            return None
        return f"{self._source.removeprefix(CATALOG_PREFIX)}.{spec.name}"

    @cached_property
    def users(self) -> DataFrame:
        return self.read(schemas.USERS)

    @cached_property
    def wallets(self) -> DataFrame:
        return self.read(schemas.WALLETS)

    @cached_property
    def transactions(self) -> DataFrame:
        return self.read(schemas.TRANSACTIONS)

    @cached_property
    def flags(self) -> DataFrame:
        return self.read(schemas.FLAGS)

    @cached_property
    def loans(self) -> DataFrame:
        return self.read(schemas.LOANS)

    @cached_property
    def feed(self) -> DataFrame:
        return self.read(schemas.FEED)

    @cached_property
    def routes(self) -> DataFrame:
        return self.read(schemas.ROUTES)

    @cached_property
    def repayments(self) -> DataFrame:
        return self.read(schemas.REPAYMENTS)

    @cached_property
    def defaults(self) -> DataFrame:
        return self.read(schemas.DEFAULTS)


def conform_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select, order and cast the columns of `df` to match the declared schema.

    Missing columns are filled with their default value, or null; existing nulls are preserved.
    Undeclared columns are dropped.
    """
    source_columns = {name.lower() for name in df.columns}
    if spec.key not in source_columns:
        raise ValueError(f"the source of {spec.name} lacks its key column {spec.key}")

    def resolve_column(field: Field) -> Column:
        return col(field.name) if field.name in source_columns else lit(field.default)

    return df.select(
        [
            resolve_column(field).cast(field.type).alias(field.name)
            for field in spec.fields
        ]
    )
