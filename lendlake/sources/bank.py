"""DataFrame access to the bank's eight tables, independent of storage location."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendlake.sources import schemas
from lendlake.sources.files import HadoopPath, join_path
from lendlake.sources.schemas import TableSpec
from lendlake.sources.workspace import Workspace


def table_path(base_dir: str, spec: TableSpec) -> str:
    return join_path(base_dir, f"{spec.book_name}.parquet")


def table_exists(spark: SparkSession, base_dir: str, spec: TableSpec) -> bool:
    return HadoopPath(spark, table_path(base_dir, spec)).exists()


def read_table(spark: SparkSession, base_dir: str, spec: TableSpec) -> DataFrame:
    """Read `<base_dir>/bank_<name>.parquet` (a file or directory) with the table's fixed schema."""
    return spark.read.schema(spec.schema).parquet(table_path(base_dir, spec))


def _table(spec: TableSpec) -> property:
    return property(lambda bank: bank.table(spec), doc=spec.schema)


class Bank:
    """The bank's eight tables, loaded lazily so a job only requires the ones it reads."""

    district = _table(schemas.DISTRICT)
    client = _table(schemas.CLIENT)
    account = _table(schemas.ACCOUNT)
    relationship = _table(schemas.RELATIONSHIP)
    card = _table(schemas.CARD)
    loan = _table(schemas.LOAN)
    order = _table(schemas.ORDER)
    trans = _table(schemas.TRANS)

    def __init__(self, open_table: Callable[[TableSpec], DataFrame]) -> None:
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, base_dir: str) -> Bank:
        """Create a `Bank` from the `bank_<name>.parquet` tables in `base_dir`."""
        return cls(lambda spec: read_table(spark, base_dir, spec))

    @classmethod
    def from_workspace(cls, workspace: Workspace) -> Bank:
        """Create a `Bank` from the export tables ingested into `workspace`."""
        return cls(lambda spec: workspace.read_table(spec.loaded_name, spec.schema))

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str | None = None) -> Bank:
        """Create a `Bank` from catalog tables or views named district, client, orderlist, etc."""
        prefix = f"{namespace}." if namespace else ""

        def open_table(spec: TableSpec) -> DataFrame:
            casts = [
                f"CAST({col} AS {sql_type}) AS {col}"
                for col, sql_type in spec.types.items()
            ]
            return spark.table(prefix + spec.loaded_name).selectExpr(*casts)

        return cls(open_table)

    def table(self, spec: TableSpec) -> DataFrame:
        if spec.name not in self._opened:
            self._opened[spec.name] = self._open_table(spec)
        return self._opened[spec.name]

    def replacing(self, **tables: DataFrame) -> Bank:
        """Return a copy with the given tables overridden, e.g. `bank.replacing(card=new_cards)`."""
        unknown_tables = set(tables) - {spec.name for spec in schemas.TABLES}
        if unknown_tables:
            raise ValueError(f"No such tables: {sorted(unknown_tables)}")
        return Bank(
            lambda spec: tables[spec.name] if spec.name in tables else self.table(spec)
        )

    def create_views(self) -> None:
        """Register the tables as temp views for `spark.sql`: district, client, orderlist, etc."""
        for spec in schemas.TABLES:
            self.table(spec).createOrReplaceTempView(spec.loaded_name)


Source = str | Bank


def open_bank(spark: SparkSession, source: Source) -> Bank:
    """Resolve `source`: a `Bank`, a directory of source tables, or a load's output directory."""
    if isinstance(source, Bank):
        return source

    def open_table(spec: TableSpec) -> DataFrame:
        workspace = Workspace(spark, source)
        if workspace.has_table(spec.loaded_name) and not table_exists(
            spark, source, spec
        ):
            return workspace.read_table(spec.loaded_name, spec.schema)
        return read_table(spark, source, spec)

    return Bank(open_table)
