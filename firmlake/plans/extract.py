"""Reader for an ingested extract of the register that applies the silver rules on read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.columns import assign_column_names
from firmlake.plans.recipes import (
    conform_code_list,
    conform_companies,
    conform_establishments,
)
from firmlake.register import ACTIVE_CODE, COMPANIES, ESTABLISHMENTS, DatasetSpec
from firmlake.session import run_for_each
from firmlake.sources.files import Files, join_path
from firmlake.sources.tables import read_table


class Extract:
    """A directory with one Parquet table per dataset, named ``<name>`` or ``<name>.parquet``.

    A lake's bronze layer has this layout. All reads are lazy, so a report scans only the columns
    that it and the silver rules use.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        base_path = join_path(self.folder, name)
        return (
            f"{base_path}.parquet"
            if Files(self.spark).exists(f"{base_path}.parquet")
            else base_path
        )

    def version(self, spec: DatasetSpec) -> str:
        """Return a short fingerprint of a dataset's current files, which changes when it is re-ingested."""
        return Files(self.spark).version(self.path(spec.name))

    def landed(self, spec: DatasetSpec) -> DataFrame:
        """Read a raw dataset, assigning column names by position."""
        return assign_column_names(
            read_table(self.spark, self.path(spec.name)), spec.columns
        )

    def landed_tables(
        self, specs: Sequence[DatasetSpec]
    ) -> dict[DatasetSpec, DataFrame]:
        """Read several raw datasets, listing their files concurrently."""
        return run_for_each(self.spark, self.landed, specs)

    def establishments(self) -> DataFrame:
        """Return the valid establishments with typed columns and ``uf`` uppercased."""
        return conform_establishments(self.landed(ESTABLISHMENTS), normalize_case=True)

    def active_establishments(self) -> DataFrame:
        """Return the active subset of ``establishments``. The status filter is pushed down to the Parquet scan."""
        active = self.landed(ESTABLISHMENTS).filter(
            F.col("st_cadastral") == ACTIVE_CODE
        )
        return conform_establishments(active, normalize_case=True)

    def companies(self) -> DataFrame:
        """Return one valid row per company."""
        return conform_companies(self.landed(COMPANIES))

    def names(self, spec: DatasetSpec) -> DataFrame:
        """Return a code list with one row per code and the names as delivered."""
        return conform_code_list(self.landed(spec))
