"""Helpers for building test data and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmlake.changes.updates import UPDATE_SCHEMA
from firmlake.plain_sql import expand_sql
from firmlake.plans.extract import Extract
from firmlake.plans.recipes import conform_companies, conform_establishments
from firmlake.register import (
    CATALOGUE,
    COMPANIES,
    ESTABLISHMENTS,
    PARTNERS,
    DatasetSpec,
)


def establishment(cnpj: str = "00000001", **values) -> dict:
    """Build a valid synthetic bronze establishment row, with ``values`` overriding the defaults."""
    defaults = {
        "cnpj": cnpj,
        "cnpj_ordem": "0001",
        "cnpj_verificador": "00",
        "identificador_mtz_fil": "1",
        "st_cadastral": "02",
        "dt_st_cadastral": "20100104",
        "dt_inicio": "20100104",
        "cod_cnaes": "0111301",
        "uf": "SP",
        "cod_municipio": "0001",
    }
    return dict.fromkeys(ESTABLISHMENTS.columns) | defaults | values


def company(cnpj: str = "00000001", **values) -> dict:
    """Build a valid synthetic bronze company row, with ``values`` overriding the defaults."""
    defaults = {
        "cnpj": cnpj,
        "razao_social": f"FIRMA {cnpj}",
        "cod_natureza_juridica": "2062",
        "capital_social": "1000,00",
    }
    return dict.fromkeys(COMPANIES.columns) | defaults | values


def person_partner_row(
    cnpj: str, name: str | None, tax_id: str | None, **values
) -> dict:
    """Build a synthetic row for an individual who is a partner in the company."""
    partner = {
        "cnpj": cnpj,
        "identificador_socio": "2",
        "nome_socio": name,
        "cnpj_cpf_socio": tax_id,
    }
    return dict.fromkeys(PARTNERS.columns) | partner | values


def ownership_row(owner_cnpj: str, owned_cnpj: str, **values) -> dict:
    """Build a partner row recording that one company owns another."""
    return person_partner_row(
        owned_cnpj,
        f"FIRMA {owner_cnpj}",
        f"{owner_cnpj}000100",
        identificador_socio="1",
        **values,
    )


def update(
    update_id: int,
    changed_at: str,
    change_kind: str = "U",
    received_at: str | None = None,
    **values,
) -> dict:
    """Build an update event with a valid establishment record. ``received_at`` defaults to ``changed_at``."""
    header = {
        "update_id": update_id,
        "changed_at": datetime.fromisoformat(changed_at),
        "received_at": datetime.fromisoformat(received_at or changed_at),
        "change_kind": change_kind,
    }
    return header | establishment(**values)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to keep Python workers out of the query plan."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_updates_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, UPDATE_SCHEMA, rows)


def silver_establishments(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return conform_establishments(
        make_df(spark, ESTABLISHMENTS.schema, rows), normalize_case=True
    )


def silver_companies(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return conform_companies(make_df(spark, COMPANIES.schema, rows))


def evaluate(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> dict:
    """Evaluate an expression over the ``text`` column and return a mapping from each input to its result."""
    return dict(
        make_df(spark, "text string", [(text,) for text in texts])
        .select("text", expression)
        .collect()
    )


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def stopping_before(table: str) -> Iterator[None]:
    """Simulate a crash before a Parquet write to a path containing ``table``, and assert that the block raises."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer: DataFrameWriter, path: str, **options) -> None:
        if f"/{table}" in path:
            raise InterruptedError("stopped by the test")
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", write_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def encode_delivery_line(record: dict) -> bytes:
    """Encode a record as a quoted, semicolon-delimited Latin-1 line of a delivery file."""
    fields = (
        '"' + (value or "").replace('"', '""').replace("\n", " ") + '"'
        for value in record.values()
    )
    return ";".join(fields).encode("latin-1", "replace")


def write_delivery_file(path: Path, records: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        b"".join(encode_delivery_line(record) + b"\n" for record in records)
    )


def write_extract(
    spark: SparkSession, folder: Path, tables: Mapping[DatasetSpec, Sequence[dict]]
) -> Extract:
    """Write a bronze extract with the given rows; all other datasets are written empty."""
    for spec in CATALOGUE:
        write_rows(folder / f"{spec.name}.parquet", spec.schema, tables.get(spec, []))
    return Extract(spark, str(folder))


def write_rows(path: Path, schema: StructType, rows: Sequence[dict]) -> None:
    """Write literal rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def list_data_files(path: str) -> list[Path]:
    """Recursively list the Parquet part files under a directory, sorted by path."""
    return sorted(Path(path).rglob("part-*.parquet"))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, so rounding errors do not reorder rows."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (
                value is not None,
                0 if value is None or isinstance(value, float) else value,
            )
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two multisets of rows are equal, comparing floats to nine significant digits."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        if isinstance(left, list) and isinstance(right, list):
            return [
                item.asDict() if isinstance(item, Row) else item for item in left
            ] == right or left == right
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def open_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the extract."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def run_query(connection: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    """Run a query and return its rows, expanding each ``${name}`` to the library's SQL statement of that name."""
    return connection.execute(expand_sql(sql)).fetchall()


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame has the same columns and rows as the query result, which must be non-empty."""
    cursor = connection.execute(sql)
    expected_columns = [column[0] for column in cursor.description]
    expected_rows = cursor.fetchall()
    assert sorted(df.columns) == sorted(expected_columns)
    assert expected_rows, "an empty result proves nothing"
    assert_same_rows(collect_sorted_rows(df.select(*expected_columns)), expected_rows)
