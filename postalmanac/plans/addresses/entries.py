"""Normalize address entries and directory rows for comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from postalmanac.functions.addresses import address_head, house_number
from postalmanac.functions.codes import normal_code
from postalmanac.functions.text import fold

_HOLDOUT_MODULUS = 5


def is_held_out(id_column: str) -> Column:
    """Flag rows whose labels are held out of training for evaluation. All rows are still scored."""
    return col(id_column) % _HOLDOUT_MODULUS == 0


def composite_key(*columns: Column | str) -> Column:
    """Concatenate normalized strings, which never contain the separator; null if any is null."""
    delimited = [item for column in columns for item in (lit("|"), column)]
    return concat(*delimited[1:])


def folded_entries(entries: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated entries with ``address_id`` and the requested source or derived columns.

    ``uf``, ``municipio`` and ``bairro`` are normalized. The derived columns are the normalized
    ``cep`` and ``street``, the house ``number``, and ``town``, a state and municipality key.
    """
    normalized_cols = {name: fold(name) for name in ("uf", "municipio", "bairro")}
    derived_cols = {
        "cep": normal_code("cep_text"),
        "street": fold(address_head("endereco")),
        "number": house_number("endereco"),
    }
    return (
        entries.withColumns(normalized_cols | derived_cols)
        .withColumn("town", composite_key("uf", "municipio"))
        .select("address_id", *columns)
        .distinct()
    )


def normalize_directory(directory: DataFrame) -> DataFrame:
    """Return directory codes and sources with address columns normalized to match the entries."""
    normalized_cols = {name: fold(name) for name in ("uf", "municipio", "bairro")}
    return (
        directory.withColumns(normalized_cols | {"street": fold("logradouro")})
        .withColumn("town", composite_key("uf", "municipio"))
        .select("cep", "src", "src_id", *normalized_cols, "street", "town")
    )
