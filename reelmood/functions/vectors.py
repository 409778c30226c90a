"""Build, concatenate and unpack Spark ML vector columns entirely in the JVM."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType


def vector_size(vector: str | Column) -> Column:
    fields = F.unwrap_udt(vector)
    return F.coalesce(fields["size"], F.size(fields["values"]))


def active_entries(vector: str | Column) -> Column:
    """Return active entries as ``struct<indices, values>``. Dense vectors include every index."""
    fields = F.unwrap_udt(vector)
    indices = F.coalesce(
        fields["indices"], F.sequence(F.lit(0), F.size(fields["values"]) - 1)
    )
    return F.struct(indices.alias("indices"), fields["values"].alias("values"))


def sparse_vector(size: int | Column, indices: Column, values: Column) -> Column:
    """Build a sparse vector from ascending ``indices`` and their ``values``.

    Spark has no function to build one from arrays, so this uses a lossless JSON round trip.
    """
    fields = F.lit(0), F.lit(size), indices, values
    udt_struct = F.struct(
        *(col.alias(name) for col, name in zip(fields, VectorUDT.sqlType().names))
    )
    vector_json = F.to_json(F.struct(udt_struct.alias("vector")))
    return F.from_json(vector_json, StructType([StructField("vector", VectorUDT())]))[
        "vector"
    ]


def as_vector(df: DataFrame, col_name: str, size: int | None = None) -> Column:
    """Coerce a vector, array or ``struct<indices, values>`` to a vector. Structs need ``size``."""
    col = F.col(col_name)
    match df.schema[col_name].dataType:
        case ArrayType():
            return array_to_vector(col)
        case StructType():
            return sparse_vector(size, col["indices"], col["values"])
    return col


def assemble_features(
    df: DataFrame, output_col: str, *inputs: tuple[Column, int]
) -> DataFrame:
    """Concatenate vector or numeric columns of the given sizes into ``output_col``."""
    input_names = [f"_part_{i}" for i in range(len(inputs))]
    # Size metadata stops VectorAssembler from running a job to infer sizes. It is only used to
    # generate attribute names, which are serialized with every later task, so declare a size of 1.
    sized_cols = [
        col.alias(name, metadata={"ml_attr": {"num_attrs": 1}})
        for name, (col, _) in zip(input_names, inputs)
    ]
    assembler = VectorAssembler(inputCols=input_names, outputCol="_whole")
    assembled_df = assembler.transform(df.select("*", *sized_cols))
    total_size = sum(size for _, size in inputs)
    sized_df = assembled_df.withMetadata(
        "_whole", {"ml_attr": {"num_attrs": total_size}}
    )
    return sized_df.withColumn(output_col, F.col("_whole")).drop("_whole", *input_names)
