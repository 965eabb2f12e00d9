"""Pack many narrow rows into a few wide ones, which are much cheaper to shuffle, sort and join."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType


def pack_adjacent_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group rows by `keys` within each Arrow batch, collecting the other columns into arrays.

    There is no shuffle or sort, and each task holds one batch at a time, so a key may appear in several output rows.
    """
    value_columns = [name for name in df.columns if name not in keys]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                list(keys), use_threads=False
            )
            aggregated = groups.aggregate([(name, "list") for name in value_columns])
            columns = {key: aggregated[key] for key in keys} | {
                name: aggregated[f"{name}_list"] for name in value_columns
            }
            yield from pa.table(columns).to_batches()

    fields = [StructField(key, df.schema[key].dataType) for key in keys]
    fields += [
        StructField(name, ArrayType(df.schema[name].dataType)) for name in value_columns
    ]
    return df.mapInArrow(pack_batches, StructType(fields))
