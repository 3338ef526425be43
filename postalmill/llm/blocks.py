"""Apply vectorized Python functions to blocks of texts, without splitting any text.

A task's working memory scales with the block size, or with its longest text if that is larger.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postalmill.operators.joins import unique_column_name

# Small enough for the arrays derived from one block to fit in the CPU cache.
BLOCK_BYTES = 1 << 18


def to_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def iter_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `max_bytes`. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield texts[start:stop]
        start = stop


def map_texts(
    text: Column | str, block_func: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply `block_func` to blocks of UTF-8 texts, producing one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [block_func(block.to_pylist()) for block in iter_blocks(texts)]
        )

    return nondeterministic_arrow_udf(process_batch, result_type)(to_utf8(text))


def nondeterministic_arrow_udf(
    func: Callable, result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that the optimizer will not duplicate into filters on its result."""
    return F.arrow_udf(func, result_type).asNondeterministic()


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_name = unique_column_name("_record", df)
    df = df.withColumn(temp_name, struct_column)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_segment_ids(lengths) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
