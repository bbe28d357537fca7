"""Vectorized operations on text batches, and an Arrow UDF wrapper to run them on Spark columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

ArrayLike = pa.Array | np.ndarray | list


class WordBatch(NamedTuple):
    """The flattened words of a text batch; text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    values: pa.LargeStringArray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def map_texts(
    compute: Callable[[pa.LargeStringArray], ArrayLike | Mapping[str, ArrayLike]],
    result_type: str,
    text: Column | str = "text",
    slice_bytes: int = 1 << 19,
) -> Column:
    """Apply ``compute`` to a text column as an Arrow UDF. A mapping result becomes a struct.

    ``compute`` receives valid UTF-8 with nulls replaced by empty strings, in slices of about
    ``slice_bytes`` to bound memory use. A longer text is passed whole in its own slice.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = map(compute, iter_text_slices(texts, slice_bytes))
        return pa.concat_arrays([_as_arrow(result, arrow_type) for result in results])

    return arrow_udf(process_batch, spark_type)(make_valid_utf8(text))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, replacing any column with the same name."""
    temp_col = unique_column_name(df.columns, "result")
    return _flatten_struct(df.withColumn(temp_col, struct_col), temp_col)


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the fields of the ``row`` struct plus ``extra_cols``, which override same-named fields.

    Documents are wrapped in this struct during joins to avoid column name collisions.
    """
    temp_col = unique_column_name(
        [*df.schema["row"].dataType.names, *extra_cols], "added"
    )
    return _flatten_struct(
        df.select("row.*", struct(*extra_cols).alias(temp_col)), temp_col
    )


def unique_column_name(columns: Iterable[str], name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with any of ``columns``."""
    existing_names = {column.lower() for column in columns}
    while name in existing_names:
        name += "_"
    return name


def word_count(text: Column | str = "text") -> Column:
    """Count the words in a text using ``split_words``; return 0 for null."""
    return map_texts(lambda texts: split_words(texts).counts, "bigint", text)


def split_words(texts: pa.LargeStringArray) -> WordBatch:
    """Split texts into words on ASCII whitespace (0x20 and 0x09 to 0x0D)."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    # Leading and trailing whitespace produces empty tokens.
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return WordBatch(
        tokens.filter(is_word),
        counts_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def as_bytes(texts: pa.LargeStringArray) -> list[bytes]:
    """Return the texts as UTF-8 bytes. ``bytes.split`` finds the same words as ``split_words``."""
    return texts.view(pa.large_binary()).to_pylist()


def iter_text_slices(
    texts: pa.Array, slice_bytes: int
) -> Iterator[pa.LargeStringArray]:
    """Yield whole texts in slices of about ``slice_bytes``, replacing nulls with empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    # Add a fixed per-row overhead, since even empty rows use memory.
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy() + 512)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1,
        )
        yield texts[start:stop]
        start = stop
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def iter_chunks(items: Sequence, size: int) -> Iterator[Sequence]:
    """Yield consecutive chunks of ``size`` items; the last may be shorter."""
    return (items[start : start + size] for start in range(0, len(items), size))


def code_points(text: str) -> np.ndarray:
    """Return a text's code points as unsigned 32-bit integers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each item, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` in each segment; an empty segment sums to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def _flatten_struct(df: DataFrame, struct_name: str) -> DataFrame:
    fields = df.schema[struct_name].dataType.names
    return df.withColumns({name: col(struct_name)[name] for name in fields}).drop(
        struct_name
    )


def _as_arrow(
    result: ArrayLike | Mapping[str, ArrayLike], arrow_type: pa.DataType
) -> pa.Array:
    if isinstance(result, Mapping):
        columns = [_as_arrow(result[field.name], field.type) for field in arrow_type]
        return pa.StructArray.from_arrays(columns, fields=list(arrow_type))
    return (
        result.cast(arrow_type)
        if isinstance(result, pa.Array)
        else pa.array(result, arrow_type)
    )
