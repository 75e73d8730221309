"""Arrow helpers for processing whole texts in Python workers, in slices of bounded size.

This package is pickled by value with each task, so executors don't need the library installed.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

MAX_SLICE_BYTES = 1024 * 1024
_WORD_BATCH_SIZE = 5_000

cloudpickle.register_pickle_by_value(sys.modules[__package__])


def iter_slices(batch: pa.Array | pa.RecordBatch) -> Iterator:
    """Yield Arrow slices of at most `MAX_SLICE_BYTES`; an oversized row gets its own slice."""
    if batch.nbytes <= MAX_SLICE_BYTES or len(batch) == 1:
        yield batch
    else:
        yield from iter_slices(batch[: len(batch) // 2])
        yield from iter_slices(batch[len(batch) // 2 :])


def make_slice_udf(
    make_processor: Callable[[], Callable[[Iterator[pa.Array]], Iterable[Sequence]]],
    return_type: str,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that calls `make_processor` once per task and reuses it for every batch.

    The processor takes the slices of a batch and yields the results for each slice.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = None
        for batch in batches:
            processor = processor or make_processor()
            for results in processor(iter_slices(batch)):
                yield pa.array(results, arrow_type)
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        processor = batch = results = None
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it at every reference.
    return arrow_udf(process_batches, spark_type).asNondeterministic()


def map_slices(
    df: DataFrame,
    processor: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `processor` to each partition's slices. It must yield lists of equal-length columns."""
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in processor(
            part for batch in batches for part in iter_slices(batch)
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def encode_by_word(
    split_texts: Iterable[pa.ListArray], encode: Callable[[list[str]], list[bytes]]
) -> Iterator[pa.Array]:
    """For each slice of word lists, yield the concatenated word encodings of every text.

    Words are deduplicated across all slices and sorted by their first 16 bytes before being passed
    to `encode`.
    """
    split_texts = list(split_texts)
    all_words = pa.chunked_array([texts.values for texts in split_texts])
    dict_array = all_words.dictionary_encode().combine_chunks()
    order = _argsort_by_prefix(dict_array.dictionary)
    vocab = dict_array.dictionary.take(order)
    word_batches = (
        vocab[i : i + _WORD_BATCH_SIZE] for i in range(0, len(vocab), _WORD_BATCH_SIZE)
    )
    encoded = [
        pa.array(encode(batch.to_pylist()), pa.binary()) for batch in word_batches
    ]
    encoded = (
        pa.chunked_array(encoded, pa.binary()).combine_chunks().take(np.argsort(order))
    )
    offset = 0
    for texts in split_texts:
        slice_encodings = encoded.take(
            dict_array.indices[offset : offset + len(texts.values)]
        )
        yield pc.binary_join(
            pa.ListArray.from_arrays(texts.offsets, slice_encodings), b""
        )
        offset += len(texts.values)


def _argsort_by_prefix(words: pa.Array) -> np.ndarray:
    """Return the indices that sort words by their first 16 bytes.

    Sorting on two uint64 keys per word is several times faster than sorting the strings.
    """
    if not len(words):
        return np.zeros(0, np.int64)
    prefixes = pc.binary_slice(pc.ascii_rpad(words, 16).cast(pa.binary()), 0, 16)
    sort_keys = np.frombuffer(prefixes.buffers()[2], ">u8", 2 * len(words)).astype(
        np.uint64
    )
    return np.lexsort((sort_keys[1::2], sort_keys[::2]))
