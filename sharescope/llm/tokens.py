"""Token ids of whole texts, and texts from token ids, as Spark columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .bpe import automaton, decode, default_tokenizer

# Bytes of texts or token ids that are handled at a time, besides a last row of any size.
SLICE_BYTES = 1 << 21

IDS, TEXT = T.ArrayType(T.IntegerType()), T.StringType()


def _slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """The first row and the number of rows of each slice of texts or arrays of token ids."""
    sizes = pc.multiply(pc.list_value_length(column), 4) if pa.types.is_list(column.type) else pc.binary_length(column)
    ends = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(column)]
    yield from ((a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a)


def _with_columns(df: DataFrame, source: str, targets: dict[str, T.DataType], make: Callable, path: str) -> DataFrame:
    """``df`` with ``targets`` made from ``source``; columns that already have their names are replaced."""
    kept = [c for c in df.columns if c not in targets]
    schema = T.StructType([*(df.schema[c] for c in kept), *(T.StructField(*t) for t in targets.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, size in _slices(batch.column(1 + len(kept))):
                part = batch.slice(first, size)
                yield pa.RecordBatch.from_arrays([*part.columns[1 : 1 + len(kept)], *make(path, part.column(1 + len(kept)))], [*kept, *targets])

    # The first column is never null or nested: a batch without kept columns would lose its row count.
    return df.select(F.lit(0).alias("_row"), *kept, F.col(source).alias("_from")).mapInArrow(run, schema)


def _encode(path: str, texts: pa.Array) -> list[pa.Array]:
    ids, bounds = automaton(path).encode(texts)
    return [pa.ListArray.from_arrays(bounds.astype(np.int32), ids)]


def _decode(path: str, ids: pa.Array) -> list[pa.Array]:
    return [decode(path, ids)]


def _encode_and_decode(path: str, texts: pa.Array) -> list[pa.Array]:
    ids = _encode(path, texts)
    return ids + _decode(path, ids[0])


def encode_texts(df: DataFrame, text_col: str = "text", ids_col: str = "ids", tokenizer: str | None = None) -> DataFrame:
    """``df`` with the token ids of each whole text; null and empty texts have none.

    ``tokenizer`` is the path of a byte-level BPE file, which every executor can
    read at the same place; by default the one in the folder ``TOKENIZER_DIR``.
    The rows are handled one by one, without a shuffle.
    """
    return _with_columns(df, text_col, {ids_col: IDS}, _encode, tokenizer or default_tokenizer())


def decode_ids(df: DataFrame, ids_col: str = "ids", text_col: str = "decoded", tokenizer: str | None = None) -> DataFrame:
    """``df`` with the text that each array of token ids spells; null and empty arrays spell ''."""
    return _with_columns(df, ids_col, {text_col: TEXT}, _decode, tokenizer or default_tokenizer())


def encode_and_decode(
    df: DataFrame, text_col: str = "text", ids_col: str = "ids", decoded_col: str = "decoded", tokenizer: str | None = None
) -> DataFrame:
    """``df`` with each text's token ids and the text decoded from them, as the two functions above give them, in one pass."""
    return _with_columns(df, text_col, {ids_col: IDS, decoded_col: TEXT}, _encode_and_decode, tokenizer or default_tokenizer())


def token_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them."""
    coded = encode_and_decode(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
