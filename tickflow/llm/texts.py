"""What the text operators share: picking the input columns, and batches bounded by bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Item = TypeVar("Item")


class Text(NamedTuple):
    """One document in an Arrow function: its text is only decoded when ``content.as_py()`` is called."""

    doc_id: int | None
    n_bytes: int
    content: pa.StringScalar


def whole_texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, with an empty text where it is null.

    Selecting the two columns first keeps any other column of the caller from
    clashing with the names an operator adds. Bytes that are not UTF-8 become
    replacement characters, since Python workers cannot read them.
    """
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def texts_of(batches: Iterable[pa.RecordBatch]) -> Iterator[Text]:
    """The documents of Arrow batches with the columns of ``whole_texts``."""
    for batch in batches:
        text = batch.column("text")
        yield from map(Text, batch.column("doc_id").to_pylist(), pc.binary_length(text).to_pylist(), text)


def by_size(items: Iterable[Item], size_of: Callable[[Item], int], limit: int) -> Iterator[list[Item]]:
    """Consecutive items in lists whose sizes add up to ``limit`` or just over it."""
    group: list[Item] = []
    total = 0
    for item in items:
        group.append(item)
        total += size_of(item)
        if total >= limit:
            yield group
            group, total = [], 0
    if group:
        yield group
