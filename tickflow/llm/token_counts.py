"""Token counts of whole texts, for budgeting training data and finding texts over a context length."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.texts import by_size, texts_of, whole_texts

#: White space as byte-level tokenizers see it. Python also counts the four separators 1C-1F.
_SPACE, _INK = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
#: A text cut wherever white space follows a visible character. No token of a byte-level
#: pre-tokenizer spans such a place, so the counts of the pieces add up to that of the text.
_PIECES = re.compile(f"{_SPACE}*{_INK}+|{_SPACE}+")
#: Characters handed to the tokenizer at once, and bytes of text cut into pieces at once.
BATCH_CHARS, PART_BYTES = 1 << 18, 1 << 20
#: Distinct pieces whose counts a task remembers.
KNOWN_PIECES = 500_000


class PieceCounter:
    """Counts tokens with one tokenizer file, remembering the pieces it has already encoded."""

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        if len(self._known) > KNOWN_PIECES:
            self._known.clear()
        pieces = [_PIECES.findall(text) for text in texts]
        new = dict.fromkeys(piece for found in pieces for piece in found if piece not in self._known)
        for batch in by_size(new, len, BATCH_CHARS):
            encoded = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            self._known.update(zip(batch, map(len, encoded)))
        return [sum(map(self._known.__getitem__, found)) for found in pieces]


def token_counts(documents: DataFrame, tokenizer_file: str, token_limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    ``tokenizer_file`` is a byte-level tokenizer of the ``tokenizers`` library
    that every executor can read. Counts are those of the whole text without
    begin, end or padding tokens; text that spells a special token counts as the
    library treats it by default. A null text counts as an empty one, with no
    tokens. Repeated rows give repeated results, and an empty table an empty one.

    Only lengths leave the Python workers. A long text is cut at white space, and
    batches for the tokenizer are filled by size, so neither a very long text nor
    a run of short ones changes how much is encoded at a time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(tokenizer_file)
        for part in by_size(texts_of(batches), lambda text: text.n_bytes, PART_BYTES):
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array([text.doc_id for text in part], pa.int64()),
                    "n_bytes": pa.array([text.n_bytes for text in part], pa.int64()),
                    "n_tokens": pa.array(counter.count([text.content.as_py() for text in part]), pa.int64()),
                }
            )

    counts = whole_texts(documents).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > token_limit)
