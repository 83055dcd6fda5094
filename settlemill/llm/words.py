"""Word tokenization for Spark expressions and Arrow batches. Words are delimited by ASCII whitespace."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from settlemill.llm.arrays import sizes_to_offsets
from settlemill.llm.columns import column

# Java regexes and Arrow's ASCII functions both define whitespace as U+0020 and U+0009 to U+000D.
WORD_PATTERN = r"\S+"


def text_or_empty(column_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(column_name).cast("string"), F.lit(""))


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes, which Spark does not reject, with the Unicode replacement character."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        )
    return texts


def words(text: Column) -> Column:
    """Split a text column into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(column_name: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.size(words(text_or_empty(column_name))).cast("long")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words, plus each text's start offset into it and a final end offset."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(is_word),
        sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch the input into chunks of about ``chunk_bytes`` of ``text`` to bound a task's memory usage.

    Texts are never split: a chunk ends with the row that reaches or exceeds the limit.
    """
    buffered, remaining_bytes = [], chunk_bytes
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
        start = 0
        while start < len(batch):
            stop = min(
                len(batch), np.searchsorted(offsets, offsets[start] + remaining_bytes)
            )
            buffered.append(batch[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], chunk_bytes
    if buffered:
        yield pa.concat_batches(buffered)
