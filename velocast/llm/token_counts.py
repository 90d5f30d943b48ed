"""Token counts of every prefix of a text, for truncation and budget questions."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.llm.texts import slices
from velocast.llm.tokens import encoder


def token_prefixes(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The exact token count of every prefix of whole words of each text.

    Returns one row per input row: the id, ``n_bytes`` (UTF-8) and
    ``prefix_tokens``, where entry k is the number of tokens of the first k
    words (from 1; words are separated by white space). Each entry is the one
    before it plus the tokens of one word, so the last entry is the count of
    the whole text, and any question about a cut of the text is answered from
    the array alone. ``tokenizer`` is the path of a tokenizers file that every
    executor can read.

    A null text counts as empty; an empty text has an empty array. Repeated
    rows and null ids are kept as they are. Other columns are not looked at.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [text or "" for text in part.column("text").to_pylist()]
                counts = [[n // 4 for n in accumulate(map(len, words))] for words in encode.words(texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(counts, pa.list_(pa.int32()))],
                    names=[id_column, "n_bytes", "prefix_tokens"],
                )

    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("prefix_tokens", T.ArrayType(T.IntegerType())),
    ])
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(count, schema)


def total_tokens(prefix_tokens: Column) -> Column:
    """The token count of the whole text."""
    return F.coalesce(F.try_element_at(prefix_tokens, F.lit(-1)), F.lit(0)).cast("long")


def words_within(prefix_tokens: Column, budget: int) -> Column:
    """How many words from the start fit into ``budget`` tokens."""
    return F.size(F.filter(prefix_tokens, lambda n: n <= budget))
