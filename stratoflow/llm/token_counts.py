"""Token counts per document, from the pieces of distinct pre-tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratoflow.llm.arrays import text_blocks
from stratoflow.llm.pretokens import piece_table, tokenizer_file
from stratoflow.tables import read_table

TOKEN_LIMIT = 512


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_bytes`` of UTF-8, ``n_tokens`` and whether they are over ``limit``.

    Each task cuts its texts into pre-tokens, asks the tokenizer once for the pieces of every distinct
    one, and adds those counts up by the pre-tokens' frequencies in each document; no ids of a document
    are ever made. Nothing is shuffled, so hot sources or repeated texts make no difference. A null or
    empty text has no bytes and no tokens; repeated rows are counted each; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_table(tokenizer)
        for batch in batches:
            tokens = np.zeros(batch.num_rows, np.int64)
            for first, texts in text_blocks(batch.column(2)):
                tokens[first : first + len(texts)] = pieces.counts(texts)
            columns = [batch.column(0), batch.column(1), pa.array(tokens), pa.array(tokens > limit)]
            yield pa.RecordBatch.from_arrays(columns, [key, "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(F.col(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), F.col(text))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are longer than a context of 512 tokens?"""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
