"""Count the tokens of documents without keeping the tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm import words
from lakeshelf.llm.merges import shared_encoder, split_white
from lakeshelf.plans.inputs import read_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(path: str | None, name: str) -> bytes:
    """A vocabulary file's content; by default from the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    ``tokenizer`` is the path of a `tokenizers` JSON file with a word-end BPE
    model.  A null text counts as empty: 0 bytes and 0 tokens.  Special tokens
    that a text spells out count as one token, as in the library.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer, TOKENIZER))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition.value)
        for batch in batches:
            found: list[int] = []
            for start, stop in words.slices(batch.column(1)):
                texts = [split_white(t or "") for t in batch.column(1)[start:stop].to_pylist()]
                sizes = encoder.encode(texts)
                found += [sum(map(len, map(sizes.__getitem__, t))) // 4 for t in texts]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(found, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    counted = source.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
