"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderly.llm.encoding import encoder
from orderly.llm.words import text_bytes
from orderly.session import ship_package


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 4096, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The number of tokens of every text: ``id, n_bytes, n_tokens, over_limit``.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    A null text counts as empty and has no tokens.  Null and repeated ids are
    passed through, one row per input row; other columns are ignored.

    Only lengths leave the Python workers.  Each encoding call gets about the
    same number of bytes, and a long text is cut where no token can lie across.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(1))
            counts = encoder(tokenizer).counts(texts)
            yield pa.record_batch(
                [batch.column(0), pa.array(np.diff(texts.offsets)), pa.array(counts), pa.array(counts > limit)],
                names=[id, "n_bytes", "n_tokens", "over_limit"],
            )

    ship_package(docs.sparkSession)
    kind = docs.schema[id].dataType.simpleString()
    return docs.select(id, text).mapInArrow(count, f"`{id}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
