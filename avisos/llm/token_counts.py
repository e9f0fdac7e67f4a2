"""Token counts of documents without producing token ids.

Tokenizers never join characters across white space, so a text has as many
tokens as its white-space separated pieces together. Each task keeps the token
count of every distinct piece it has met, asks the tokenizer only for new ones,
and adds up the counts by the frequencies of the pieces in a document. Nothing
is shuffled, and common pieces are encoded once a task instead of once an
occurrence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

PIECES_AT_ONCE = 50
KNOWN_PIECES = 1_000_000  # counts a task keeps; it starts anew beyond them


def count_pieces(tokenizer: Tokenizer, pieces: list[bytes]) -> list[int]:
    """Tokens of each piece, without begin, end or other added tokens. Pieces are
    encoded some at a time, and a token belongs to the piece it begins in."""
    counts: list[int] = []
    texts = [x.decode("utf-8", "replace") for x in pieces]
    groups = [texts[k:k + PIECES_AT_ONCE] for k in range(0, len(texts), PIECES_AT_ONCE)]
    for group, encoded in zip(groups, tokenizer.encode_batch([" ".join(x) for x in groups], add_special_tokens=False)):
        ends = np.cumsum([len(x) + 1 for x in group])
        begins = np.fromiter((begin for begin, _ in encoded.offsets), int, len(encoded))
        counts += np.bincount(np.searchsorted(ends, begins, "right"), minlength=len(group)).tolist()
    return counts


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit``
    tokens) of every row of ``docs`` (doc_id, text).

    ``tokenizer_json``: the content of a tokenizer file of the ``tokenizers``
    library whose pre-tokens end at white space. Special tokens inside a text
    are handled as the library does by default. A null text is empty and has no
    tokens. Repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[bytes, int] = {}
        for batch in batches:
            sizes, totals = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for row, text in enumerate(batch.column("text")):
                content = (text.as_py() or "").encode()
                frequency = Counter(content.split())  # bytes are split at ASCII white space only
                if len(known) > KNOWN_PIECES:
                    known.clear()
                if new := [x for x in frequency if x not in known]:
                    known.update(zip(new, count_pieces(tokenizer, new)))
                sizes[row] = len(content)
                totals[row] = sum(known[piece] * n for piece, n in frequency.items())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(totals)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("string"))
            .mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def read_tokenizer(folder: str, name: str) -> str:
    """The content of a tokenizer file, read on the driver and sent with the job."""
    return (Path(folder) / name).read_text(encoding="utf-8")
