"""SHA-256 digests over many rows, without ever holding a group's texts together."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joined_sha256(pieces: DataFrame, key: str, order: Sequence[str], piece: str, separator: str) -> DataFrame:
    """Columns `key` and `sha256`: the digest of a key's pieces, joined in order by the separator, in lower-case hexadecimal.

    A digest is computed byte after byte, so a key's pieces pass through one task. They are sorted by Spark, on disk if need
    be, and stream through, so memory does not grow with a key's rows. Keys without pieces give no row; null pieces are empty.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, kind = None, None, None
        for batch in batches:
            keys, digests, kind = [], [], batch.schema.field(0).type
            for k, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or k != current:
                    if state is not None:
                        keys.append(current)
                        digests.append(state.hexdigest())
                    current, state = k, hashlib.sha256()
                else:
                    state.update(separator.encode())
                state.update((text or "").encode())
            yield pa.record_batch([pa.array(keys, kind), pa.array(digests, pa.string())], [key, "sha256"])
        if state is not None:
            yield pa.record_batch([pa.array([current], kind), pa.array([state.hexdigest()])], [key, "sha256"])

    ordered = pieces.repartition(key).sortWithinPartitions(key, *order).select(key, F.col(piece).cast("string"))
    return ordered.mapInArrow(digest, ordered.select(key).schema.add("sha256", "string"))
