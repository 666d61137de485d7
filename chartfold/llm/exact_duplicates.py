"""Exact deduplication with counting quotient filters.

Each partition counts its text fingerprints in one filter per slice of the fingerprint space. A
single task merges each slice's filters and emits the fingerprints seen more than once. Only texts
with those fingerprints are compared byte by byte, so hash collisions add work but never produce
false duplicates.

Texts are duplicates if they are identical after lowercasing A-Z. Null is treated as empty.
"""

import hashlib
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    max_by,
    shiftright,
    struct,
    substring,
    translate,
)

from chartfold.llm.quotient_filter import FILTER_SCHEMA, QuotientFilter
from chartfold.llm.sieve import prefiltered_join
from chartfold.llm.tasks import (
    checkpoint_and_free_shuffles,
    unpack_row,
    utf8,
    pack_row,
    with_text_result,
)
from chartfold.operators.keys import null_safe_join
from chartfold.operators.ordering import add_duplicate_index

FINGERPRINT_BITS = 60

# Upper bound on the average number of rows per slice. Each slice is merged by a single task.
_ROWS_PER_SLICE = 2**21
_MIN_SLICE_BITS = 4


def mark_duplicates(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    bits: int = FINGERPRINT_BITS,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    In each duplicate group, the row with the largest key is marked as kept; null keys sort lowest.
    Exactly one row per group is kept, even when keys tie. The digest is computed on the lowercased
    text. Other columns are not read. Fewer fingerprint ``bits`` only mean more comparisons.
    """
    texts = docs.select(col(key_col).alias("doc_id"), col(text_col).alias("text"))
    texts = _with_fingerprint(texts, bits)
    digests = checkpoint_and_free_shuffles(texts.drop("text"))
    duplicate_fingerprints = _find_duplicate_fingerprints(digests, bits)

    candidates = null_safe_join(
        texts, duplicate_fingerprints, ["fingerprint"], "left_semi"
    )
    candidates = checkpoint_and_free_shuffles(
        candidates.select(
            "doc_id", "text_sha256", _lowercase_utf8("text").alias("bytes")
        )
    )
    groups = candidates.groupBy("bytes").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    verified = add_duplicate_index(
        null_safe_join(candidates, groups, ["bytes"]).drop("bytes"), "copy"
    ).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AND copy = 0 AS kept",
        "text_sha256",
    )
    unique_docs = null_safe_join(
        digests, duplicate_fingerprints, ["fingerprint"], "left_anti"
    ).selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256"
    )
    return verified.unionByName(unique_docs)


def drop_duplicates(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    bits: int = FINGERPRINT_BITS,
) -> DataFrame:
    """Return the rows that ``mark_duplicates`` marks as kept, with all columns unchanged."""
    row_key = col("row")[key_col]
    row_text = col("row")[text_col]
    packed_docs = _with_fingerprint(
        docs.select(pack_row(docs), col(text_col).alias("text")), bits
    )
    packed_docs = packed_docs.select("row", "fingerprint")
    duplicate_fingerprints = _find_duplicate_fingerprints(
        checkpoint_and_free_shuffles(packed_docs.select("fingerprint")), bits
    )

    candidates = prefiltered_join(
        packed_docs, duplicate_fingerprints, "fingerprint", "left_semi"
    )
    deduplicated = candidates.groupBy(_lowercase_utf8(row_text)).agg(
        max_by("row", struct(row_key)).alias("row")
    )
    unique_docs = prefiltered_join(
        packed_docs, duplicate_fingerprints, "fingerprint", "left_anti"
    )
    return unpack_row(unique_docs).unionByName(
        checkpoint_and_free_shuffles(unpack_row(deduplicated))
    )


def _lowercase_utf8(text: Column | str) -> Column:
    return utf8(translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _with_fingerprint(df: DataFrame, bits: int) -> DataFrame:
    """Add ``text_sha256`` and a ``fingerprint`` column holding its leading bits.

    Lowercasing is done in Python because Spark's ``translate`` is too slow to run on every text.
    """
    if not 1 <= bits <= FINGERPRINT_BITS:
        raise ValueError(f"a fingerprint has 1 to {FINGERPRINT_BITS} bits")
    hashed = with_text_result(
        df,
        "text_sha256",
        "STRING",
        lambda text: hashlib.sha256(text.lower()).hexdigest(),
        "text",
    )
    hash_prefix = conv(substring("text_sha256", 1, FINGERPRINT_BITS // 4), 16, 10).cast(
        "long"
    )
    return hashed.withColumn(
        "fingerprint", shiftright(hash_prefix, FINGERPRINT_BITS - bits)
    )


def _find_duplicate_fingerprints(df: DataFrame, bits: int) -> DataFrame:
    """Return the fingerprints that occur in more than one row.

    Duplicates increment a counter rather than adding entries, so they do not skew slice sizes.
    """
    slice_bits = max((df.count() // _ROWS_PER_SLICE).bit_length(), _MIN_SLICE_BITS)
    filter_bits = max(bits - slice_bits, 1)

    def merge_slice(slice_table: pa.Table) -> pa.Table:
        partial_filters = [
            QuotientFilter(**fields)
            for fields in slice_table.drop_columns("slice").to_pylist()
        ]
        fingerprints, counts = QuotientFilter.merge(partial_filters).entries()
        high_bits = slice_table["slice"][0].as_py() << filter_bits
        return pa.table({"fingerprint": high_bits | fingerprints[counts > 1]})

    filters = df.select("fingerprint").mapInArrow(
        partial(_build_partition_filters, bits=filter_bits),
        f"slice BIGINT, {FILTER_SCHEMA}",
    )
    return checkpoint_and_free_shuffles(
        filters.groupBy("slice").applyInArrow(merge_slice, "fingerprint BIGINT")
    )


def _build_partition_filters(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's per-slice filters, flushing once ``_ROWS_PER_SLICE`` rows are buffered."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        num_rows += batch.num_rows
        if num_rows >= _ROWS_PER_SLICE:
            yield _build_slice_filters(np.concatenate(buffer), bits)
            buffer, num_rows = [], 0
    if num_rows:
        yield _build_slice_filters(np.concatenate(buffer), bits)


def _build_slice_filters(fingerprints: np.ndarray, bits: int) -> pa.RecordBatch:
    high_bits, low_bits = np.divmod(np.sort(fingerprints), 1 << bits)
    slice_ids, slice_starts = np.unique(high_bits, return_index=True)
    filters = [
        QuotientFilter.of(part, bits) for part in np.split(low_bits, slice_starts[1:])
    ]
    return pa.record_batch(
        [slice_ids, *zip(*filters)], ["slice", *QuotientFilter._fields]
    )
