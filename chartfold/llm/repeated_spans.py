"""Exact substring deduplication using blockwise suffix arrays.

Repeated substrings are adjacent in a suffix array (Lee et al., 2022). A full suffix array would be
many times larger than the corpus, so it is built one bucket at a time and never stored:

1. Suffixes are partitioned into buckets by ``minimizers``. A run of consecutive suffixes in the same
   bucket is represented by one *segment* of text.
2. A bucket with a single aperiodic segment has no duplicate suffixes. Most buckets are like this,
   and their text is not fetched. Identical segments are fetched once, with an occurrence count.
3. The remaining buckets are sorted by ``suffix_sort``, and adjacent equal suffixes are the repeats.

Oversized buckets, caused for example by a line shared by a third of all documents, are recursively
repartitioned with longer minimizers. The last level hashes whole suffixes, so every bucket ends up
small.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
)

from chartfold.llm.minimizers import Minimizers
from chartfold.llm.shared_keys import mark_shared_key_entries
from chartfold.llm.sieve import prefiltered_join, prefilter_by_key
from chartfold.llm.suffix_sort import SuffixSorter
from chartfold.llm.tasks import (
    BatchBuilder,
    arrow_type,
    make_batch_builder,
    flat_map_batches,
    sizes_to_offsets,
    checkpoint_and_free_shuffles,
    unpack_row,
    utf8,
    pack_row,
    with_batch_result,
)
from chartfold.operators.keys import null_safe_join

_DIGEST_BYTES = 16
# Minimizer length at the first level. Shorter substrings repeat by chance.
_MIN_MINIMIZER_LENGTH = 64
# Each recursion level shrinks the window by this factor, which makes the minimizers longer.
_WIDTH_REDUCTION_FACTOR = 20
# Small buckets are sorted together, in blocks of about this many bytes.
_BLOCK_BYTES = 2**18

_PIECES_SCHEMA = "key BIGINT, segment BINARY, size INT, id BINARY, offset INT, copies BIGINT, recurs BOOLEAN"
_SEGMENTS_SCHEMA = "key BIGINT, id BINARY, size INT, copies BIGINT, bytes BINARY"
_RUNS_SCHEMA = "id BINARY, starts ARRAY<INT>, stops ARRAY<INT>"
_REMOVAL_RESULT_TYPE = (
    "STRUCT<removed_spans: ARRAY<STRUCT<start: INT, stop: INT>>, kept_bytes: BINARY>"
)


def remove_repeated_spans(
    docs: DataFrame, length: int = 400, text: str = "text", bucket_bytes: int = 2**18
) -> DataFrame:
    """Remove repeated substrings, adding or replacing ``removed_spans`` and ``kept_bytes``.

    A byte of UTF-8 text is removed if it is part of a ``length``-byte substring that also occurs
    elsewhere, either in another row (including duplicate rows) or in the same text (including
    overlaps). All occurrences are removed. Spans are maximal and sorted, with an exclusive
    ``stop``. They may split a multibyte character, so ``kept_bytes`` is binary. Null texts are
    treated as empty, and texts shorter than ``length`` are unchanged.

    ``bucket_bytes`` limits the amount of text per bucket and does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts_df = docs.select(
        _digest(utf8(text)).alias("id"),
        lit(1).alias("copies"),
        utf8(text).alias("bytes"),
    )
    width = max(length - _MIN_MINIMIZER_LENGTH, length // 2) + 1
    runs_df = _find_repeated_suffixes(texts_df, length, width, bucket_bytes)

    content = utf8(col("row")[text])
    packed_df = docs.select(pack_row(docs)).withColumn("id", _digest(content))
    packed_df = prefiltered_join(packed_df, runs_df, "id", "left")
    remove_spans = partial(
        _remove_spans, length=length, kind=arrow_type(_REMOVAL_RESULT_TYPE)
    )
    packed_df = with_batch_result(
        packed_df,
        "removal",
        _REMOVAL_RESULT_TYPE,
        remove_spans,
        content,
        "starts",
        "stops",
    )
    return unpack_row(
        packed_df.select("row", "removal.*"), "removed_spans", "kept_bytes"
    )


def _digest(content: Column) -> Column:
    return substring(unhex(sha2(content, 256)), 1, _DIGEST_BYTES)


def _find_repeated_suffixes(
    texts: DataFrame, length: int, width: int, bucket_bytes: int
) -> DataFrame:
    """Return runs of repeated suffixes as ``(id, starts, stops)``, given ``(id, copies, bytes)``."""
    locate_segments = partial(
        _locate_segments,
        length=length,
        width=width,
        make=make_batch_builder(_PIECES_SCHEMA),
    )
    occurrences_df = mark_shared_key_entries(
        texts.select("id", "copies", "bytes"), _PIECES_SCHEMA, locate_segments
    )
    occurrences_df = checkpoint_and_free_shuffles(
        occurrences_df.filter("shared OR recurs OR copies > 1")
    )
    segments_df = checkpoint_and_free_shuffles(
        _extract_distinct_segments(texts, occurrences_df)
    )

    bucket_sizes_df = segments_df.groupBy("key").agg(F.sum("size").alias("size"))
    skewed_keys_df = (
        checkpoint_and_free_shuffles(
            bucket_sizes_df.filter(col("size") > bucket_bytes).select("key")
        )
        if width > 1
        else None
    )
    if skewed_keys_df is None or skewed_keys_df.isEmpty():
        runs_df = _sort_buckets(segments_df, length)
    else:
        skewed_segments_df = null_safe_join(
            segments_df, skewed_keys_df, ["key"], "left_semi"
        )
        runs_df = _sort_buckets(
            null_safe_join(segments_df, skewed_keys_df, ["key"], "left_anti"), length
        ).unionByName(
            _find_repeated_suffixes(
                skewed_segments_df,
                length,
                max(width // _WIDTH_REDUCTION_FACTOR, 1),
                bucket_bytes,
            )
        )
    occurrence_runs_df = null_safe_join(
        occurrences_df, runs_df.withColumnRenamed("id", "segment"), ["segment"]
    )
    boundaries_df = occurrence_runs_df.groupBy("id").agg(
        *(
            expr(
                f"flatten(collect_set(transform({col_name}, at -> offset + at))) AS {col_name}"
            )
            for col_name in ("starts", "stops")
        )
    )
    # Runs never overlap, so merge adjacent ones by dropping offsets that are both a start and a stop.
    merged_boundaries = {
        "starts": sort_array(array_except("starts", "stops")),
        "stops": sort_array(array_except("stops", "starts")),
    }
    return checkpoint_and_free_shuffles(boundaries_df.withColumns(merged_boundaries))


def _locate_segments(
    texts: pa.RecordBatch, length: int, width: int, make: BatchBuilder
) -> pa.RecordBatch:
    """Return one row per segment occurrence, with its bucket, location and content digest."""
    minimizers = Minimizers(length, width)
    occurrences = []
    for text_id, copies, content in zip(*texts.to_pydict().values()):
        for bucket, start, stop, recurs in minimizers.runs(content):
            segment = content[start : stop + length - 1]
            digest = hashlib.sha256(segment).digest()[:_DIGEST_BYTES]
            occurrences.append(
                (bucket, digest, len(segment), text_id, start, copies, recurs)
            )
    return make(occurrences)


def _extract_distinct_segments(
    texts: DataFrame, occurrences_df: DataFrame
) -> DataFrame:
    """Deduplicate segments and read the bytes of each from its first occurrence."""
    distinct_df = occurrences_df.groupBy("segment", "key", "size").agg(
        F.sum("copies").alias("copies"), F.min(struct("id", "offset")).alias("place")
    )
    request = struct("key", "segment", "size", "copies", "place.offset")
    requests_df = distinct_df.groupBy("place.id").agg(
        collect_list(request).alias("requests")
    )
    build_batch = make_batch_builder(_SEGMENTS_SCHEMA)

    def extract_segments(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        requests = batch["requests"]
        contents = batch["bytes"].to_pylist()
        row_indices = requests.value_parent_indices().to_pylist()
        fields = (column.to_pylist() for column in requests.flatten().flatten())
        yield build_batch(
            (key, segment, size, copies, contents[row_index][offset : offset + size])
            for row_index, key, segment, size, copies, offset in zip(
                row_indices, *fields
            )
        )

    sources_df = prefilter_by_key(
        texts.select("id", "bytes"), occurrences_df, "id"
    ).dropDuplicates(["id"])
    return flat_map_batches(
        sources_df.join(requests_df, "id"), _SEGMENTS_SCHEMA, extract_segments
    )


def _sort_buckets(segments_df: DataFrame, length: int) -> DataFrame:
    build_batch = make_batch_builder(_RUNS_SCHEMA)

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for block in _group_buckets_into_blocks(rows):
            _, ids, copies, contents = zip(*block)
            runs = _find_repeats_in_block(contents, copies, length)
            yield build_batch(
                (ids[segment_index], *boundaries)
                for segment_index, boundaries in runs.items()
            )

    bucketed_df = segments_df.select("key", "id", "copies", "bytes").repartition("key")
    return bucketed_df.sortWithinPartitions("key").mapInArrow(
        sort_partition, _RUNS_SCHEMA
    )


def _group_buckets_into_blocks(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    block, size = [], 0
    for _, bucket in groupby(rows, itemgetter(0)):
        for row in bucket:
            block.append(row)
            size += len(row[-1])
        if size >= _BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _find_repeats_in_block(
    contents: tuple[bytes, ...], copies: tuple[int, ...], length: int
) -> dict[int, tuple[list[int], list[int]]]:
    """Map each segment to the starts and stops of its repeated suffix runs, counting ``copies``."""
    sizes = np.array([len(content) for content in contents])
    segment_offsets = sizes_to_offsets(sizes)
    suffix_counts = sizes - length + 1
    suffixes = np.arange(suffix_counts.sum()) + np.repeat(
        np.arange(len(sizes)) * (length - 1), suffix_counts
    )
    weights = np.repeat(np.minimum(copies, 2).astype(np.uint8), sizes)

    is_repeated = np.zeros(segment_offsets[-1], bool)
    for sorted_suffixes, is_group_start in SuffixSorter(
        b"".join(contents), length
    ).sorted_buckets(suffixes):
        group_ids = np.cumsum(is_group_start)
        is_repeated[sorted_suffixes] = (
            np.bincount(group_ids, weights[sorted_suffixes])[group_ids] > 1
        )

    continues_run = np.append(False, is_repeated) & np.append(is_repeated, False)
    continues_run[segment_offsets] = False
    first_indices, last_indices = (
        np.flatnonzero(is_repeated & ~mask)
        for mask in (continues_run[:-1], continues_run[1:])
    )
    segment_indices = np.searchsorted(segment_offsets, first_indices, side="right") - 1
    run_bounds = (first_indices - segment_offsets[segment_indices]).tolist(), (
        last_indices + 1 - segment_offsets[segment_indices]
    ).tolist()
    runs = defaultdict(lambda: ([], []))
    for segment_index, start, stop in zip(segment_indices.tolist(), *run_bounds):
        runs[segment_index][0].append(start)
        runs[segment_index][1].append(stop)
    return runs


def _remove_spans(
    texts: pa.Array, starts: pa.Array, stops: pa.Array, length: int, kind: pa.DataType
) -> pa.Array:
    """Merge each text's suffix runs into byte spans, and return those with the remaining bytes."""
    results = []
    for text, *run_bounds in zip(
        texts.to_pylist(), starts.to_pylist(), stops.to_pylist()
    ):
        spans = []
        for start, stop in zip(*(offsets or () for offsets in run_bounds)):
            if spans and start <= spans[-1][1]:
                start, _ = spans.pop()
            spans.append((start, stop + length - 1))
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        results.append(
            (
                spans,
                b"".join(text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])),
            )
        )
    return pa.array(results, kind)
