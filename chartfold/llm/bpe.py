"""Byte-pair encoding (BPE) using dynamic programming over prefixes, and the matching decoder.

``bpe_pieces`` pre-tokenizes texts into pieces, and ``bpe_prefixes`` encodes those as token IDs.
Neither encoding nor decoding shuffles. Only the fixed-size vocabulary is sent to executors.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from chartfold.llm.bpe_pieces import PieceSplitter
from chartfold.llm.bpe_prefixes import PrefixEncoder
from chartfold.llm.bpe_vocabulary import Vocabulary
from chartfold.llm.tasks import (
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    sizes_to_offsets,
    utf8,
    with_batch_result,
)

# Target slice size. Texts are assigned to a slice by start offset and are never split.
_SLICE_BYTES = 1 << 20


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add a column of token IDs, matching the tokenizers library with no special tokens inserted.

    Texts are not truncated. Null or empty text yields ``[]``, and invalid UTF-8 is treated as
    U+FFFD. Added tokens in the text, such as ``<|endoftext|>``, map to their IDs. All rows are
    preserved, including duplicates. An existing ``output_col`` is overwritten.
    """
    valid_text = utf8(make_valid_utf8(text_col))
    return with_batch_result(
        df, output_col, "ARRAY<INT>", BatchEncoder(vocabulary), valid_text
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "text",
) -> DataFrame:
    """Add a column of text decoded from token ID arrays, including added tokens.

    A null or empty array yields an empty string. Null and unknown IDs are skipped, and invalid
    UTF-8 sequences become U+FFFD. An existing ``output_col`` is overwritten.
    """
    return with_batch_result(
        df, output_col, "STRING", BatchDecoder(vocabulary), ids_col
    )


def encode_and_decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "tokens",
) -> DataFrame:
    """Add a struct column with the ``ids`` from ``encode`` and their ``decoded`` text.

    Chaining ``encode`` and ``decode`` needs two Python workers per task. This uses a single worker
    and processes each batch in slices, so it needs far less executor memory.
    """
    encoder = BatchEncoder(vocabulary)
    decoder = BatchDecoder(vocabulary)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

    def process_batch(texts: pa.Array) -> pa.Array:
        starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
        bounds = [0, *np.flatnonzero(np.diff(starts // _SLICE_BYTES)) + 1, len(texts)]
        return pa.concat_arrays(
            [round_trip(texts[start:stop]) for start, stop in pairwise(bounds)]
        )

    return_type = "STRUCT<ids: ARRAY<INT>, decoded: STRING>"
    return with_batch_result(
        df, output_col, return_type, process_batch, utf8(make_valid_utf8(text_col))
    )


class BatchDecoder:
    """Vectorized decoder for a batch of token ID arrays."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = pa.array([*vocabulary.tokens, b""], pa.large_binary())

    def __call__(self, id_arrays: pa.Array) -> pa.Array:
        unknown_id = len(self._tokens) - 1
        flat_ids = id_arrays.flatten().fill_null(unknown_id).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id
        )
        data, token_offsets = to_bytes_and_offsets(self._tokens.take(lookup_ids))
        token_counts = pc.list_value_length(id_arrays).fill_null(0).to_numpy()
        texts = from_bytes_and_offsets(
            data, token_offsets[sizes_to_offsets(token_counts)]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class BatchEncoder:
    """Batch encoder that deduplicates pieces so each is encoded only once."""

    def __init__(self, vocabulary: Vocabulary):
        self._splitter = PieceSplitter(vocabulary.added)
        self._prefixes = PrefixEncoder(vocabulary)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_bytes_and_offsets(texts)
        piece_offsets = self._splitter.cuts(data, text_offsets)
        pieces = from_bytes_and_offsets(data, piece_offsets).dictionary_encode()

        order = pc.sort_indices(pieces.dictionary)
        encoded = self._prefixes.encode(pieces.dictionary.take(order))
        ids = encoded.take(pc.sort_indices(order)).take(pieces.indices)
        id_offsets = ids.offsets.take(np.searchsorted(piece_offsets, text_offsets))
        return pa.ListArray.from_arrays(id_offsets, ids.values)
