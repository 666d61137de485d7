"""Secret detection using regex patterns and a conditional random field (CRF).

The CRF assigns each token a BIO tag (begin, inside, outside) based on its shape, its neighbouring
words and the style of its file. It detects keys and passwords that the patterns miss.
Scanning requires no shuffle, and the model has a fixed size.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    regexp_instr,
    struct,
    substr,
    substring,
    when,
)

from chartfold.llm.crf import (
    BEGIN,
    IMPOSSIBLE_SCORE,
    INSIDE,
    OUTSIDE,
    LinearChainCRF,
    viterbi,
)
from chartfold.llm.sampling import sample_examples
from chartfold.llm.secret_examples import Example, generate_training_examples
from chartfold.llm.secret_features import FEATURE_COUNT, TokenSequence
from chartfold.llm.secret_patterns import COMBINED_PATTERN, Span, find_pattern_spans
from chartfold.llm.tasks import arrow_type, utf8, with_batch_result

TAGGED_KIND = "tagged"

_SPAN_ARRAY_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
_PASSAGE_LENGTH = 160


def fit_secret_tagger(
    docs: DataFrame, text_col: str = "text", examples: int = 4000
) -> LinearChainCRF:
    """Train the tagger on examples generated from passages sampled from ``docs``.

    ``examples`` limits the number of both examples and passages. Each passage is taken around the
    document's first pattern match, if any. Null texts are skipped. If there is no text at all, the
    tagger is trained on generated settings only.
    """
    valid_text = make_valid_utf8("text")
    match_pos = regexp_instr(valid_text, lit(COMBINED_PATTERN))
    fallback_start = pmod(
        F.hash("text"), greatest(length("text") - _PASSAGE_LENGTH, lit(1))
    )
    start = when(match_pos > 0, match_pos - _PASSAGE_LENGTH // 4).otherwise(
        fallback_start
    )
    passage = substring(valid_text, greatest(start, lit(1)), _PASSAGE_LENGTH)
    texts = docs.select(col(text_col).alias("text"))
    passages = list(
        filter(None, sample_examples(texts, col("text"), passage, examples))
    )
    return fit_on_examples(generate_training_examples(passages, examples))


def fit_on_examples(examples: Iterable[Example]) -> LinearChainCRF:
    """Train the tagger on texts with labelled secret spans, e.g. from a manual review."""
    texts, spans = zip(*examples)
    tokens = TokenSequence([text.encode() for text in texts])
    tags = np.full(len(tokens.starts), OUTSIDE)
    for text, secret_spans, offset in zip(texts, spans, tokens.text_starts):
        for span in sorted(secret_spans, reverse=True):
            start, end = (offset + len(text[:position].encode()) for position in span)
            first_token = np.searchsorted(tokens.ends, start, side="right")
            tags[first_token : np.searchsorted(tokens.starts, end)] = INSIDE
            tags[first_token] = BEGIN
    return LinearChainCRF.fit(
        np.column_stack(list(tokens.templates())), tags, FEATURE_COUNT
    )


def find_secrets(
    docs: DataFrame,
    tagger: LinearChainCRF,
    text_col: str = "text",
    output_col: str = "secrets",
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace ``output_col`` with an array of ``(kind, start, end)`` spans sorted by start.

    The array contains all ``secret_patterns`` matches, plus any tagger spans (kind ``tagged``) not
    contained in a match. Offsets are in code points, and invalid UTF-8 is treated as U+FFFD. Null
    or empty text yields no spans. Rows are scanned independently and none are dropped. For an
    assignment, the span covers the value to redact; with ``whole_matches`` it starts at the
    credential's name.
    """
    result_type = arrow_type(_SPAN_ARRAY_TYPE)

    def scan_batch(texts: pa.Array) -> pa.Array:
        contents = texts.to_pylist()
        # Prefilter with Arrow's regex engine: it is much faster than Python's and excludes most texts.
        may_match = pc.match_substring_regex(texts, COMBINED_PATTERN).to_pylist()
        pattern_spans = (
            find_pattern_spans(content.decode(), whole_matches) if is_candidate else []
            for content, is_candidate in zip(contents, may_match)
        )
        return pa.array(
            list(map(_merge_spans, pattern_spans, predict_spans(contents, tagger))),
            result_type,
        )

    return with_batch_result(
        docs, output_col, _SPAN_ARRAY_TYPE, scan_batch, utf8(make_valid_utf8(text_col))
    )


def redact_secrets(
    text: Column, secrets: Column, placeholder: str = "[SECRET]"
) -> Column:
    """Replace the spans from ``find_secrets`` with ``placeholder``, merging overlapping spans."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substring(
            text, (acc["end"] + 1).cast("int"), (span["start"] - acc["end"]).cast("int")
        )
        fragment = when(
            span["start"] >= acc["end"], concat(gap, lit(placeholder))
        ).otherwise("")
        return struct(
            concat(acc["text"], fragment).alias("text"),
            greatest(acc["end"], span["end"]).alias("end"),
        )

    initial = struct(lit("").alias("text"), lit(0).cast("long").alias("end"))
    return aggregate(
        secrets,
        initial,
        redact_span,
        lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)),
    )


def predict_spans(texts: Sequence[bytes], tagger: LinearChainCRF) -> list[list[Span]]:
    """Predict the secret spans of each text by Viterbi decoding. Spans never contain whitespace."""
    tokens = TokenSequence(texts)
    scores = tagger.scores(tokens.templates())
    scores[tokens.is_line_break, BEGIN] = IMPOSSIBLE_SCORE
    scores[tokens.is_line_break | ~tokens.touches_previous, INSIDE] = IMPOSSIBLE_SCORE
    transitions = tagger.transitions.copy()
    transitions[OUTSIDE, INSIDE] = IMPOSSIBLE_SCORE
    tags = viterbi(scores, transitions)

    starts = tokens.starts[tags == BEGIN]
    ends = tokens.ends[(tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE)]
    text_indices = np.searchsorted(tokens.text_starts, starts, side="right") - 1
    offsets = tokens.text_starts[text_indices]
    spans, previous_end = [[] for _ in texts], 0
    for text_index, start, end in zip(text_indices, starts - offsets, ends - offsets):
        text = texts[text_index]
        text_spans = spans[text_index]
        gap = text[previous_end:start] if text_spans else text[:start]
        char_start = len(gap.decode()) + (text_spans[-1].end if text_spans else 0)
        text_spans.append(
            Span(TAGGED_KIND, char_start, char_start + len(text[start:end].decode()))
        )
        previous_end = end
    return spans


def _merge_spans(matched: list[Span], tagged: list[Span]) -> list[Span]:
    spans, max_end = [], 0
    for span in sorted(matched + tagged, key=lambda span: span.start):
        if span.kind != TAGGED_KIND or span.end > max_end:
            spans.append(span)
            max_end = max(max_end, span.end)
    return spans
