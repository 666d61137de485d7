import hashlib
import json
import os
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from chartfold.llm.bpe_vocabulary import Vocabulary
from tests.llm import corpus
from tests.support import get_physical_plan

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\xa0",
    " ",
    "\x1c",
    "\x85",
    "'",
    "'s",
    "'ll",
    "'T",
]
FRAGMENTS += [
    "<|endoftext|>",
    "<|",
    "|>",
    "the",
    "a",
    "s",
    "aaa",
    "É",
    "é",
    "12",
    "½",
    ".",
    "!!",
    "家",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(str(path))


def test_rejects_non_byte_level_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(str(path.with_name("word_bpe_49k.json")))


def test_tokenize_uses_single_arrow_eval_and_matches_reference(spark, library):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(corpus.generate_text(n, 200) * 600 for n in range(3)),
        "last",
    ]
    docs = corpus.create_df(spark, list(enumerate(texts))).selectExpr(
        "*", "'web' AS source"
    )
    result_df = corpus_pipeline.tokenize(spark, docs.coalesce(1), "")
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    encodings = library.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert sorted(result_df.collect()) == [
        (n, "web", encoding.ids, len(encoding.ids), True)
        for n, encoding in enumerate(encodings)
    ]
