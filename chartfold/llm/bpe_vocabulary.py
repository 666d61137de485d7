"""A byte-level BPE vocabulary, read from a ``tokenizer.json`` file."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from pathlib import Path

# Bytes stored as their own code point in a vocabulary file. The rest map to code points from 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and merge rules of a byte-level BPE tokenizer.

    ``tokens`` maps IDs to bytes, and ``added`` maps added tokens, which are never split, to IDs.
    ``ranks`` maps ID pairs to their merge rank. ``origins`` maps each ID to the ``(rank, left,
    right)`` merge that produces it, with rank -1 for single bytes.
    """

    tokens: list[bytes]
    added: dict[str, int]
    ranks: dict[tuple[int, int], int]
    origins: list[tuple[int, int, int]]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a driver-local file, rejecting unsupported options that would change token IDs."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_config(config)
        ids = config["model"]["vocab"]
        symbol_to_byte = _build_symbol_to_byte_map()
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        tokens = [b""] * (max([*ids.values(), *added_tokens.values()]) + 1)
        for symbols, token_id in ids.items():
            if symbols not in added_tokens:
                tokens[token_id] = symbols.translate(symbol_to_byte).encode("latin-1")
        for content, token_id in added_tokens.items():
            tokens[token_id] = content.encode()

        ranks, origins = {}, [(-1, 0, 0)] * len(tokens)
        seen_ids = {ids[chr(symbol)] for symbol in symbol_to_byte}
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = (ids[left], ids[right])
            merged_id = ids[left + right]
            if merged_id in seen_ids or not seen_ids.issuperset(pair):
                raise ValueError(
                    f"merge {rank} does not make a new token from earlier ones"
                )
            seen_ids.add(merged_id)
            ranks[pair], origins[merged_id] = rank, (rank, *pair)
        return cls(tokens, added_tokens, ranks, origins)

    def stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return whether merges below ``rank_limit`` encode the pair's bytes as the same pair.

        Undoes both tokens' merges in reverse rank order. The pair is compatible only if the two
        subtokens at the boundary could not have merged across it at any step.
        """
        while self.ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self.origins[left]
            right_rank, right_prefix, _ = self.origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so a cross-boundary merge takes precedence.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def reachable_tokens(self) -> set[int]:
        """Return the IDs BPE can produce, excluding tokens whose own bytes encode differently."""
        reachable = {
            token_id
            for token_id, content in enumerate(self.tokens)
            if len(content) == 1
        }
        for token_id in sorted(range(len(self.tokens)), key=self.origins.__getitem__):
            rank, left, right = self.origins[token_id]
            if (
                rank >= 0
                and {left, right} <= reachable
                and self.stay_apart(left, right, rank)
            ):
                reachable.add(token_id)
        return reachable


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [
        model["type"] != "BPE",
        config["normalizer"],
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(model.get(option) for option in model_options),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        ),
        *(
            " " in token["content"] or len(token["content"]) < 2
            for token in config["added_tokens"]
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "only byte-level BPE without normalizer, affixes or dropout is supported"
        )


def _build_symbol_to_byte_map() -> dict[int, int]:
    non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    return {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(non_printable, start=256)
    )
