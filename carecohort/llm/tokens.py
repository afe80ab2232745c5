"""Token ids of a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

#: How byte-level BPE splits a text before merging. The last white space of a run stays with what follows it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts without runs of white space; without look-ahead it splits several times faster.
SPLIT_SINGLE_SPACED = SPLIT.replace(r"|\s+(?!\S)", "")
SPACE_RUN = re.compile(r"\s\s")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else 256 and up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return {chr(b if b in printable else next(spare)): b for b in range(256)}


class TextTokenizer:
    """Encodes texts to ids without adding special tokens; special tokens that a text contains keep their own ids.

    Made from the content of a tokenizer's JSON file.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.encodings = [
            tiktoken.Encoding("bytes", pat_str=split, mergeable_ranks=ranks, special_tokens=special)
            for split in (SPLIT_SINGLE_SPACED, SPLIT)
        ]
        #: Number of different ids.
        self.size = len(ranks) + len(special)

    def encode(self, text: str) -> np.ndarray:
        """The text's ids as unsigned 32-bit numbers."""
        return self.encodings[SPACE_RUN.search(text) is not None].encode_to_numpy(text, allowed_special="all")
