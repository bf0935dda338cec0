"""The two kinds of public subword tokenizers whose files the jobs take, with the bytes of every token.

Files are read where the job starts; tasks receive their content.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

#: How byte-level vocabularies cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_BLANK = re.compile(r"\s{4096}")  # the fast encoder's splitter overflows its stack on far longer runs


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteLevelTokenizer:
    """Byte-level BPE from a ``tokenizers`` JSON file.  Special tokens' strings are ordinary text."""

    def __init__(self, path: str):
        self.content = Path(path).read_text("utf-8")

    def open(self) -> list[bytes]:
        """Prepare encoding in this process and return the bytes of every token id."""
        import tiktoken
        from tokenizers import Tokenizer

        known, byte = json.loads(self.content), _byte_of_character()
        special = {token["content"] for token in known["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in known["model"]["vocab"].items() if token not in special}
        self._fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._plain = Tokenizer.from_str(self.content)
        self._plain.encode_special_tokens = True
        pieces = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            pieces[i] = token
        return pieces

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of a space and each text."""
        return [self._plain.encode(" " + t, add_special_tokens=False).ids if _LONG_BLANK.search(t)
                else self._fast.encode_ordinary(" " + t) for t in texts]


class PieceTokenizer:
    """BPE with byte fallback from a ``sentencepiece`` model file."""

    def __init__(self, path: str):
        self.content = Path(path).read_bytes()

    def open(self) -> list[bytes]:
        """As above."""
        from sentencepiece import SentencePieceProcessor

        self._model = model = SentencePieceProcessor(model_proto=self.content)
        return [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
                else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, before which the model itself puts a space."""
        return self._model.encode(texts, num_threads=1)
