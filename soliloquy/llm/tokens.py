"""Token ids of whole texts, with each distinct piece encoded once per task."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable

import numpy as np

#: Pieces kept by a task; beyond it the store starts anew, so its memory stays bounded.
STORED_PIECES = 200_000
_END = "<|startoftext|>"

#: Latin and Cyrillic letters that normalising leaves as they are, but for their case.
_SMALL = "a-zß-öø-ÿĀ-įı-ſа-џ"
_LETTERS = f"A-ZÀ-ÖØ-Þ{_SMALL}Ѐ-Я"
_MARKS = "!-/:-@[-`{-~‐-‧"
#: How the vocabulary cuts lower-case text of these letters, digits and marks.
_PIECES = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{_SMALL}]+|[0-9]|[{_MARKS}]+").findall
_OTHER = re.compile(f"[^{_LETTERS}0-9{_MARKS} \t\n\r]|<\\|").search
#: The vocabulary writes each byte as one visible character.
_HIDDEN = [*range(33), *range(127, 161), 173]
_VISIBLE = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}


class WordTokenizer:
    """Ids as ``tokenizers`` gives them for a vocabulary that drops white space.

    Such a vocabulary encodes words and the marks between them independently, so a text's ids are
    the ids of its pieces in order.  Invented, rare words are dear to encode and common ones recur.
    Runs between spaces with letters of other scripts, combining marks or special strings are
    pieces as a whole, which the tokenizer itself cuts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cluster's tasks are the parallelism
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._end = self._tokenizer.token_to_id(_END)
        self._ids: dict[str, bytes] = {}

    def _encode_runs(self, runs: list[str]) -> None:
        split = [r for r in runs if _END not in r]
        for at in range(0, len(split), 2000):
            part = split[at : at + 2000]
            joined = self._tokenizer.encode_batch_fast([f" {_END} ".join(part)], add_special_tokens=False)[0]
            ids, start = np.array(joined.ids, np.uint32), 0
            for run, end in zip(part, [*np.flatnonzero(ids == self._end).tolist(), len(ids)]):
                self._ids[run] = ids[start:end].tobytes()
                start = end + 1
        for run in set(runs) - set(split):
            self._ids[run] = np.array(self._tokenizer.encode(run, add_special_tokens=False).ids, np.uint32).tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        visible = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_VISIBLE)
        return b"".join([token.id.to_bytes(4, "little") for token in self._model.tokenize(visible)])

    def forget(self) -> None:
        """Drop the stored pieces, so that a worker doesn't hold them while it does other work."""
        self._ids = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """For each text, its ids as little-endian unsigned 32-bit numbers."""
        if len(self._ids) > STORED_PIECES:
            self.forget()
        cut, runs = [], set()
        for text in texts:
            if not text or not _OTHER(text):
                cut.append(_PIECES(text.lower()) if text else [])
                continue
            pieces: list[str] = []
            for run in text.replace("\n", " ").split(" "):
                if _OTHER(run):
                    runs.add(run)
                    pieces.append(run)
                else:
                    pieces += _PIECES(run.lower())
            cut.append(pieces)
        self._encode_runs(list(runs - self._ids.keys()))
        for piece in set().union(*cut) - self._ids.keys():
            self._ids[piece] = self._encode_piece(piece)
        return [b"".join(map(self._ids.__getitem__, pieces)) for pieces in cut]


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for a vocabulary, which is read from its file once."""
    return WordTokenizer(path)
