"""A SentencePiece vocabulary of merge type, and texts cut where none of its pieces can reach across."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from pathlib import Path

SPACE = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Ways to cut a text, finest first. Where a cut falls depends on the two characters beside it only.
CUTS = (
    f"{SPACE}*[{LATIN}]+|{SPACE}*[^{SPACE}\n{LATIN}]+|{SPACE}+|\n",
    f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n",
    "(?s).+",
)


def model_bytes(path: str | None = None) -> bytes:
    """The model file at ``path``; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


class Vocabulary:
    """Pieces with their scores and ids.

    The model must leave texts as they are but for spaces (no normalization), put a space before
    each text and spell unknown characters in bytes. Other models are refused.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        sp = self.library
        ids = range(sp.vocab_size())
        self.bytes = {int(sp.id_to_piece(i)[1:-1], 16): i for i in ids if sp.is_byte(i)}
        self.ids = {sp.id_to_piece(i): i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))}
        self.scores = {piece: sp.get_score(i) for piece, i in self.ids.items()}
        probe = "  Ａ  é\n "
        if len(self.bytes) != 256 or sp.decode(sp.encode(probe)) != probe:
            raise ValueError("the model must keep texts unchanged, with a byte piece for each byte")
        whole = (re.compile(cut) for cut in CUTS)
        self.pattern = next(p for p in whole if all(p.fullmatch(piece) and p.findall(piece) == [piece] for piece in self.ids))

    def segments(self, text: str) -> list[str]:
        """The text with spaces as the vocabulary writes them, cut where no piece crosses."""
        return self.pattern.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def spelled(self, symbol: str) -> list[int]:
        """The id of a piece, or those of the bytes of a character that is none."""
        found = self.ids.get(symbol)
        return [found] if found is not None else [self.bytes[b] for b in symbol.encode()]


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of a model file's bytes, read once in each Python process."""
    return Vocabulary(model)
