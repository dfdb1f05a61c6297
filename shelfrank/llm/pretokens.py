"""Pre-tokens of SentencePiece BPE models: stretches of text that no merge can cross.

Such a model turns spaces into the marker U+2581 and puts one before the text. No merge
crosses a place where no piece holds the two characters around it. That is so before a
marker, around a line feed, and where a word is followed by a sign or an ASCII digit.
Pre-tokens end at these places; loading a model checks that its pieces respect them.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"
SIGNS = "!-@\\[-`{-~²«»\u2010-\u2027"
PRE_TOKEN = re.compile(rf" *[^ \n{SIGNS}]+| *[{SIGNS}]+[^ \n{SIGNS}]*|\n+| +")
CROSSING = re.compile(rf"[^{MARKER}]{MARKER}|[ \n]|[^{MARKER}{SIGNS}][{SIGNS}]")
#: Distinct pre-tokens that a task remembers; the memory starts anew when it is full.
REMEMBERED = 1 << 18
#: Longer pre-tokens are worked out each time instead of being remembered.
LONGEST_REMEMBERED = 64


@dataclass
class PieceModel:
    proto: bytes
    pieces: list[str]
    scores: list[float]
    #: Per id: "normal", "control", "unknown" or "byte".
    kinds: list[str]


def default_model_path() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def load_model(path: str | None = None) -> PieceModel:
    """Read a model on the driver; tasks get its contents, not the path.

    Models with a normalisation rule, with user-defined pieces, without byte fallback
    or with pieces that cross pre-tokens raise ``ValueError``.
    """
    from sentencepiece import sentencepiece_model_pb2

    with open(path or default_model_path(), "rb") as file:
        proto = file.read()
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(proto)
    rules, trainer = model.normalizer_spec, model.trainer_spec
    names = {1: "normal", 2: "unknown", 3: "control", 6: "byte"}
    kinds = [names.get(p.type, "other") for p in model.pieces]
    pieces = [p.piece for p in model.pieces]
    crossing = any(CROSSING.search(p) for p, kind in zip(pieces, kinds) if kind == "normal")
    if (
        trainer.model_type != trainer.BPE or trainer.treat_whitespace_as_suffix or not trainer.byte_fallback
        or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
        or "other" in kinds or crossing
    ):
        raise ValueError("only plain BPE models with byte fallback, a leading space and no normalisation are supported")
    return PieceModel(proto, pieces, [p.score for p in model.pieces], kinds)


def split_text(text: str) -> list[str]:
    """Pre-tokens of a text with the model's leading space; none for an empty text."""
    return PRE_TOKEN.findall(" " + text.replace(MARKER, " ")) if text else []
