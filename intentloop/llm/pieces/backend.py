"""Convert a SentencePiece model to a tokenizer built from tokenizers library components."""

import re

import numpy as np
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from intentloop.llm.pieces.model_file import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    PieceModel,
)

# The metaspace character, which represents a space inside pieces.
SPACE_MARKER = "▁"

# Byte pieces cannot be renamed, so literal text such as "<0x41>" is split to avoid matching them.
_BYTE_PIECE_ZERO_PATTERN = r"(?<=<)0(?=x[0-9A-F]{2}>)"


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer with the model's token ids. It treats control piece names as plain text."""
    if model.algorithm not in (UNIGRAM, BPE) or model.marks_word_ends:
        raise ValueError(
            "only unigram and BPE models that mark the starts of words are supported"
        )
    user_symbols = [piece.text for piece in model.pieces if piece.kind == USER_DEFINED]
    tokenizer = Tokenizer(
        _build_unigram(model)
        if model.algorithm == UNIGRAM
        else _build_bpe(model, user_symbols)
    )
    tokenizer.normalizer = _build_normaliser(model)
    tokenizer.decoder = _build_decoder(model)
    split_patterns = [
        re.escape(symbol) for symbol in sorted(user_symbols, key=len, reverse=True)
    ]
    if model.algorithm == UNIGRAM and model.byte_fallback:
        split_patterns.append(_BYTE_PIECE_ZERO_PATTERN)
    if split_patterns:
        tokenizer.pre_tokenizer = pre_tokenizers.Split(
            Regex("|".join(split_patterns)), "isolated"
        )
    return tokenizer


def piece_widths(model: PieceModel) -> np.ndarray | None:
    """Return each token's byte length, or None if the model alters text or a piece spans words."""
    is_lossless = model.byte_fallback and not (
        model.character_map or model.remove_extra_whitespaces
    )
    spans_words = any(
        SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in model.pieces
    )
    if spans_words or not (
        is_lossless and model.add_dummy_prefix and model.escape_whitespaces
    ):
        return None
    surface_forms = [
        "?" if kind == BYTE else text.replace(SPACE_MARKER, " ")
        for text, _, kind in model.pieces
    ]
    return np.array([len(text.encode()) for text in surface_forms], np.int16)


def get_control_ids(model: PieceModel) -> list[int]:
    """Return the ids of control tokens, such as BOS and EOS, which decode to an empty string."""
    return [
        token_id for token_id, piece in enumerate(model.pieces) if piece.kind == CONTROL
    ]


def _get_unknown_id(model: PieceModel) -> int:
    return next(
        token_id for token_id, piece in enumerate(model.pieces) if piece.kind == UNKNOWN
    )


def _get_piece_names(model: PieceModel) -> list[str]:
    """Return the vocabulary entry for each token id.

    Normalised text has no spaces, so a space in a special piece's name prevents it from matching.
    """
    special_formats = {UNKNOWN: model.unknown_surface, CONTROL: " {}", UNUSED: " {}"}
    return [
        special_formats.get(kind, "{}").replace("{}", text)
        for text, _, kind in model.pieces
    ]


def _build_unigram(model: PieceModel) -> models.Unigram:
    vocab = [
        (name, piece.score)
        for name, piece in zip(_get_piece_names(model), model.pieces)
    ]
    return models.Unigram(vocab, _get_unknown_id(model), model.byte_fallback)


def _build_bpe(model: PieceModel, user_symbols: list[str]) -> models.BPE:
    """Build a BPE model that merges any two pieces forming a third, ranked by the third's score.

    Ties must go to the leftmost pair, as in a run of spaces. Ranking longer left parts first has
    that effect, because the piece that started merging first is the longest.
    """
    vocab = {name: token_id for token_id, name in enumerate(_get_piece_names(model))}
    ranked_merges = sorted(
        (-score, -split, text[:split], text[split:])
        for text, score, kind in model.pieces
        for split in range(1, len(text))
        if kind == NORMAL and text[:split] in vocab and text[split:] in vocab
    )
    return models.BPE(
        vocab,
        [(left, right) for _, _, left, right in ranked_merges],
        unk_token=model.unknown_surface,
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
        ignore_merges=bool(user_symbols),
    )


def _build_normaliser(model: PieceModel) -> normalizers.Normalizer:
    steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.remove_extra_whitespaces:
        steps.append(
            normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {SPACE_MARKER}]+\z"), "")
        )
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    if model.escape_whitespaces:
        steps.append(normalizers.Replace(" ", SPACE_MARKER))
    return normalizers.Sequence(steps)


def _build_decoder(model: PieceModel) -> decoders.Decoder:
    steps = [
        decoders.ByteFallback(),
        decoders.Fuse(),
        decoders.Replace(SPACE_MARKER, " "),
    ]
    if model.add_dummy_prefix or model.remove_extra_whitespaces:
        prefix_pattern = (
            rf"\A{SPACE_MARKER}+"
            if model.remove_extra_whitespaces
            else rf"\A{SPACE_MARKER}"
        )
        steps.insert(2, decoders.Replace(Regex(prefix_pattern), ""))
    return decoders.Sequence(steps)
