"""Split texts into deduplicated parts, for tokenizers that never merge across word boundaries.

With such a tokenizer, a text's tokens are the concatenation of its parts' tokens. Encoding each
distinct part of a batch once is several times faster, and a very long text never has to be held in
memory as a single encoding.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from intentloop.llm.arrays import (
    to_list_array,
    from_utf8_buffers,
    byte_lengths,
    counts_to_offsets,
    slice_by_size,
    to_utf8_buffers,
)

Encoder = Callable[[list[str]], list[list[int]]]

# Large enough for most words to be duplicates, but bounded because workers retain peak memory.
BATCH_BYTES = 2 << 20
_BYTES_PER_CALL = 1 << 17

# A call's overhead equals the cost of several words, so parts are concatenated into runs for
# encoding and split again afterwards.
_PARTS_PER_RUN = 64
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class TextParts:
    """Dictionary-encoded text parts: text i is `distinct[order[offsets[i]:offsets[i + 1]]]`.

    An empty text has no parts. `widths` gives the number of text bytes that each token covers. If
    it is None, texts are not split.
    """

    def __init__(self, texts: pa.Array, widths: np.ndarray | None):
        data, text_offsets = to_utf8_buffers(texts)
        part_offsets = (
            text_offsets[:0]
            if widths is None
            else _find_word_separators(data, text_offsets)
        )
        part_offsets = np.sort(
            np.concatenate([part_offsets, np.unique(text_offsets)]), kind="stable"
        )
        dict_array = from_utf8_buffers(data, part_offsets).dictionary_encode()
        self.distinct = dict_array.dictionary
        self.order = dict_array.indices.to_numpy()
        self.offsets = np.searchsorted(part_offsets, text_offsets)
        self.widths = widths

    def encoded(self, encode: Encoder) -> pa.Array:
        """Return the token ids of each distinct part."""
        data, part_offsets = to_utf8_buffers(self.distinct)
        continues_run = np.isin(
            part_offsets,
            _find_word_separators(data, part_offsets[[0, -1]]),
            kind="table",
        )
        continues_run[:: 1 if self.widths is None else _PARTS_PER_RUN] = False
        runs = from_utf8_buffers(data, part_offsets[~continues_run]).view(
            pa.large_string()
        )
        batches = slice_by_size(byte_lengths(runs), _BYTES_PER_CALL)
        encoded_batches = [
            pa.array(encode(runs[batch].to_pylist()), _TOKEN_IDS_TYPE)
            for batch in batches
        ]
        ids = pa.concat_arrays([pa.array([], _TOKEN_IDS_TYPE), *encoded_batches])
        if self.widths is None:
            return ids
        token_starts = counts_to_offsets(self.widths[ids.values.to_numpy()])
        list_offsets = np.searchsorted(token_starts, part_offsets)
        if (
            token_starts[-1] != len(data)
            or (token_starts[list_offsets] != part_offsets).any()
        ):
            raise ValueError("the tokens do not line up with the words of the text")
        return to_list_array(ids.values, list_offsets)

    def joined(self, ids: pa.Array) -> pa.Array:
        """Reassemble each text's token ids from those of the distinct parts."""
        ordered_ids = ids.take(self.order)
        return to_list_array(
            ordered_ids.values, ordered_ids.offsets.to_numpy()[self.offsets]
        )


def make_encoder(tokenizer: Tokenizer) -> Encoder:
    """Return a function that encodes texts to token ids without adding special tokens."""

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return encode


def _find_word_separators(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions of interior spaces between printable ASCII or two-byte UTF-8 letters."""
    is_space = np.append(data == ord(" "), False)
    is_space[offsets] = is_space[offsets - 1] = False
    spaces = np.flatnonzero(is_space)
    values = np.arange(256)
    is_printable = (values > 0x20) & (values < 0x7F)
    is_lead_byte = (values > 0xC2) & (values < 0xE0)
    follows_word = is_printable[data[spaces - 1]] | is_lead_byte[data[spaces - 2]]
    return spaces[follows_word & (is_printable | is_lead_byte)[data[spaces + 1]]]
