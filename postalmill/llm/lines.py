"""Exact per-line metrics for a block of texts, shared by both quality operators.

Words are delimited by ASCII whitespace and lines by line feeds. Lines without words are skipped.
Every non-ASCII character is treated as a lowercase letter.
"""

import string

import numpy as np
import pyarrow as pa

from postalmill.llm.blocks import lengths_to_offsets, lengths_to_segment_ids

LINE_METRICS = {
    "n_lines": "lines",
    "n_dup_lines": "lines equal to an earlier line of their text",
    "n_closed_lines": "lines that end like a sentence",
    "n_words": "words",
    "n_short_words": "words of at most three bytes",
    "n_letterless_words": "words without a letter",
    "n_stutters": "words equal to the word before",
    "n_echoes": "words that came earlier in their line",
    "n_repeat_words": "words in a three-word window that their text holds twice or more",
    "word_chars": "code points in words",
    "n_letters": "letters",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits",
    "n_symbols": "characters out of #*$%&|<>",
    "n_exclamations": "exclamation marks",
}

_LOWER, _UPPER, _DIGIT, _SYMBOL, _EXCLAMATION, _OTHER, _CONTINUATION, _BLANK = range(8)
_SENTENCE_ENDS = list(b".?!\"')")


def _build_byte_classes() -> np.ndarray:
    byte_classes = np.full(256, _OTHER, np.uint8)
    byte_classes[0x80:0xC0], byte_classes[0xC0:] = _CONTINUATION, _LOWER
    for byte_class, chars in (
        (_LOWER, string.ascii_lowercase),
        (_UPPER, string.ascii_uppercase),
        (_DIGIT, string.digits),
        (_SYMBOL, "#*$%&|<>"),
        (_EXCLAMATION, "!"),
        (_BLANK, string.whitespace),
    ):
        byte_classes[list(chars.encode())] = byte_class
    return byte_classes


_BYTE_CLASSES = _build_byte_classes()


def compute_line_metrics(
    texts: list[bytes],
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the text index and `LINE_METRICS` of each line, in input order."""
    data = np.frombuffer(b"".join(text + b"\n" for text in texts), np.uint8)
    byte_classes = _BYTE_CLASSES[data]
    in_word = byte_classes != _BLANK
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]

    line_offsets = np.concatenate(([0], np.flatnonzero(data == ord("\n")) + 1))
    word_offsets = np.searchsorted(starts, line_offsets)
    nonblank = np.flatnonzero(np.diff(word_offsets))
    first_words = word_offsets[nonblank]
    n_words = np.diff(word_offsets)[nonblank]
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    text_ids = np.searchsorted(text_offsets, line_offsets[nonblank], "right") - 1

    line_ids = _pair_ids(text_ids, _piece_ids(data, line_offsets)[nonblank])
    vocab_ids = _piece_ids(data[in_word], lengths_to_offsets(ends - starts))
    word_ids = _pair_ids(np.repeat(text_ids, n_words), vocab_ids)
    bins = lengths_to_segment_ids(np.diff(line_offsets)) * 8 + byte_classes
    class_counts = (
        np.bincount(bins, minlength=8 * len(line_offsets)).reshape(-1, 8)[nonblank].T
    )

    def count_per_line(word_mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_mask, first_words, dtype=np.int64)

    metrics = {
        "n_lines": np.ones(len(nonblank)),
        "n_dup_lines": _is_duplicate(line_ids),
        "n_closed_lines": np.isin(
            data[ends[first_words + n_words - 1] - 1], _SENTENCE_ENDS
        ),
        "n_words": n_words,
        "n_short_words": count_per_line(ends - starts <= 3),
        "n_letterless_words": count_per_line(
            np.minimum.reduceat(byte_classes, starts) > _UPPER
        ),
        "n_stutters": count_per_line(np.diff(word_ids, prepend=-1) == 0),
        "n_echoes": count_per_line(
            _is_duplicate(_pair_ids(lengths_to_segment_ids(n_words), vocab_ids))
        ),
        "n_repeat_words": count_per_line(_in_repeated_window(word_ids)),
        "word_chars": class_counts[:_CONTINUATION].sum(axis=0),
        "n_letters": class_counts[_LOWER] + class_counts[_UPPER],
        "n_capitals": class_counts[_UPPER],
        "n_digits": class_counts[_DIGIT],
        "n_symbols": class_counts[_SYMBOL],
        "n_exclamations": class_counts[_EXCLAMATION],
    }
    return text_ids, {name: values.astype(np.int64) for name, values in metrics.items()}


def _in_repeated_window(word_ids: np.ndarray) -> np.ndarray:
    """Flag words in repeated trigrams. Ids are text-specific, so cross-text trigrams never repeat."""
    trigram_ids = _pair_ids(_pair_ids(word_ids[:-2], word_ids[1:-1]), word_ids[2:])
    repeated = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    mask = np.zeros(len(word_ids), bool)
    mask[repeated] = mask[repeated + 1] = mask[repeated + 2] = True
    return mask


def _is_duplicate(ids: np.ndarray) -> np.ndarray:
    """Flag repeats. Ids are assigned in first-seen order, so only new ids exceed the running max."""
    return ids <= np.maximum.accumulate(np.concatenate(([-1], ids)))[:-1]


def _piece_ids(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return _factorize(
        pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    )


def _pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _factorize(pa.array(first.astype(np.int64) << 32 | second))


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as consecutive integer ids, in order of first appearance."""
    return values.dictionary_encode().indices.to_numpy()
