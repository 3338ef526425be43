"""Byte-pair encoding using a single depth-first traversal of a trie of distinct words.

Dropping the last token of a BPE encoding leaves the encoding of the remaining prefix. It is
therefore enough to track the last token of each prefix, which can be derived from those of the
shorter prefixes. Words with a common prefix share these states, so each is computed only once.

Every task builds tries for its own texts, so neither encoding nor decoding needs a shuffle.
"""

from collections.abc import Iterable, Iterator
from functools import cache, partial
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalmill.llm.blocks import (
    iter_blocks,
    nondeterministic_arrow_udf,
    lengths_to_offsets,
    to_utf8,
    with_struct_fields,
)
from postalmill.llm.vocabulary import Merges, Vocabulary

# Input bytes per trie. Larger tries share more prefixes but use ~10 bytes of memory per input byte.
TRIE_BYTES = 16 << 20
_OUTPUT_BYTES = 1 << 20


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Add `token_ids` and, if `with_decoded` is set, the round-tripped text as `decoded`.

    The ids match the `tokenizers` library without added special tokens, truncation or padding.
    A literal special token in the text is encoded as its id. Null or empty text produces no ids.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for ids in encode_texts(batch, vocabulary):
                fields = {"token_ids": ids}
                if with_decoded:
                    fields["decoded"] = decode_ids(ids, vocabulary)
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    fields_ddl = "token_ids: array<int>" + ", decoded: string" * with_decoded
    return with_struct_fields(
        docs,
        nondeterministic_arrow_udf(encode_batches, f"struct<{fields_ddl}>")(
            to_utf8(text)
        ),
    )


def decode(
    rows: DataFrame, vocabulary: Vocabulary, *, ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a `decoded` column, keeping special tokens.

    Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_batch(batch: pa.Array) -> pa.Array:
        return decode_ids(batch, vocabulary)

    valid_ids = F.filter(
        ids, lambda token: token.between(0, len(vocabulary.spellings) - 1)
    )
    decoded = nondeterministic_arrow_udf(decode_batch, "string")(
        F.coalesce(valid_ids, F.array())
    )
    return rows.withColumn("decoded", decoded)


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> Iterator[pa.ListArray]:
    """Encode UTF-8 texts, yielding their token ids in chunks."""
    for block in iter_blocks(texts, TRIE_BYTES):
        pieces, offsets = _split_distinct_pieces(
            block, at_blanks=bool(vocabulary.splitter.word_pattern)
        )
        encodings = _encode_pieces(pieces.dictionary, vocabulary)
        start = 0
        for chunk in iter_blocks(block, _OUTPUT_BYTES):
            chunk_offsets = offsets[start : start + len(chunk) + 1]
            chunk_encodings = encodings.take(
                pieces.indices[chunk_offsets[0] : chunk_offsets[-1]]
            )
            yield _concat_lists(chunk_encodings, chunk_offsets - chunk_offsets[0])
            start += len(chunk)


def decode_ids(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to text. All ids must be in the vocabulary."""
    offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
    token_bytes = pa.ListArray.from_arrays(
        offsets, vocabulary.spellings.take(ids.flatten())
    )
    return _decode_utf8(pc.binary_join(token_bytes, vocabulary.separator))


def encode_words(words: Iterable[str], merges: Merges) -> dict[str, tuple[int, ...]]:
    """Map each word to its token ids. The words must be distinct."""
    symbols = merges.symbols
    lengths = merges.lengths
    find_merge = cache(partial(_find_boundary_merge, merges))
    encodings = {}
    last_tokens: list[int] = []
    stack = [(0, symbol, child) for symbol, child in build_trie(words).items()]
    while stack:
        depth, edge, child = stack.pop()
        del last_tokens[depth:]
        is_leaf = type(child) is str
        for symbol in child[depth:] if is_leaf else edge:
            token, prev_index = symbols[symbol], depth - 1
            while (
                prev_index >= 0
                and (merged := find_merge(last_tokens[prev_index], token)) is not None
            ):
                token = merged
                prev_index = depth - lengths[merged]
            last_tokens.append(token)
            depth += 1
        if is_leaf:
            reversed_ids = []
            while depth:
                reversed_ids.append(token := last_tokens[depth - 1])
                depth -= lengths[token]
            encodings[child] = tuple(reversed(reversed_ids))
        else:
            stack += [(depth, symbol, subtree) for symbol, subtree in child.items()]
    return encodings


def build_trie(words: Iterable[str]) -> dict:
    """Build a trie of nested dicts keyed by symbol. A single-word branch is stored as that word."""
    root: dict = {}
    for word in words:
        node = root
        for depth, symbol in enumerate(word, 1):
            child = node.setdefault(symbol, word)
            if child is word:
                break
            if type(child) is str:
                child = node[symbol] = {child[depth]: child}
            node = child
    return root


def _find_boundary_merge(merges: Merges, last: int, following: int) -> int | None:
    """Return the token that `following` merges into after a prefix ending in `last`, or None.

    Walk down the right spine of the merge tree of `last`. `following` merges with the deepest
    node for which that merge ranks before the merge that created the node's parent.
    """
    node = last
    parent_rank = inf
    earliest_merge = None
    while node >= 0:
        merged = merges.results.get((node, following))
        if merged is not None and merges.ranks[merged] < parent_rank:
            earliest_merge = merged
        node, parent_rank = merges.rights[node], merges.ranks[node]
    return earliest_merge


def _split_distinct_pieces(
    texts: pa.Array, at_blanks: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return a dictionary array of independently encodable pieces, and each text's offsets."""
    if not at_blanks:
        return _decode_utf8(texts).dictionary_encode(), np.arange(len(texts) + 1)
    pieces = pc.ascii_split_whitespace(_decode_utf8(texts))
    return pieces.values.dictionary_encode(), pieces.offsets.to_numpy()


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    split_chunks = (
        list(map(vocabulary.splitter.words, chunk.to_pylist()))
        for chunk in iter_blocks(pieces)
    )
    words_by_piece = pa.concat_arrays(
        [pa.array(words, pa.list_(pa.string())) for words in split_chunks]
    )
    words = words_by_piece.values.dictionary_encode()
    distinct_words = words.dictionary.to_pylist()
    encodings = encode_words(distinct_words, vocabulary.merges)
    ids = pa.array([encodings[word] for word in distinct_words], pa.list_(pa.int32()))
    return _concat_lists(ids.take(words.indices), words_by_piece.offsets.to_numpy())


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _decode_utf8(data: pa.Array) -> pa.Array:
    try:
        return data.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([value.decode(errors="replace") for value in data.to_pylist()])
