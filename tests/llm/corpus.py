"""Test data and helpers for the corpus tests. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

_SYLLABLES = "ba co de fi gu ha jo ke li mo nu pa re si tu ve".split()


def prose(seed, n_words=120):
    """Generate text from random pseudo-words, with three sentences per line."""
    rng = random.Random(seed)
    text = ""
    for position in range(1, n_words + 1):
        text += "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        text += ".\n" if position % 30 == 0 else ". " if position % 10 == 0 else " "
    return text.rstrip(" .\n") + "."


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "Two words",
    "a b c a b c a b",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "It's <|endoftext|><|startoftext|> they'LL <|ENDOFTEXT|> 1234 </w> #*$%&|<>!!",
    "ΟΔΟΣ İstanbul ẞ cafe\N{COMBINING ACUTE ACCENT} ÉTÉ 漢字 👩\N{ZERO WIDTH JOINER}💻",
    "no\N{NO-BREAK SPACE}break\x1cfile\x85next\N{LINE SEPARATOR}line\x00null\xadsoft",
    "a" * 300_000,
    "one line\n" * 20_000,
    prose("long", 90_000),
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark, texts):
    """Build a single-source documents DataFrame with sequential IDs starting at 0."""
    return make_df(
        spark,
        [(doc_id, text, "s") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: row.doc_id)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
