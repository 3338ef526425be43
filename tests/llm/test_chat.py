"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from postalmill.llm.chat import format_reply_trees, format_turns
from postalmill.llm.chat_template import ChatTemplate
from tests.helpers import assert_same_rows, get_executed_plan, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS

MESSAGES_SCHEMA = (
    "conv_id int, message_id int, parent_id int, role string, text string, score double"
)
TURNS_SCHEMA = "conv_id int, turn int, role string, text string"


def format_and_parse(conversations_df, template=ChatTemplate()):
    formatted = F.col("formatted")
    loss_texts = template.spanned_texts(formatted, F.col("loss_spans"))
    return conversations_df.withColumns(
        {"turns": template.parse(formatted), "loss": loss_texts}
    ).collect()


def test_selects_highest_scoring_branch(spark):
    messages = [
        (1, 10, None, "user", "Hé?", 0.0),
        (1, 11, 10, "assistant", "Poor.", 0.1),
        (1, 12, 10, "assistant", "Fine </s>", 0.9),
        (1, 13, 11, "user", "Thanks.", 1.0),
    ]
    [row] = format_reply_trees(make_df(spark, messages, MESSAGES_SCHEMA)).collect()
    assert (row.leaf_id, row.score, row.n_turns) == (12, 0.45, 2)
    assert row.formatted == (
        "<|im_start|>user\nHé?<|im_end|>\n<|im_start|>assistant\nFine &#60;/s><|im_end|>\n"
    )
    [(start, length)] = row.loss_spans
    assert row.formatted.encode()[start : start + length] == b"Fine &#60;/s>"


@pytest.mark.parametrize("n_branches", [2, None])
def test_branches_match_leaf_to_root_traversal(spark, n_branches):
    rng, messages, expected = random.Random(0), [], []
    for conv_id, size in enumerate([1, 2, 9, 33, 70]):
        parents = {
            i: rng.randrange(max(i - 3, 0), i) if i else None for i in range(size)
        }
        scores = {i: float(rng.randint(0, 2)) for i in parents}
        messages += [
            (conv_id, i, parents[i], "user", str(i), scores[i]) for i in parents
        ]
        paths = [[leaf] for leaf in set(parents) - set(parents.values())]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += [(conv_id, *path) for path in paths[:n_branches]]
    actual = format_and_parse(
        format_reply_trees(
            make_df(spark, messages, MESSAGES_SCHEMA), n_branches=n_branches
        )
    )
    assert_same_rows(
        [(row.conv_id, *(int(t.text) for t in row.turns)) for row in actual], expected
    )


def test_deep_threads_are_not_truncated_when_depth_is_skewed(spark):
    lengths = dict(enumerate([1, 2, 3, 4] * 300 + [8, 16, 17])) | {None: 33}
    # Conversations with an odd conv_id start with a reply to a missing parent.
    messages = [
        (conv_id, i, i - 1 if i or (conv_id or 0) % 2 else None, "user", str(i), 0.0)
        for conv_id, length in lengths.items()
        for i in range(length)
    ]
    actual = format_and_parse(
        format_reply_trees(make_df(spark, messages, MESSAGES_SCHEMA))
    )
    assert_same_rows(
        [(row.conv_id, *(int(turn.text) for turn in row.turns)) for row in actual],
        [(conv_id, *range(length)) for conv_id, length in lengths.items()],
    )


@pytest.mark.parametrize("length", [2, 4, 5])
def test_orphaned_message_becomes_thread_root(spark, length):
    messages = [(1, i, i - 1, "user", str(i), 0.0) for i in range(length)]
    [row] = format_and_parse(
        format_reply_trees(make_df(spark, messages, MESSAGES_SCHEMA))
    )
    assert [int(turn.text) for turn in row.turns] == list(range(length))


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    messages = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "a", 1.0),
        (1, 2, 1, "assistant", "b", 1.0),
        (2, 1, 2, "user", "circle", 1.0),
        (2, 2, 1, "user", "circle", 1.0),
        (2, 3, 2, "user", "under a circle", 1.0),
        (None, 1, None, None, None, None),
        (None, None, 1, "assistant", None, None),
    ]
    messages_df = make_df(spark, messages, MESSAGES_SCHEMA).withColumn(
        "depth", F.lit("old")
    )
    actual = {
        row.conv_id: row for row in format_and_parse(format_reply_trees(messages_df))
    }
    assert set(actual) == {1, None}
    assert (actual[1].turns, actual[1].score) == (
        [("user", "orphan"), ("assistant", "a")],
        0.5,
    )
    assert (actual[None].turns, actual[None].loss) == (
        [("", ""), ("assistant", "")],
        [""],
    )
    assert format_reply_trees(messages_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "</s>", ())]
)
def test_escaping_prevents_turn_injection(spark, template):
    rng = random.Random(1)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "</s>",
        "[INST]",
        "&#60;",
        "&#38;",
        *"&#<\n",
        "/s>",
        "é",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    turns = [
        (rng.choice(["assistant", make_adversarial_text()]), make_adversarial_text())
        for _ in range(390)
    ]
    turns += [("assistant", text or "") for text in EDGE_CASE_TEXTS]
    turns_df = make_df(
        spark, [(i // 4, i % 4, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA
    )
    rows = sorted(format_and_parse(format_turns(turns_df, template), template))
    assert [turn for row in rows for turn in row.turns] == turns
    assert [text for row in rows for text in row.loss] == [
        t for r, t in turns if r == "assistant"
    ]
    assert all(row.formatted.count(template.end) == row.n_turns for row in rows)


def test_keeps_rows_with_duplicate_sparse_or_null_turn_numbers(spark):
    ordered_turns = [
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (1, 7, None, "c"),
    ]
    ordered_turns += [(1, None, "assistant", "d")]
    [row] = format_and_parse(
        format_turns(make_df(spark, ordered_turns[::-1], TURNS_SCHEMA))
    )
    assert [turn.text for turn in row.turns] == list("aabcd")


def test_breaks_ties_on_full_text_when_prefixes_match(spark):
    # Synthetic turns, most of which differ only after a long common prefix.
    texts = [
        "A",
        *(f"Please tell me more about {letter}" for letter in "aabcdefgh"),
        "Z",
    ]
    [row] = format_and_parse(
        format_turns(
            make_df(spark, [(1, 0, "user", t) for t in texts[::-1]], TURNS_SCHEMA)
        )
    )
    assert [turn.text for turn in row.turns] == texts
    duplicates_df = make_df(
        spark,
        [(None, 1, None, "user", text, 0.0) for text in texts[1:]],
        MESSAGES_SCHEMA,
    )
    [row] = format_and_parse(format_reply_trees(duplicates_df))
    assert [turn.text for turn in row.turns] == [texts[1]]


def test_format_turns_shuffles_once(spark):
    turns_df = make_df(
        spark, [(i // 3, i % 3, "user", "hello") for i in range(30)], TURNS_SCHEMA
    )
    assert (
        get_executed_plan(format_turns(turns_df)).count("Exchange hashpartitioning")
        == 1
    )


def test_rejects_markers_that_conflict_with_escape_sequences():
    with pytest.raises(ValueError, match="###"):
        ChatTemplate(start="###")
