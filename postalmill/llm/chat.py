"""Build training conversations from reply trees.

Messages have `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. A branch is a path
from a root to a leaf. Each of a tree's top-scoring branches is formatted as one conversation.

Trees are traversed by pointer jumping: each self-join doubles the distance covered, so depth n
takes log(n) joins, and shallow trees finish early. The joins carry only ids and totals and are
keyed by message, so a large tree is spread across tasks. Texts are joined last, and no task
aggregates a group larger than a single conversation.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from postalmill.functions.text import null_to_empty
from postalmill.llm.chat_template import ChatTemplate
from postalmill.operators.joins import (
    flag_matches,
    matched,
    splittable_join,
    salted_join,
    union_all,
)
from postalmill.sources.batches import materialize

_MESSAGE_KEY = ["conv_id", "message_id"]
_CONTENT_KEY = ["conv_id", "content_id"]
_CONTENT_ORDER = ["role", "wording", "content_id"]
# `side` is null for a tree's top-ranked branch and holds the leaf id for any other branch.
_BRANCH_COLUMNS = ["conv_id", "side", "leaf_id", "score"]
# Pruning finished trees costs a join, so only do it once the pending fraction drops below this.
_STRAGGLER_FRACTION = 0.1


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    n_branches: int | None = 1,
    trained_role: str = "assistant",
) -> DataFrame:
    """Format the top `n_branches` branches of each `conv_id`, or all branches if None.

    Returns `conv_id`, `leaf_id`, `score`, `n_turns`, `formatted` and `loss_spans`: the `start` and
    `length`, in UTF-8 bytes of `formatted`, of each text from `trained_role`.

    Branches are ranked by mean message score, with ties broken by longest branch, then smallest
    leaf id. A null role or text is treated as empty, a null score as 0, and a null id as a regular
    id. A message whose parent is null or missing is a root. Messages in a cycle have no root and
    are dropped. Duplicate ids are resolved by keeping the smallest row. Other columns are ignored.
    """
    sortable = _with_content_order(messages, [*_MESSAGE_KEY, "parent_id"], "score")
    min_row = F.min(F.struct("parent_id", *_CONTENT_ORDER, "score")).alias("row")
    links = sortable.groupBy(*_MESSAGE_KEY).agg(min_row).select(*_MESSAGE_KEY, "row.*")
    return _format_branches(
        _select_branch_messages(links, messages, n_branches), template, trained_role
    )


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    trained_role: str = "assistant",
) -> DataFrame:
    """Format linear conversations (`conv_id`, `turn`, `role`, `text`) like `format_reply_trees`.

    Each row replies to the previous one, and duplicate rows are kept. Rows are ordered by `turn`,
    then role, then full text, with nulls last.
    """
    sortable = _with_content_order(turns, ["conv_id", "turn"])
    turn_window = Window.partitionBy("conv_id").orderBy(
        *map(F.asc_nulls_last, sortable.columns[1:])
    )
    parent_id = F.nullif(F.col("message_id") - 1, F.lit(0))
    numbered = sortable.withColumn("message_id", F.row_number().over(turn_window))
    links = numbered.withColumns({"parent_id": parent_id, "score": F.lit(0.0)})
    return _format_branches(
        _select_branch_messages(links, turns, n_branches=1), template, trained_role
    )


def _content_id() -> Column:
    return F.xxhash64(null_to_empty("role"), null_to_empty("text")).alias("content_id")


def _with_content_order(
    messages: DataFrame, key_cols: list[str], *extra_cols: str
) -> DataFrame:
    """Select the given columns plus `_CONTENT_ORDER`, which sorts by role and text within a key.

    To avoid shuffling full texts, `wording` holds only a prefix unless more is needed to break a tie.
    """
    prefix = F.left("text", F.lit(16))
    tie_key = F.xxhash64(*key_cols, "role", prefix).alias("tie")
    hashed = messages.select(
        *key_cols, *extra_cols, "role", "text", _content_id(), tie_key
    )
    content_differs = (F.min("content_id") != F.max("content_id")).alias("differ")
    ties = materialize(hashed.groupBy("tie").agg(content_differs).where("differ"))
    sort_text = prefix
    if ties.n_rows:
        hashed = flag_matches(hashed, ties.read(), ["tie"], "is_tied")
        sort_text = F.when(F.col("is_tied"), F.col("text")).otherwise(prefix)
    return hashed.withColumn("wording", sort_text).select(
        *key_cols, *extra_cols, *_CONTENT_ORDER
    )


def _select_branch_messages(
    links: DataFrame, messages: DataFrame, n_branches: int | None
) -> DataFrame:
    """Return one row per message of each selected branch, with its `depth`, `role` and `text`."""
    links = materialize(
        links.select(*_MESSAGE_KEY, "parent_id", "score", "content_id")
    ).read()
    root_paths, jump_tables = _compute_root_paths(links)
    parents = links.select("conv_id", "parent_id").dropna(subset="parent_id").distinct()
    parents = parents.toDF(*_MESSAGE_KEY).withColumn("has_reply", F.lit(True))
    # An anti join would be pushed down through the `root_paths` union, rescanning `parents` per input.
    flagged = splittable_join(root_paths, parents, _MESSAGE_KEY, nulls_equal=True)
    branches = flagged.where(F.isnull("has_reply")).select(
        "conv_id",
        F.struct("message_id").alias("side"),
        F.col("message_id").alias("leaf_id"),
        (F.col("total") / F.col("depth")).alias("score"),
        "depth",
    )
    if n_branches is not None:
        rank_window = Window.partitionBy("conv_id").orderBy(
            F.desc("score"), F.desc("depth"), "leaf_id"
        )
        ranked = branches.withColumn("rank", F.row_number().over(rank_window))
        rank = F.col("rank")
        top_branches = ranked.where(rank <= n_branches)
        branches = top_branches.withColumn("side", F.when(rank > 1, F.col("side")))

    content_ids = links.select(*_MESSAGE_KEY, "content_id")
    paths = _with_ancestors(
        materialize(branches.select(*_BRANCH_COLUMNS, "depth")).read(), jump_tables
    )
    turns = materialize(
        splittable_join(paths, content_ids, _MESSAGE_KEY, nulls_equal=True)
    ).read()
    return _with_texts(turns, links, messages)


def _with_texts(turns: DataFrame, links: DataFrame, messages: DataFrame) -> DataFrame:
    """Attach each turn's role and text by co-locating them in the branch's partition.

    Texts are routed to their tree's top-ranked branch unless they are on an exclusion list. When
    few trees fork, that list is small and the texts are shuffled only once.
    """
    texts = messages.select(
        "conv_id", _content_id(), F.struct("role", "text").alias("said")
    )
    side_turns = turns.where(F.col("side").isNotNull())
    usage = turns.select(*_CONTENT_KEY, F.isnull("side").alias("in_best"))
    usage = usage.union(links.select(*_CONTENT_KEY, F.lit(False))).groupBy(
        *_CONTENT_KEY
    )
    not_in_best = usage.agg(F.bool_or("in_best").alias("in_best")).where(
        ~F.col("in_best")
    )
    excluded_keys = materialize(not_in_best.select(*_CONTENT_KEY)).read()
    text_dfs = [
        salted_join(
            texts,
            excluded_keys,
            _CONTENT_KEY,
            "anti",
            nulls_equal=True,
            keys_like=links,
        )
    ]
    if not side_turns.isEmpty():
        side_keys = side_turns.select(*_CONTENT_KEY, "side")
        text_dfs.append(
            salted_join(side_keys, texts.distinct(), _CONTENT_KEY, nulls_equal=True)
        )
    for text_df in text_dfs:
        turns = turns.unionByName(text_df, allowMissingColumns=True)
    content = F.first("said", ignorenulls=True).over(
        Window.partitionBy(*_CONTENT_KEY, "side")
    )
    with_content = turns.repartition("conv_id", "side").withColumn("said", content)
    return with_content.where(F.col("depth").isNotNull()).select(
        *_BRANCH_COLUMNS, "depth", "said.*"
    )


def _compute_root_paths(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the `depth` and score `total` of each message's path from its root, and the jump tables.

    Jump table k maps each message to its ancestor 2 ** k levels up (`above`), if it has one.
    """
    pending = messages.select(
        *_MESSAGE_KEY,
        F.col("parent_id").alias("above"),
        F.lit(1).cast("bigint").alias("depth"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"),
    )
    at_root = F.col("above").isNull()
    resolved = [pending.where(at_root)]
    pending = pending.where(~at_root)
    jump_tables = []
    lookup, n_lookup_rows = resolved[0], 0
    while True:
        jump_tables.append(pending.select(*_MESSAGE_KEY, "above"))
        ancestors = pending.unionByName(lookup).select(
            "conv_id",
            F.col("message_id").alias("above"),
            F.struct("above", "depth", "total").alias("onward"),
        )
        extended = salted_join(
            pending, ancestors, ["conv_id", "above"], nulls_equal=True
        ).select(
            *_MESSAGE_KEY,
            "onward.above",
            (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
            (F.col("total") + F.coalesce("onward.total", F.lit(0))).alias("total"),
        )
        progress = Observation()
        checkpoint = materialize(
            extended.observe(progress, F.count_if(at_root).alias("n_rooted"))
        )
        resolved.append(checkpoint.read().where(at_root))
        pending = checkpoint.read().where(~at_root)
        # Any deeper path passes through a depth just covered, so if none resolved, only cycles remain.
        if not checkpoint.n_rows or (n_resolved := progress.get["n_rooted"]) in (
            0,
            checkpoint.n_rows,
        ):
            return union_all(resolved), jump_tables
        lookup = lookup.unionByName(resolved[-1])
        n_lookup_rows += n_resolved
        if checkpoint.n_rows - n_resolved < _STRAGGLER_FRACTION * n_lookup_rows:
            pruned = materialize(
                matched(lookup, pending, ["conv_id"], nulls_equal=True)
            )
            lookup = pruned.read()
            n_lookup_rows = pruned.n_rows


def _with_ancestors(branches: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each branch to one row per message using binary lifting.

    Each distance from a leaf is a unique sum of jumps. Jumps are applied longest first, and a
    branch is added at the first jump shorter than its depth.
    """
    leaves = branches.withColumn("message_id", F.col("leaf_id"))
    depth = F.col("depth")
    expanded = []
    for power, jump_table in reversed(list(enumerate(jump_tables))):
        new_leaves = leaves.where(depth.between(2**power + 1, 2 ** (power + 1)))
        turns = union_all([*expanded, new_leaves])
        current = F.struct("message_id", "depth")
        ancestor = F.struct(
            F.col("above").alias("message_id"), (depth - 2**power).alias("depth")
        )
        joined = splittable_join(turns, jump_table, _MESSAGE_KEY, nulls_equal=True)
        expanded = [
            joined.select(*_BRANCH_COLUMNS, F.inline(F.array(current, ancestor))).where(
                depth > 0
            )
        ]
    return union_all([*expanded, leaves.where(depth == 1)])


def _format_branches(
    turns: DataFrame, template: ChatTemplate, trained_role: str
) -> DataFrame:
    rendered = turns.select(
        *_BRANCH_COLUMNS,
        "depth",
        (F.col("role") == trained_role).alias("is_trained"),
        template.header(F.col("role")).alias("header"),
        template.escape(F.col("text")).alias("body"),
    )
    header_len, body_len, footer_len = map(
        F.octet_length, ("header", "body", template.footer())
    )
    branch_window = Window.partitionBy("conv_id", "side").orderBy("depth")
    start = (
        F.sum(header_len + body_len + footer_len).over(branch_window)
        - body_len
        - footer_len
    )
    span = F.struct(start.alias("start"), body_len.cast("bigint").alias("length"))
    turn = F.struct(
        "depth", F.concat("header", "body", template.footer()).alias("marked")
    )
    return (
        rendered.withColumn("span", F.when(F.col("is_trained"), span))
        .groupBy(*_BRANCH_COLUMNS)
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(F.sort_array(F.collect_list(turn))["marked"], "").alias(
                "formatted"
            ),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )
