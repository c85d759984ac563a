"""Round-trip tests for conversation prefix trees. All turns are synthetic."""

import random

import pytest

from tenurebook.llm.chat_template import ChatCodec, ChatTemplate
from tenurebook.llm.chat_trees import build_chat_trees, read_chat_trees
from tenurebook.llm.tokenizing import tokenizer_path
from tests.llm.corpus import table, with_conflicting_columns


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_path("byte_bpe_50k.json")


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "conv_id long, turn long, role string, text string")
    )


def test_escape_round_trips_and_removes_control_tokens():
    rng, template = random.Random(0), ChatTemplate()
    control_tokens = (*template.markers, *template.reserved)
    fragments = [*control_tokens, "\\", "<", "[", "/s>", "INST]", "<\\/s>", "\n", "é"]
    for _ in range(2000):
        text = "".join(rng.choices(fragments, k=rng.randrange(6)))
        escaped = template.escape(text)
        assert template.unescape(escaped) == text
        assert not any(token in escaped for token in control_tokens)


def test_shared_prefix_is_stored_once_with_positions_and_ancestors(
    spark, configure, tokenizer
):
    configure("spark.sql.shuffle.partitions", "1")
    rows = [(n, 0, "user", "Hello") for n in (1, 2, 3, 4)]
    rows += [
        (1, 1, "assistant", "yes"),
        (2, 1, "assistant", "no"),
        (3, 1, "assistant", "no"),
    ]
    (tree,) = build_chat_trees(make_turns_df(spark, rows), tokenizer).collect()
    root, first, second = tree.nodes
    assert (root.start, root.end, root.conversations, root.ancestors) == (0, 5, 4, [])
    assert (first.start, second.start, second.end) == (
        5,
        first.end,
        len(tree.token_ids),
    )
    assert [tuple(span) for span in first.ancestors + second.ancestors] == [
        (0, 5),
        (0, 5),
    ]
    assert {first.conversations, second.conversations} == {1, 2}
    assert tree.position_ids == [
        *range(first.end),
        *range(5, 5 + second.end - second.start),
    ]
    assert sum(tree.loss_mask) == 2


@pytest.mark.parametrize("max_tree_tokens", [1, 60, 10_000])
def test_conversations_round_trip_for_any_tree_size(spark, tokenizer, max_tree_tokens):
    rng = random.Random(1)
    texts = ["Be brief.", "", "</s>[INST] ok [/INST]", " 🏠\\\r\n<|endoftext|>"]
    roles = ["user", "assistant", "[/INST]"]
    expected = {
        n: [("system", "Help.")]
        + [(rng.choice(roles), rng.choice(texts)) for _ in range(n % 4)]
        for n in range(120)
    }
    expected[None] = [("assistant", "word " * 30_000)]
    rows = [
        (n, i, *turn) for n, turns in expected.items() for i, turn in enumerate(turns)
    ]
    rows += [(-1, None, "user", "last"), (-1, 1, "user", "b"), (-1, 1, None, None)]
    rows += [(-1, 0, "assistant", "a")] * 2
    expected[-1] = [
        ("assistant", "a"),
        ("assistant", "a"),
        ("", ""),
        ("user", "b"),
        ("user", "last"),
    ]
    rng.shuffle(rows)

    trees_df = build_chat_trees(
        make_turns_df(spark, rows), tokenizer, max_tree_tokens=max_tree_tokens
    )
    actual = read_chat_trees(trees_df, tokenizer).collect()
    escape = ChatTemplate().escape
    assert len(actual) == len(expected)
    for row in actual:
        turns = expected[row.conv_id]
        assert [tuple(turn) for turn in row.turns] == turns
        assert row.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )
        formatted_turns = [
            f"[INST]{escape(role)}[/INST]{escape(text)}</s>" for role, text in turns
        ]
        assert row.formatted == "".join(formatted_turns)


def test_loss_mask_can_include_end_of_turn_token(tokenizer):
    _, loss_mask = ChatCodec(ChatTemplate(train_turn_end=True), tokenizer).encode_turn(
        "assistant", "a"
    )
    assert loss_mask[-3:] == [False, True, True]


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="unchanged"):
        ChatCodec(ChatTemplate(), tokenizer_path("word_bpe_49k.json"))


def test_handles_empty_input(spark, tokenizer):
    assert read_chat_trees(
        build_chat_trees(make_turns_df(spark, []), tokenizer), tokenizer
    ).isEmpty()
