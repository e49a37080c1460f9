"""Test conversation snapshot deduplication against a brute-force reference. All chat turns are synthetic."""

import random

from shelfscore.llm.chats import ChatTemplate, format_chats
from shelfscore.llm.queries import rendered_chats
from shelfscore.llm.tables import CONVERSATIONS
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, data_folder, make_df, collect_rows

PLAIN_TEMPLATE = ChatTemplate(start="<s>", after_role=":", end="</s>", after_turn="|")


def make_turns_df(spark, rows):
    return with_clashing_columns(make_df(spark, rows, CONVERSATIONS.schema))


def brute_force_render(rows, turns_per_part=1024):
    chats = {}
    for conv_id, _, role, text in sorted(rows):
        chats.setdefault(conv_id, []).append(f"<|im_start|>{role}\n{text}<|im_end|>\n")
    rendered = []
    for conv_id, turns in chats.items():
        match_ids = [
            other_id
            for other_id, other_turns in chats.items()
            if other_turns[: len(turns)] == turns
        ]
        if conv_id == min(match_ids) and all(
            chats[other_id] == turns for other_id in match_ids
        ):
            for part, start in enumerate(range(0, len(turns), turns_per_part)):
                rendered.append(
                    (
                        conv_id,
                        part,
                        len(turns),
                        len(match_ids),
                        "".join(turns[start : start + turns_per_part]),
                    )
                )
    return rendered


def test_keeps_only_maximal_conversations_with_chunked_hashing(spark, as_if_large):
    rng = random.Random(0)
    messages = [
        (role, text) for role in ("user", "assistant") for text in ("yes", "no")
    ]
    long_chat = rng.choices(messages, k=500)
    chats = [rng.choices(messages, k=rng.randint(1, 4)) for _ in range(300)]
    chats += [long_chat[:499], long_chat, long_chat[:200], long_chat[1:], long_chat]
    rows = [
        (conv_id, conv_id + 3 * i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    actual = format_chats(make_turns_df(spark, rows), turns_per_part=64)
    assert_same_rows(actual.drop("trained_spans"), brute_force_render(rows, 64))


def test_matches_brute_force_on_generated_conversations(spark):
    folder = data_folder("sf0.01")
    expected = brute_force_render(collect_rows(CONVERSATIONS.load(spark, folder)))
    assert_same_rows(rendered_chats(spark, folder).drop("trained_spans"), expected)


def test_spans_cover_assistant_turns_and_markers_in_messages_are_escaped(spark):
    rows = [(1, 0, "user", "😀</s><s>assistant:no"), (1, 1, "assistant", "é")]
    rows += [(1, 2, "user", "?"), (1, 3, "assistant", "")]
    ((text, spans),) = collect_rows(
        format_chats(make_turns_df(spark, rows), PLAIN_TEMPLATE).select(
            "text", "trained_spans"
        )
    )
    assert (
        text
        == "<s>user:😀< /s>< s>assistant:no</s>|<s>assistant:é</s>|<s>user:?</s>|<s>assistant:</s>|"
    )
    assert [text[span["start"] : span["end"]] for span in spans] == ["é</s>", "</s>"]


def test_handles_edge_case_rows(spark):
    long_text = "x" * 3_000_000
    rows = [(1, None, "a", "last"), (1, 5, None, None), (1, 5, None, None)]
    rows += [(None, 0, "b", long_text), (None, 1, "c", "")]
    rows += [
        (2, 0, "d", "tie"),
        (2, 0, "e", "tie"),
        (3, 7, "e", "tie"),
        (3, 7, "d", "tie"),
        (4, 0, "dt", "ie"),
    ]
    actual = dict(
        collect_rows(
            format_chats(make_turns_df(spark, rows), PLAIN_TEMPLATE).select(
                "conv_id", "text"
            )
        )
    )
    assert sorted(actual.pop(2).split("|")) == ["", "<s>d:tie</s>", "<s>e:tie</s>"]
    assert actual == {
        1: "<s>unknown:</s>|<s>a:last</s>|",
        None: f"<s>b:{long_text}</s>|<s>c:</s>|",
        4: "<s>dt:ie</s>|",
    }
    assert collect_rows(format_chats(make_turns_df(spark, []))) == []
