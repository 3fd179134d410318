"""Tests for conversation deduplication and formatting. All chat turns are synthetic."""

import random
from collections import Counter, defaultdict

from playlog.llm.chat import ChatTemplate, format_conversations
from playlog.llm.queries import chat_transcripts
from tests.llm.corpus import collect_row_counts, documents, read_sample_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = ("conv_id", "n_turns", "copies", "text")
SIMPLE_TEMPLATE = ChatTemplate("[", "]", ";")


def brute_force_chat_dedup(rows):
    chats = defaultdict(tuple)
    ids_by_turns = defaultdict(list)
    for conv_id, _, role, text in sorted(set(rows)):
        chats[conv_id] += (f"<|im_start|>{role}\n{text}<|im_end|>\n",)
    for conv_id, turns in chats.items():
        ids_by_turns[turns].append(conv_id)
    prefixes = {
        turns[:length] for turns in ids_by_turns for length in range(len(turns))
    }
    return Counter(
        (min(ids), len(turns), len(ids), "".join(turns))
        for turns, ids in ids_by_turns.items()
        if turns not in prefixes
    )


def test_prefixes_branches_and_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    rows = [
        (
            conv_id,
            conv_id + 2 * turn,
            rng.choice(["user", "assistant"]),
            rng.choice("ab"),
        )
        for conv_id in range(400)
        for turn in range(rng.randint(1, 5))
    ]
    assert collect_row_counts(
        format_conversations(documents(spark, rows, TURNS_SCHEMA)), *COLUMNS
    ) == brute_force_chat_dedup(rows)


def test_handles_edge_case_turns(spark):
    long_text = "long " * 200_000
    rows = [
        (1, 0, "user", None),
        (2, 0, "user", ""),
        (2, 0, "user", ""),
        (2, None, None, "last"),
        (2, 5, "assistant", long_text),
        (None, 0, "user", "who"),
        (None, 1, "user", "who"),
        (3, 0, "us", "erx"),
        (4, 0, "user", "x"),
        (None, None, "user", "x"),
        (5, 0, "user", "tie one"),
        (5, 0, "user", "tie two"),
        (6, 9, "user", "tie two"),
        (6, 9, "user", "tie one"),
    ]
    result = format_conversations(documents(spark, rows, TURNS_SCHEMA), SIMPLE_TEMPLATE)
    assert collect_row_counts(
        result.filter("conv_id is distinct from 5"), *COLUMNS
    ) == Counter(
        [
            (2, 3, 1, f"[user];[assistant]{long_text};[unknown]last;"),
            (None, 1, 2, "[user]who;"),
            (3, 1, 1, "[us]erx;"),
            (4, 1, 2, "[user]x;"),
        ]
    )
    assert collect_row_counts(
        result.filter("conv_id = 5"), "n_turns", "copies"
    ) == Counter([(2, 2)])


def test_long_conversations_are_deduplicated_in_full_and_rendered_in_chunks(spark):
    texts = [f"t{n}" for n in range(100)]
    chats = {
        1: texts[:73],
        2: texts,
        3: texts[:5],
        4: [*texts[:40], "differs", *texts[41:60]],
    }
    rows = [
        (conv_id, 3 * n, "user", text)
        for conv_id in chats
        for n, text in enumerate(chats[conv_id])
    ]
    chunks = sorted(
        format_conversations(
            documents(spark, rows, TURNS_SCHEMA), SIMPLE_TEMPLATE, 8
        ).collect()
    )
    assert max(chunk.n_turns for chunk in chunks) == 8
    rendered = defaultdict(str)
    for chunk in chunks:
        rendered[chunk.conv_id] += chunk.text
    assert rendered == {
        conv_id: "".join(f"[user]{text};" for text in chats[conv_id])
        for conv_id in (2, 4)
    }


def test_loss_spans_cover_assistant_responses_and_end_markers(spark):
    turns = [
        ("user", "é😀?"),
        ("assistant", "oui"),
        ("user", "[assistant]no;"),
        ("assistant", ""),
    ]
    rows = [(1, index, *turn) for index, turn in enumerate(turns)]
    chat = format_conversations(
        documents(spark, rows, TURNS_SCHEMA), SIMPLE_TEMPLATE
    ).first()
    assert [chat.text[start:end] for start, end in chat.loss_spans] == ["oui;", ";"]


def test_empty_table(spark):
    assert format_conversations(documents(spark, [], TURNS_SCHEMA)).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert collect_row_counts(
        chat_transcripts(spark, sample_dir), *COLUMNS
    ) == brute_force_chat_dedup(rows)
