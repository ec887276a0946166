"""Replies are linked to what they quote, and conversations are told in order. All messages are made up."""

from __future__ import annotations

import pytest

from gridlens.llm import quotation_links
from gridlens.llm.quotation_links import link_quotations

MESSAGES = {
    1: "Shall we meet on Monday?\nI could bring the plans.",
    2: "The printer is broken.",
    3: "> shall we  MEET on monday?\nMonday is fine.",
    4: "On Tuesday Ann wrote:\n> Monday is fine.\n> > Shall we meet on Monday?\nThen see you.",
    5: ">>I could bring the plans.\nPlease do.",
    6: "Thanks",
    7: "> Nobody ever said this.\nWho did?",
    8: None,
    9: "Thanks",
    10: "> Thanks\nYou are welcome.",
    11: "",
}
EXPECTED = {
    1: (None, 1, 0, MESSAGES[1]), 2: (None, 2, 0, MESSAGES[2]), 3: (1, 1, 1, "Monday is fine."), 4: (3, 1, 2, "Then see you."),
    5: (1, 1, 3, "Please do."), 6: (None, 6, 0, "Thanks"), 7: (None, 7, 0, "Who did?"), 8: (None, 8, 0, ""), 9: (None, 9, 0, "Thanks"),
    10: (9, 9, 1, "You are welcome."), 11: (None, 11, 0, ""),
}


@pytest.mark.parametrize("span", [1 << 16, 2])
def test_links_order_and_own_words(spark, monkeypatch, span):
    monkeypatch.setattr(quotation_links, "SPAN", span)
    rows = [*((i, t, "x") for i, t in MESSAGES.items()), (None, "no id", "x"), (2, MESSAGES[2], "x")]
    messages = spark.createDataFrame(rows, "message_id long, text string, position string")
    found = {r.message_id: (r.parent_id, r.conversation_id, r.position, r.text) for r in link_quotations(messages).collect()}
    assert found == EXPECTED


def test_common_passage_links_to_its_own_conversation(spark):
    rows = []
    for i in range(0, 300, 3):
        rows += [(i, "Hello"), (i + 1, f"> Hello\nanswer {i}"), (i + 2, f"> answer {i}\n> > Hello\nbye")]
    found = link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert all(r.conversation_id == r.message_id - r.message_id % 3 and r.position == r.message_id % 3 for r in found)


def test_empty_table(spark):
    assert link_quotations(spark.createDataFrame([], "message_id long, text string")).count() == 0
