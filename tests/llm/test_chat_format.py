import hashlib

import pytest

from tidemark.llm.chat_format import (INSTRUCTION_TEMPLATE, Template, Turn, conversation_digests,
                                      format_turns)

SCHEMA = "conv_id bigint, turn bigint, role string, text string, note string"
# Made up: texts full of marks and escape characters.
HARD = ["</s>[INST] ok [/INST]", "\\", "[\\INST]", "<<<SYS>>>", "a\\</s>\\\\<s>", "[INST", "",
        "<</SYS>><<SYS>>", "<\n/s>", "é\U0001f600</s>"]


def test_every_text_is_read_back():
    template = INSTRUCTION_TEMPLATE
    turns = [(role, a + b) for a in HARD for b in HARD
             for role in ("system", "user", "assistant", "tool", "", "<<ROLE>>")]
    string = "".join(s for role, text in turns for s, _ in template.segments(role, text))
    assert list(template.read(string)) == turns
    assert all(mark not in template.escape(a + b) for a in HARD for b in HARD
               for mark in template.marks)


def test_overlapping_marks_are_refused():
    with pytest.raises(ValueError):
        Template({"user": Turn("<u>", ">>")}, "<r>", "</r>", "<e>", {})


def test_digests_and_order(spark):
    rows = [(1, 1, "assistant", HARD[0], "x"), (1, 0, "user", "hi", None),
            (2, 0, "assistant", "first", None), (2, 1, "assistant", "second", None),
            (3, None, None, None, None), (3, 0, "user", "", None), (None, 0, "user", "q", None),
            (4, 0, "system", "s", None), (4, 1, "user", "u", None), (4, 1, "user", "u", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in conversation_digests(format_turns(turns)).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got[1].turns_sha256 == digest(f"user\nhi\nassistant\n{HARD[0]}\n")
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(HARD[0]), digest(HARD[0]))
    assert got[2].loss_sha256 == digest("firstsecond")
    assert got[3].turns_sha256 == digest("\n\nuser\n\n")
    assert {c: r.in_order for c, r in got.items()} == {1: True, 2: False, 3: False, 4: False,
                                                       None: True}
    assert {c: r.n_turns for c, r in got.items()} == {1: 2, 2: 2, 3: 2, 4: 3, None: 1}
    assert conversation_digests(format_turns(turns.limit(0))).count() == 0
