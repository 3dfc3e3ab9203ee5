"""Chat logs folded, formatted and read back."""

from __future__ import annotations

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from tripsift.llm.chat import _CONTROL, escape, format_conversations, parse, read_back, unescape
from tripsift.llm.queries import formatted_conversations

PIECES = ["<", "[", "\\", "s>", "</s>", "[INST]", "[/INST]", "<|im_end|>\n", "<|im_start|>", "|", "|>", "<<SYS>>", "/", " ", "é", "\n"]
EVENTS = "conv_id long, turn long, sequence long, event string, role string, text string, part string"


@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
def test_escaping_is_undone_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert all(found[2] for found in _CONTROL.finditer(escape(text)))


def test_events_fold_into_final_messages(spark):
    # An invented log, out of order: a streamed answer that was regenerated, and an edited question.
    log = [
        (1, 1, 2, "delta", None, "wrong"), (1, 1, 1, "message", "assistant", None), (1, 1, 3, "regenerate", None, None),
        (1, 1, 5, "delta", None, "me."), (1, 1, 4, "delta", None, "It's "), (1, 0, 0, "message", "user", "Who?"),
        (1, 0, 1, "edit", None, "Who's there?"), (2, None, 0, None, None, None), (2, 3, 9, "delta", "assistant", "late"),
    ]
    found = {r.conv_id: r for r in format_conversations(spark.createDataFrame([(*e, "x") for e in log], EVENTS)).collect()}
    assert list(parse(found[1].text)) == [("user", "Who's there?"), ("assistant", "It's me.")]
    assert [found[1].text[s.start : s.end] for s in found[1].loss] == ["It's me."]
    assert list(parse(found[2].text)) == [("", ""), ("assistant", "late")]
    assert format_conversations(spark.createDataFrame([], EVENTS)).count() == 0


def expected(rows):
    """The summary of one conversation by definition, from its rows in order."""
    turns = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows)
    learned = "".join(text or "" for _, _, role, text in rows if role == "assistant")
    return len(rows), sha256(turns.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest()


def test_output_reads_back(spark):
    # Invented rows: control strings, nulls, a repeated turn, an odd role and one long conversation.
    rows = [(7, i, ["user", "assistant"][i % 2], "</s>[INST] ok [/INST]" * (i % 5)) for i in range(500)]
    rows += [(8, 0, "a\nb<|im_end|>\n\\", "<|im_end|>\n"), (8, 1, None, None), (9, 0, "assistant", "\U0001f600x"), (9, 0, "assistant", "\U0001f600x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = {c: expected([r for r in rows if r[0] == c]) for c in (7, 8, 9)}
    found = formatted_conversations(table.repartition(3)).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in found} == want
    events = table.selectExpr("conv_id", "turn", "0L sequence", "'message' event", "role", "text")
    parts = format_conversations(events, row_chars=1000).checkpoint()
    assert parts.where("conv_id = 7").count() > 10
    assert sorted(read_back(parts.repartition(5)).collect()) == sorted(found)
