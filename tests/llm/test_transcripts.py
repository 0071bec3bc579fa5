from __future__ import annotations

from quarry.llm import transcripts

# Made-up chats: each line with its state, 2 * speaker + whether it opens a turn.
CHATS = [
    ("User: hello there\n\nAssistant: hi\nhow are you", [1, 3, 2]),
    ("Q: why\n\nA: because\nof that\n\nand more", [1, 3, 2, 1]),
    ("User: one\ntwo\n\nAssistant: three\n\nUser: four", [1, 0, 3, 1]),
]


def test_roles_are_recovered_also_where_a_marker_is_missing(spark):
    labelled = spark.createDataFrame(CHATS * 5, "text string, states array<int>")
    model = transcripts.fit(labelled)
    rows = [(1, "Q: what\nis it\n\nA: a bird"), (2, "User: first\n\nan answer without a marker\n\nUser: thanks"),
            (3, None), (4, ""), (5, "\n \n"), (6, "User:"), (7, "word " * 50_000), (7, "word " * 50_000)]
    parsed = transcripts.parse(spark.createDataFrame(rows, "conv_id long, text string"), model).collect()
    found = {r["conv_id"]: [(t["role"], t["text"]) for t in r["turns"]] for r in parsed}
    assert found[1] == [("user", "what\nis it"), ("assistant", "a bird")]
    assert [role for role, _ in found[2]] == ["user", "assistant", "user"]
    assert found[3] == found[4] == found[5] == found[6] == [] and len(found[7]) == 1 and len(parsed) == 8
    assert parsed[0]["chat"] == ("<|im_start|>user\nwhat\nis it<|im_end|>\n"
                                 "<|im_start|>assistant\na bird<|im_end|>\n")


def test_a_model_without_examples_still_parses(spark):
    empty = spark.createDataFrame([], "text string, states array<int>")
    assert len(transcripts.turns("User: a", transcripts.fit(empty))) == 1


def test_turn_texts_come_back_whole(spark):
    model = transcripts.fit(spark.createDataFrame([
        *CHATS[:1] * 5, ("User: a\n\nb\n\nAssistant: c\n\nd\nA: e", [1, 0, 3, 2, 2])] * 20, "text string, states array<int>"))
    # A made-up chat with a paragraph break, indented code and a quoted answer.
    chat = "User: look:\n\n    x = 1\n\nAssistant: it says\nA: yes\n\nTool: 42"
    assert [(t["role"], t["text"]) for t in transcripts.turns(chat, model)] == [
        ("user", "look:\n\n    x = 1"), ("assistant", "it says\nA: yes"), ("tool", "42")]
