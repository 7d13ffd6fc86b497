from itertools import product

import numpy as np
import pytest

from astrolabe.llm import chat


def conversations(n, hidden=0):
    """Made-up turns; every ``hidden``-th one lacks its marker."""
    out = []
    for c in range(n):
        roles = (["system"] if c % 4 == 0 else []) + ["user", "assistant"] * (1 + c % 3)
        for t, role in enumerate(roles):
            text = "Why is that so?" if role == "user" else f"It is so because of {c}.\n" + "And more of it. " * 12
            out.append((c, t, text, role, None if hidden and (c + t) % hidden == 0 else role))
    return out


def test_hidden_markers_are_recovered(spark):
    rows = conversations(200, hidden=5)
    turns = spark.createDataFrame([(c, t, text, m) for c, t, text, _, m in rows], "conv_id long, turn long, text string, role string")
    got = {(r.conv_id, r.turn): r.role for r in chat.format_chats(turns).collect()}
    assert len(got) == len(rows)
    unseen = [(c, t, role) for c, t, _, role, m in rows if m is None]
    assert np.mean([got[c, t] == role for c, t, role in unseen]) > 0.9
    assert all(got[c, t] == role for c, t, _, role, m in rows if m)


@pytest.mark.parametrize("times", [1, 10, 1_000_000])
def test_markers_win_however_many_turns_are_counted(times):
    """Also where a speaker follows itself, which the counts never show."""
    steps = np.array([[0, 304, 0], [0, 0, 2121], [0, 1587, 0], [304, 696, 0]])
    steps = np.pad(steps, ((0, 0), (0, 1)))
    steps = np.insert(steps, 3, 0, axis=0)
    forms = np.array([[196, 0, 138, 0, 74, 0, 62, 0], [1824, 0, 1188, 0, 718, 0, 488, 0], [2425, 0, 1913, 0, 1348, 0, 3204, 0], [0] * 8])
    model = chat.Model(steps * times, forms * times)
    for text in ("Made up for the test.", "Is it made up?", "Made up for the test. " * 20):
        for n in range(1, 6):
            for roles in product(chat.ROLES, repeat=n):
                seen = [(step, s) for r in roles for _, step, s in model.lines({"marker": r, "text": text})]
                assert [chat.ROLES[i] for i in chat.likeliest(seen)[1:]] == list(roles)


def test_markers_inside_a_text_start_new_messages(spark):
    text = "User: What now?\nAssistant: Wait.\nA while longer."
    turns = spark.createDataFrame([(1, 0, text, None), (1, 1, None, None), (None, None, "", "bot")],
                                  "conv_id long, turn long, text string, role string")
    got = {r.conv_id: r for r in chat.format_chats(turns).where("turn = 0 OR turn IS NULL").collect()}
    assert [(m.role, m.text) for m in got[1].messages] == [("user", "What now?"), ("assistant", "Wait.\nA while longer.")]
    assert got[1].rendered == "<|user|>\nWhat now?\n<|end|>\n<|assistant|>\nWait.\nA while longer.\n<|end|>\n"
    assert got[None].role == "assistant"
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_segments_give_the_path_of_the_whole_conversation(spark, monkeypatch):
    rows = [(7, t, "Really?" if t % 3 else "So it is. " * 9, [None, "user", "bot", "x"][t * 7 % 4]) for t in range(90)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, text string, role string").withColumnRenamed("conv_id", "c")
    model = chat.Model(np.array([[1, 9, 2, 1], [1, 2, 30, 1], [1, 25, 3, 4], [0, 0, 9, 1], [5, 9, 1, 0]]), np.arange(32).reshape(4, 8))
    monkeypatch.setattr(chat, "train", lambda _: model)
    found = []
    for size in (1024, 8):
        monkeypatch.setattr(chat, "SEGMENT", size)
        found.append([r.role for r in chat.format_chats(turns, conversation="c").orderBy("turn").collect()])
    assert len(found[0]) == 90 and found[0] == found[1]


def test_segments_stay_small_without_turn_numbers(spark, monkeypatch):
    """Made-up turns without a conversation, without numbers, and of one number."""
    rows = [(None, t, f"a{t}", "user") for t in range(50)] + [(1, None, f"b{t % 5}", None) for t in range(50)] + [
        (2, 3, "c", ["user", "bot"][t % 2]) for t in range(50)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, text string, role string").repartition(3)
    made, store = [], chat.materialize
    monkeypatch.setattr(chat, "materialize", lambda df: made.append(store(df)) or made[-1])
    monkeypatch.setattr(chat, "SEGMENT", 8)
    got = chat.format_chats(turns).collect()
    sizes = [r[0] for df in made if "turns" in df.columns for r in df.selectExpr("size(turns)").collect()]
    assert sum(sizes) == len(got) == 150 and max(sizes) <= 8
    assert sorted((r.turn, r.messages[0].text, r.role) for r in got if r.conv_id is None) == [
        (t, f"a{t}", "user") for t in range(50)]


def test_given_roles_win_and_keep_their_text(spark):
    """Made-up turns whose texts look like transcripts themselves."""
    rows = [(1, 0, "Answer: is this right?", "user"), (1, 1, "A: red\nQ: blue", "Assistant"), (1, 2, "user: none\n", "tool"),
            (1, 3, "Human: and now?", "human"), (1, 4, "So be it.", "bot")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, text string, role string")
    got = chat.format_chats(turns).orderBy("turn").collect()
    assert [(g.role, [(m.role, m.text) for m in g.messages]) for g in got] == [
        (role, [(role, text)]) for role, (_, _, text, _) in zip(("user", "assistant", "tool", "user", "assistant"), rows)]


def test_other_names_of_roles_are_counted(spark, monkeypatch):
    """Made-up turns."""
    counted = []
    monkeypatch.setattr(chat, "Model", lambda steps, forms: counted.append((steps, forms)))
    turns = [(1, 1, 0, "Is it?", "human"), (1, 2, 0, "It is.\nYes.", "bot"), (1, 3, 0, "x", "critic"), (1, 4, 0, "So?", "user")]
    chat.train(spark.createDataFrame(turns, "conversation long, at long, segment long, text string, marker string"))
    steps, forms = counted[0]
    assert steps.sum() == 3 and steps[chat.NOBODY, 1] == steps[1, 2] == steps[2, 1] == 1
    assert forms[1].sum() == 2 and forms[2].sum() == 2


def test_hidden_roles_are_the_best_of_all_paths():
    """Made-up turns, some without a role and one with a marker inside."""
    r = np.random.default_rng(6)
    model = chat.Model(r.integers(0, 90, (chat.NOBODY + 1, chat.NOBODY)), r.integers(0, 90, (chat.NOBODY, chat.FORMS)))
    for _ in range(60):
        turns = [{"marker": r.choice([None, None, "user", "tool"]), "text": r.choice(["Why?", "So. " * 40, "One.\nBot: Two?", ""])}
                 for _ in range(3)]
        seen = [(step, s) for turn in turns for _, step, s in model.lines(turn)]

        def score(path):
            return sum(step[a, b] + s[b] for (step, s), a, b in zip(seen, (chat.NOBODY, *path), path))

        best = max(score(path) for path in product(range(chat.NOBODY), repeat=len(seen)))
        assert np.isclose(score(chat.likeliest(seen)[1:]), best)
