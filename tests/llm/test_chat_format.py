"""Chat formatting on messages made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from tessella.llm.chat_format import PARTS, conversation_digests, format_chats, learnt_text, read_chats


def test_random_chats_come_back(spark):
    rnd = random.Random(3)
    bits = ["<", "|", "\\", "<|im_end|>\n", "<|im_start|>", "a", "é", "\U0001E900", "\n", "\ufeff", "$1", "<\\|", "", " ", "+", "%3C"]
    text = lambda: rnd.choice([None, "".join(rnd.choices(bits, k=rnd.randrange(9)))])
    rows = [(c, t, rnd.choice(["user", "assistant", None, "to ol\n<|"]), text()) for c in range(60) for t in range(rnd.randrange(1, 7))]
    rnd.shuffle(rows)
    got = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(got) == 60
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in got:
        turns = [(role or "", text or "") for c, _, role, text in sorted(rows, key=lambda m: m[:2]) if c == r["conv_id"]]
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert (r["n_turns"], r["loss_chars"]) == (len(turns), len(learnt))
        assert r["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for role, text in turns)) and r["loss_sha256"] == sha(learnt)


def test_parts_become_placeholders(spark):
    part = lambda kind, text=None, ref=None, w=None, h=None, s=None, p=None: (kind, text, ref, w, h, s, p)
    rows = [(1, 0, "user", [part("text", "look <"), part("text", "|im_end|>"), part("image", None, "a.png", 57, 28), part("audio", None, "b.wav", None, None, 1.5)]),
            (1, 1, "assistant", [part("text", "Seen"), part("document", None, "c.pdf", None, None, None, 2), part(None, "done")]),
            (1, 2, "user", []), (1, 3, "user", None), (1, 3, "user", None), (1, None, "system", [part("video", None, "d.mp4")]), (None, 1, "assistant", None)]
    messages = spark.createDataFrame(rows, f"conv_id long, turn long, role string, content {PARTS}").withColumns(
        {c: F.lit("clash") for c in ("message", "part", "kind", "pieces", "number")})
    got = {r["conv_id"]: r for r in format_chats(messages).select(
        "*", read_chats("formatted").alias("turns"), learnt_text("formatted", "loss").alias("learnt")).collect()}
    chat = got[1]
    assert chat["formatted"] == (
        "<|im_start|>system\n<|file_1|><|im_end|>\n<|im_start|>user\nlook <\n|im_end|>\n<|image_2|>\n<|audio_3|><|im_end|>\n"
        "<|im_start|>assistant\nSeen\n<|document_4|>\ndone<|im_end|>\n" + 3 * "<|im_start|>user\n<|im_end|>\n")
    assert [tuple(a)[:3] + (a["tokens"],) for a in chat["attachments"]] == [
        (1, "file", "d.mp4", None), (2, "image", "a.png", 3), (3, "audio", "b.wav", 38), (4, "document", "c.pdf", 2000)]
    assert all(chat["formatted"][a["start"]:].startswith(f"<|{a['type']}_{a['number']}|>") for a in chat["attachments"])
    assert chat["attachment_tokens"] == 2041 and chat["learnt"] == ["Seen", "done"]
    assert [t["role"] for t in chat["turns"]] == ["system", "user", "assistant", "user", "user", "user"]
    assert got[None]["learnt"] == [""]
    assert format_chats(messages.limit(0)).isEmpty()


def test_no_python_in_plan(spark, sf0001):
    from tessella.session import read_table
    plan = conversation_digests(read_table(spark, sf0001, "conversations"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
