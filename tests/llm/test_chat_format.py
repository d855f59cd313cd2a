"""Round trip of conversations made up for the test, most of them full of control strings."""

import hashlib
import random

from textlake.llm.chat_format import conversation_digests, format_conversations


def test_turns_and_loss_text_read_back(spark):
    random.seed(2)
    signs = ["<s>", "</s>", "[INST]", " [/INST] ", " ", "\\", ">", "]", "<s", "</s\\>", "a", "\n", "$1"]
    rows = [(i, t, random.choice(["user", "assistant", "tool</s>", None]), "".join(random.choices(signs, k=random.randint(0, 6))))
            for i in range(150) for t in range(random.randint(1, 4))] + [(None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = {}
    for conv, turn, role, text in rows:
        want.setdefault(conv, []).append((turn, role or "", text or ""))
    for r in conversation_digests(turns).collect():
        own = sorted(want.pop(r.conv_id))
        loss = "".join(x for _, role, x in own if role == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(loss)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert not want
    assert format_conversations(turns.where("false")).count() == 0
