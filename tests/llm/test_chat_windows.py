"""Windows read back exactly; every assistant text is under the mask once. All turns are made up."""

from __future__ import annotations

import hashlib
import random

from dimflow.llm import byte_bpe
from dimflow.llm import chat_windows as W

PARTS = ["hello ", "<s>", "</s>", "[INST]", "[\\INST]", "[\\\\/INST]", "\\", "<|im_end|>", "<\\|im_start|>", "\n", "<", "é👍", "<<SYS>>", "word " * 9]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_escape_is_reversible():
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randrange(8)))
        hidden = W.escape(text)
        assert W.unescape(hidden) == text
        assert not any(c in hidden for c in W.CONTROL)
        assert W.read_turns(W.format_turn(text, text)[0]) == [(text, text)]


def test_windows_hold_every_turn_once(spark):
    rng, rows, expected = random.Random(5), [], {}
    for conv in [None, *range(30)]:
        turns = [("system", "be kind")] if rng.random() < 0.5 else []
        turns += [(rng.choice(["user", "assistant", None, "tool\\n"]), rng.choice([None, "".join(rng.choice(PARTS) for _ in range(rng.randrange(60)))]))
                  for _ in range(rng.randrange(1, 40))]
        rows += [(text, conv, i, role, "x") for i, (role, text) in enumerate(turns)]
        turns = [(r or "", t or "") for r, t in turns]
        said = "".join(t for r, t in turns if r == "assistant")
        expected[conv] = (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(said), digest(said))
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "text string, conv_id long, turn long, role string, window string")
    windows = W.chat_windows(table, budget=300, history=80)
    got = {r.conv_id: tuple(r)[1:5] for r in W.read_back(windows).collect()}
    assert got == expected
    found = windows.collect()
    assert any(w.repeated_turns > 1 for w in found)
    encoding = byte_bpe._encoding(byte_bpe.read_ranks())
    for w in found:
        assert w.tokens == len(byte_bpe.encode(encoding, w.text))
        assert w.tokens <= 300 or w.turns - w.repeated_turns == 1
        if w.window and expected[w.conv_id] and any(r[1] == w.conv_id and r[3] == "system" for r in rows):
            assert W.read_turns(w.text)[0] == ("system", "be kind")


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert W.read_back(W.chat_windows(none)).count() == 0


def test_budget_holds_for_texts_with_short_tokens(spark):
    said = ["Съешь же ещё этих мягких французских булок", "for(i=0;i<n;++i){a[i]^=b[i]>>3;}"]
    rows = [(1, i, ["user", "assistant"][i % 2], said[i // 2 % 2] * 3) for i in range(80)]
    found = W.chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=600, history=100).collect()
    encoding = byte_bpe._encoding(byte_bpe.read_ranks())
    assert len(found) > 1 and max(len(byte_bpe.encode(encoding, w.text)) for w in found) <= 600
