"""Chat formatting: what is written can be read back, whatever the texts say."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from tidewater.llm.chat_format import conversation_digests, escape, format_conversations, read_back, unescape

# Made-up pieces of turns: control strings of the template, escapes, and unusual characters.
PIECES = ["\\", "#", "###", "### assistant: ", "</turn>", "</turn", ">\n", ":", " ", "ok", "é", "😀", "\x00", "<|end|>"]


def _bytes_only():
    """A tokenizer with one token per byte."""
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    tokenizer = Tokenizer(models.BPE({c: i for i, c in enumerate(letters)}, []))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


def test_escaping_is_reversible_and_hides_control_strings():
    draw = random.Random(5)
    for _ in range(3_000):
        text = "".join(draw.choices(PIECES, k=draw.randrange(10)))
        assert unescape(escape(text)) == text == unescape(escape(text, role=True))
        bare = re.sub(r"\\(</turn>|###|\\)", "_", escape(text))
        assert "</turn>" not in bare and "###" not in bare


def test_conversations_survive_the_round_trip(spark):
    draw = random.Random(9)
    said = {
        c: [(draw.choice(["user", "assistant", "a: b"]), "".join(draw.choices(PIECES, k=draw.randrange(8)))) for _ in range(draw.randrange(1, 6))]
        for c in range(60)
    }
    rows = [(c, t, role, text, "own") for c, turns in said.items() for t, (role, text) in enumerate(turns)]
    said[100], said[101] = [("", ""), ("assistant", "")], [("assistant", "twice")] * 2
    rows += [(100, 0, None, None, None), (100, 1, "assistant", None, None)] + [(101, 0, "assistant", "twice", None)] * 2
    draw.shuffle(rows)
    tokenizer = _bytes_only()
    turns = spark.createDataFrame(rows, "conv_id BIGINT, turn INT, role STRING, text STRING, ids STRING")
    formatted = format_conversations(turns, tokenizer.to_str())
    digests = {r.conv_id: r for r in conversation_digests(formatted, tokenizer.to_str()).collect()}
    read = defaultdict(list)
    for r in formatted.collect():
        read[r.conv_id].append((r.turn, *read_back(np.array(r.ids), np.array(r.loss_mask), tokenizer, tokenizer.get_vocab_size())))
    for c, want in said.items():
        written, roles, texts, trained = zip(*(t[1:] for t in sorted(read[c], key=lambda t: t[0])), strict=True)
        assert list(zip(roles, texts, strict=True)) == want
        assert trained == tuple(text if role == "assistant" else "" for role, text in want)
        learned, d = "".join(trained), digests[c]
        assert (d.n_turns, d.loss_chars, d.formatted_chars) == (len(want), len(learned), len("".join(written)))
        assert d.turns_sha256 == sha256("".join(f"{a}\n{b}\n" for a, b in want).encode()).hexdigest()
        assert d.loss_sha256 == sha256(learned.encode()).hexdigest()
    assert len(digests) == len(said)
    nothing = format_conversations(turns.limit(0), tokenizer.to_str())
    assert conversation_digests(nothing, tokenizer.to_str()).count() == 0


def test_a_conversation_may_span_many_batches(spark):
    # Made up: one conversation with most turns, and large ids and none.
    tokenizer = _bytes_only().to_str()
    turns = spark.range(30_000).selectExpr(
        "CASE WHEN id % 10 > 2 THEN 9007199254740993L WHEN id % 10 > 0 THEN NULL ELSE id END AS conv_id",
        "CAST(id AS INT) AS turn", "'assistant' AS role", "concat('t', id) AS text",
    )
    found = {r.conv_id: r for r in conversation_digests(format_conversations(turns, tokenizer), tokenizer).collect()}
    assert len(found) == 3_002
    for key, kept in ((9007199254740993, lambda i: i % 10 > 2), (None, lambda i: 0 < i % 10 <= 2)):
        said = "".join(f"t{i}" for i in range(30_000) if kept(i))
        assert found[key].loss_sha256 == sha256(said.encode()).hexdigest()
