"""Turn conversations into token sequences for training a chat model.

Every turn's role and text are encoded on their own and joined with reserved
token ids that no text can produce, so where a turn begins and ends never
depends on what is said in it. The loss mask comes from the lengths of the
segments by prefix sums and covers exactly the texts of the trained role.

A turn is a row of its own from start to end, and the rows of a conversation in
order are its sequence. So a conversation may have any number of turns: no task
holds it whole, and even one with most of all turns is encoded by all tasks.

As text, the template reads ``### role: text</turn>`` and a line feed. Control
strings inside a role or text, and the escape character itself, are escaped with
a backslash, so the written form can be read back too.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.workspace import ship_with_udfs

ship_with_udfs(__name__)

START, SAYS, END = "### ", ": ", "</turn>\n"
TRAINED_ROLE = "assistant"
_CONTROL = re.compile(r"\\|###|</turn>")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str, role: bool = False) -> str:
    """``text`` with a backslash before each control string and backslash; in a role also before each colon."""
    text = _CONTROL.sub(lambda m: "\\" + m[0], text)
    return text.replace(":", "\\:") if role else text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def load_tokenizer(path: str | None = None) -> str:
    """The definition of a byte-level tokenizer (JSON), small enough to send to every task.

    ``path`` is the file, or a folder with ``byte_bpe_50k.json``; it defaults to the folder in TOKENIZER_DIR.
    """
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, "byte_bpe_50k.json") if os.path.isdir(path) else path, encoding="utf-8") as f:
        return f.read()


def _tokenizer(definition: str) -> tuple[Tokenizer, int]:
    """The tokenizer, taking its special tokens' strings as ordinary text, and the first free id."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer, tokenizer.get_vocab_size()


def assemble(trained: bool, role: list[int], text: list[int], free: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and loss mask of a turn from the ids of its role and text.

    The reserved ids are ``free`` for the start of a turn, the next for the end of its role, and the next for
    its end. The mask adds up +1 where a trained text starts and -1 where it ends.
    """
    segments = [free], role, [free + 1], text, [free + 2]
    starts = np.cumsum([len(s) for s in segments])
    steps = np.zeros(starts[-1], np.int8)
    steps[starts[2]] += trained
    steps[starts[3]] -= trained
    return np.concatenate([np.asarray(s, np.int32) for s in segments]), np.cumsum(steps).astype(bool)


def read_back(ids: np.ndarray, mask: np.ndarray, tokenizer: Tokenizer, free: int) -> tuple[str, str, str, str]:
    """The written form of a turn's tokens, its role, its text, and what of it is under the mask, unescaped."""
    says = int(np.argmax(ids == free + 1))
    role, text = (tokenizer.decode(part.tolist(), skip_special_tokens=False) for part in (ids[1:says], ids[says + 1 : -1]))
    trained = tokenizer.decode(ids[mask].tolist(), skip_special_tokens=False) if mask.any() else ""
    return f"{START}{role}{SAYS}{text}{END}", unescape(role), unescape(text), unescape(trained)


def format_conversations(turns: DataFrame, tokenizer: str, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """``conv_id``, ``turn``, ``ids`` and ``loss_mask`` of every row of ``turns`` (conv_id, turn, role, text).

    ``tokenizer`` is the definition from :func:`load_tokenizer`. A null role or text is empty; repeated rows
    stay repeated turns. Other columns are left out. Nothing is shuffled.
    """

    @F.pandas_udf("ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>")
    def formatted(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        encoder, free = _tokenizer(tokenizer)

        def encoded(text: str) -> list[int]:
            return encoder.encode(text, add_special_tokens=False).ids

        for roles, texts in batches:
            role_ids = {r: encoded(escape(r, role=True)) for r in roles.unique()}
            rows = [assemble(r == trained_role, role_ids[r], encoded(escape(t)), free) for r, t in zip(roles, texts, strict=True)]
            yield pd.DataFrame(rows, columns=["ids", "loss_mask"])

    said = formatted(*(F.coalesce(c, F.lit("")) for c in ("role", "text")))
    return turns.select("conv_id", "turn", said.alias("f")).select("conv_id", "turn", "f.*")


def conversation_digests(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """What formatted conversations say when read back: turns, text under the loss mask, and written length.

    Turns are ordered by ``turn``, nulls first, and equal turns by role and text; turns without a ``conv_id``
    form one conversation. Lengths count code points; the digests are SHA-256 in hexadecimal, over role and
    text of each turn with a line feed after either, and over the text under the mask. The turns of a
    conversation pass through one task, which keeps only the running digests.
    """

    @F.pandas_udf("role STRING, text STRING, trained STRING, written BIGINT")
    def said(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        decoder, free = _tokenizer(tokenizer)
        for ids, masks in batches:
            rows = [read_back(i, np.asarray(m, dtype=bool), decoder, free) for i, m in zip(ids, masks, strict=True)]
            yield pd.DataFrame([(role, text, trained, len(written)) for written, role, text, trained in rows], columns=["role", "text", "trained", "written"])

    def added_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turns = (t for batch in batches for t in batch.itertuples(index=False))
        done = []
        for key, own in groupby(turns, key=lambda t: t.key):
            n, loss, written, said_all, learned = 0, 0, 0, sha256(), sha256()
            for t in own:
                n, loss, written = n + 1, loss + len(t.trained), written + t.written
                said_all.update(f"{t.role}\n{t.text}\n".encode())
                learned.update(t.trained.encode())
            done.append((key, n, said_all.hexdigest(), loss, learned.hexdigest(), written))
            if len(done) == 10_000:
                yield pd.DataFrame(done)
                done = []
        yield pd.DataFrame(done, columns=range(6))

    # As text, an id of any type passes through pandas unchanged, null included.
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("key")
    read = formatted.select(key, "turn", said("ids", "loss_mask").alias("s")).select("key", "turn", "s.*")
    ordered = read.repartition("key").sortWithinPartitions("key", "turn", "role", "text").drop("turn")
    columns = "key STRING, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT"
    found = ordered.mapInPandas(added_up, columns)
    conv_id = F.when(F.col("key") != "", F.substring("key", 2, 1 << 30)).cast(formatted.schema["conv_id"].dataType)
    return found.select(conv_id.alias("conv_id"), *found.columns[1:])
