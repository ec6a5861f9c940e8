"""Formats conversations as token ids with a loss mask.

A turn becomes ``<|turn|>`` role ``<|text|>`` text ``<|end|>``. Role and text are
encoded on their own and the three marks are put between them as reserved ids,
so no text can ever produce a mark's id. Control strings that occur inside
roles and texts, of this template or of other common ones, get a ``~`` after
their first character, and those that have some get one more, which reading
back takes off again. The loss mask covers the texts of the assistant's turns.

Turns stay rows of their own, so a conversation may have any number of them.
A missing role or text counts as empty. Turns with equal numbers follow in the
order of their ids; turns without a number come first.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = ("<|turn|>", "<|text|>", "<|end|>")
CONTROLS = (*MARKS, "<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_INSIDE = "|".join(f"{re.escape(c[0])}~*{re.escape(c[1:])}" for c in CONTROLS)
_ESCAPE = re.compile(_INSIDE)
_UNESCAPE = re.compile(_INSIDE.replace("~*", "~+"))


def escape(text: str) -> str:
    return _ESCAPE.sub(lambda m: f"{m[0][0]}~{m[0][1:]}", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(lambda m: m[0][0] + m[0][2:], text)


class ChatCodec:
    def __init__(self, ranks: bytes):
        """``ranks``: lines of a base64 token and its id, as tiktoken's vocabularies have."""
        pieces = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=pieces, special_tokens={})
        self.turn, self.text, self.end = self.marks = [max(pieces.values()) + 1 + i for i in range(3)]

    def format(self, roles: list[str], texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Token ids and loss mask of each turn."""
        encode = self.encoding.encode_ordinary
        parts = []
        for role, text in zip(roles, texts):
            parts += [[self.turn], encode(escape(role)), [self.text], encode(escape(text)), [self.end]]
        ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
        ids = np.fromiter((i for p in parts for i in p), np.int32, ends[-1] if parts else 0)
        # +1 where an assistant's text starts and -1 where it ends; the running sum is the mask.
        learnt = np.flatnonzero(np.array([r == "assistant" for r in roles], bool))
        step = np.zeros(len(ids) + 1, np.int32)
        np.add.at(step, ends[5 * learnt + 2], 1)
        np.add.at(step, ends[5 * learnt + 3], -1)
        mask, cuts = np.cumsum(step[:-1]) > 0, ends[4::5][:-1]
        return (np.split(ids, cuts), np.split(mask, cuts)) if parts else ([], [])

    def string(self, ids: np.ndarray) -> str:
        """The formatted text, marks and escapes included."""
        names, out, start = dict(zip(self.marks, MARKS)), [], 0
        for at in np.flatnonzero(ids >= self.turn).tolist():
            out += [self.encoding.decode(ids[start:at].tolist()), names[int(ids[at])]]
            start = at + 1
        return "".join([*out, self.encoding.decode(ids[start:].tolist())])

    def read(self, ids: np.ndarray) -> tuple[str, str]:
        """Role and text of a formatted turn."""
        middle = int(np.flatnonzero(ids == self.text)[0])
        return tuple(unescape(self.encoding.decode(x.tolist())) for x in (ids[1:middle], ids[middle + 1:-1]))


def format_turns(turns: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``ids`` (array<int>) and ``loss`` (array<boolean>) to rows with role and text."""

    def form(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        codec = ChatCodec(ranks)
        for roles, texts in batches:
            ids, loss = codec.format([r or "" for r in roles], [t or "" for t in texts])
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "loss": pd.Series(loss, dtype=object)})

    formed = F.pandas_udf(form, "ids array<int>, loss array<boolean>").asNondeterministic()("role", "text")
    return turns.withColumn("_formed", formed).withColumns({"ids": F.col("_formed.ids"), "loss": F.col("_formed.loss")}).drop("_formed")


def conversation_digests(formatted: DataFrame, ranks: bytes) -> DataFrame:
    """One row per conversation, read back from its token ids.

    A task walks through its turns in order and keeps running digests, so long conversations take no more memory.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec, now, done = ChatCodec(ranks), None, []

        def closed() -> dict:
            conv, n, turns, chars, loss, total = now
            return {"conv_id": conv, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": chars, "loss_sha256": loss.hexdigest(), "formatted_chars": total}

        for batch in batches:
            for conv, ids, mask in zip(batch["conv_id"], batch["ids"], batch["loss"]):
                if now is None or now[0] != conv:
                    done += [closed()] if now else []
                    now = [conv, 0, sha256(), 0, sha256(), 0]
                role, text = codec.read(ids)
                learnt = unescape(codec.encoding.decode(ids[np.asarray(mask, bool)].tolist()))
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                now[3] += len(learnt)
                now[4].update(learnt.encode())
                now[5] += len(codec.string(ids))
            if done:
                yield pd.DataFrame(done)
                done = []
        if now:
            yield pd.DataFrame([closed()])

    return (
        formatted.select("conv_id", "turn", "ids", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids")
        .mapInPandas(digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
    )
