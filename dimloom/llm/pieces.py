"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is cut where no piece of the vocabulary can span, which is before each
run of spaces and around characters that occur in no longer piece. The parts
are then independent: each is merged by an agenda of adjacent symbol pairs, the
best score first and the leftmost of equals, until no pair forms a piece. The
ids of parts met before are kept, so common words are merged once per task.

Short parts are merged side by side, one row of an array each; long ones use a
heap. Every part is compared with the sentencepiece library once, whose ids
define what is right: where the two differ, encoding fails.

Missing and empty texts have no ids; no ids decode to the empty text.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
WIDE = 48  # longest part that is merged in arrays
KEPT_PARTS = 200_000  # parts whose ids a task remembers at once


class PieceEncoder:
    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp, size = self.library, self.library.get_piece_size()
        ordinary = [i for i in range(size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i))]
        self.pieces = {sp.id_to_piece(i): i for i in ordinary}
        long = [p for p in self.pieces if len(p) > 1]
        joined = {c for p in long for c in p}
        # Characters that only occur inside longer pieces get numbers after the vocabulary's.
        self.symbols = dict(self.pieces)
        for c in sorted(joined - self.pieces.keys()):
            self.symbols[c] = len(self.symbols) + size
        self.names = {i: p for p, i in self.symbols.items()}
        pairs = {}
        for piece in long:
            for cut in range(1, len(piece)):
                a, b = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = self.pieces[piece]
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_piece = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.score = np.array([sp.get_score(i) for i in range(size)])
        self.pair_score = self.score[self.pair_piece]
        self.bytes_id = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = sp.unk_id()
        self.byte_fallback = sp.is_byte(self.bytes_id[0])
        spans = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in long)
        inner = "".join(map(re.escape, sorted(joined - {SPACE})))
        self.cut = re.compile(f"[{SPACE}{inner}]+|." if spans else f"{SPACE}*[{inner}]+|{SPACE}+|.", re.DOTALL)
        self.alone = "\n" if "\n" not in joined else None
        self.code_symbol = np.full(0x110000, -1, np.int32)  # symbol of each character; -2 and less if it has none
        self.code_symbol[:] = -2 - np.arange(0x110000)
        for c in joined | {p for p in self.pieces if len(p) == 1}:
            self.code_symbol[ord(c)] = self.symbols[c]
        self.known: dict[str, bytes] = {}  # ids of a part as 32-bit numbers
        self.differences = 0  # parts that the library encodes otherwise

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        parts = [self.cut.findall(self.library.normalize(t)) if t else [] for t in texts]
        if len(self.known) > KEPT_PARTS:
            self.known.clear()
        new = list({p for one in parts for p in one if p not in self.known})
        merged = self._merge(new)
        self._compare(new, merged)
        self.known.update(zip(new, merged))
        find = self.known.__getitem__
        return [np.frombuffer(b"".join(map(find, one)), np.int32) for one in parts]

    def _compare(self, parts: list[str], merged: list[bytes]) -> None:
        """Count the parts that the library encodes otherwise.

        The library puts a space before each text; a lone line break keeps it off parts that start without one.
        """
        led = [p.startswith(SPACE) for p in parts]
        asked = [(p[1:] if x else f"{self.alone or ''}{p}").replace(SPACE, " ") for p, x in zip(parts, led)]
        skip = len(self.library.encode(self.alone)) if self.alone else 0
        right = self.library.encode(asked, num_threads=1)
        for mine, ids, x, text in zip(merged, right, led, asked):
            # The library has no ids for an empty text, nor a way to keep its space off without a lone character.
            if text and (x or self.alone) and array("i", ids if x else ids[skip:]).tobytes() != mine:
                self.differences += 1

    def _merge(self, parts: list[str]) -> list[bytes]:
        out = [b""] * len(parts)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        for low, high in ((0, 6), (6, 9), (9, 12), (12, 18), (18, WIDE)):
            at = np.flatnonzero((lengths > low) & (lengths <= high))
            for start in range(0, len(at), 10_000):
                chosen = at[start:start + 10_000].tolist()
                for i, ids in zip(chosen, self._merge_rows([parts[i] for i in chosen], high)):
                    out[i] = ids
        for i in np.flatnonzero(lengths > WIDE).tolist():
            out[i] = self._merge_long(parts[i])
        return out

    def _pair(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece and score of symbols a and b put together; minus infinity where they form none."""
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        found = (self.pair_keys[at] == key) & (a >= 0) & (b >= 0)
        return self.pair_piece[at], np.where(found, self.pair_score[at], -np.inf)

    def _merge_rows(self, parts: list[str], width: int) -> list[bytes]:
        n = len(parts)
        lengths = np.fromiter(map(len, parts), np.int64, n)
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.int32)
        symbol = np.full((n, width + 2), -1, np.int64)  # a column of nothing on either side
        symbol[:, 1:-1][np.arange(width) < lengths[:, None]] = self.code_symbol[codes]
        after = np.tile(np.minimum(np.arange(1, width + 3), width + 1), (n, 1))
        before = np.tile(np.maximum(np.arange(-1, width + 1), 0), (n, 1))
        piece, agenda = np.zeros_like(symbol), np.full(symbol.shape, -np.inf)
        piece[:, :-1], agenda[:, :-1] = self._pair(symbol[:, :-1], symbol[:, 1:])
        row = np.arange(n)
        while len(row):
            at = agenda[row].argmax(axis=1)
            busy = agenda[row, at] > -np.inf
            row, at = row[busy], at[busy]
            gone = after[row, at]
            next_, last = after[row, gone], before[row, at]
            symbol[row, at] = piece[row, at]
            symbol[row, gone], agenda[row, gone] = -1, -np.inf
            after[row, at], before[row, next_] = next_, at
            piece[row, at], agenda[row, at] = self._pair(symbol[row, at], symbol[row, next_])
            piece[row, last], agenda[row, last] = self._pair(symbol[row, last], symbol[row, at])
        kept = symbol >= 0
        flat = symbol[kept].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
        out = [flat[a:b] for a, b in zip([0, *ends], ends)]
        for i in np.flatnonzero(((symbol < -1) | (symbol >= len(self.score))).any(axis=1)).tolist():
            out[i] = self._ids(symbol[i].tolist())
        return out

    def _merge_long(self, part: str) -> bytes:
        symbol = [int(self.code_symbol[ord(c)]) for c in part]
        after, before = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
        agenda: list[tuple[float, int, int, int, int]] = []

        def push(a: int, b: int) -> None:
            if a >= 0 and b < len(symbol) and symbol[a] >= 0 and symbol[b] >= 0:
                piece = self.pieces.get(self.names[symbol[a]] + self.names[symbol[b]])
                if piece is not None:
                    heapq.heappush(agenda, (-self.score[piece], a, symbol[a], symbol[b], piece))

        for i in range(len(symbol) - 1):
            push(i, i + 1)
        while agenda:
            _, a, left, right, piece = heapq.heappop(agenda)
            b = after[a]
            if symbol[a] != left or b >= len(symbol) or symbol[b] != right:
                continue  # one of the two has been merged meanwhile
            symbol[a], symbol[b], after[a] = piece, -1, after[b]
            if after[a] < len(symbol):
                before[after[a]] = a
            push(before[a], a)
            push(a, after[a])
        return self._ids(symbol)

    def _ids(self, symbols: list[int]) -> bytes:
        """Ids of what is left; characters without a piece become their UTF-8 bytes, or unknown."""
        out = array("i")
        for s in symbols:
            if 0 <= s < len(self.score):
                out.append(s)
            elif s != -1:
                char = self.names[s] if s >= 0 else chr(-2 - s)
                out.extend([self.bytes_id[b] for b in char.encode("utf-8", "replace")] if self.byte_fallback else [self.unknown])
        return out.tobytes()


class PieceDecoder:
    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.surface = []
        for i in range(sp.get_piece_size()):
            if sp.is_byte(i):
                self.surface.append(bytes([int(sp.id_to_piece(i)[3:5], 16)]))
            elif sp.is_control(i):
                self.surface.append(b"")
            else:
                self.surface.append(" ⁇ ".encode() if sp.is_unknown(i) else sp.id_to_piece(i).replace(SPACE, " ").encode())

    def decode(self, ids: list[int]) -> str:
        """The text of the pieces, without the space that encoding puts first."""
        text = b"".join([self.surface[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def encode_texts(encoder: PieceEncoder, texts: list[str | None]) -> list[np.ndarray]:
    """Ids of each text; an error if the library encodes any part of them otherwise."""
    ids = [x for at in range(0, len(texts), 500) for x in encoder.encode(texts[at:at + 500])]
    if encoder.differences:
        raise ValueError(f"{encoder.differences} parts of texts have other ids than the sentencepiece library gives them")
    return ids


def encode_pieces(documents: DataFrame, model: bytes) -> DataFrame:
    """Add ``ids`` (array<int>) of each whole text, without begin and end ids."""

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = PieceEncoder(model)
        for texts in batches:
            yield pd.Series(encode_texts(encoder, texts.tolist()), dtype=object)

    return documents.withColumn("ids", F.pandas_udf(encode, "array<int>").asNondeterministic()("text"))


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text of ``ids``; a missing array decodes to the empty text."""

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = PieceDecoder(model)
        for rows in batches:
            yield pd.Series([decoder.decode(r.tolist()) if r is not None else "" for r in rows], dtype=object)

    return encoded.withColumn("decoded", F.pandas_udf(decode, "string").asNondeterministic()("ids"))
