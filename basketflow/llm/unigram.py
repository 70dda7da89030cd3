"""Unigram tokenization: counting tokens, n-best encoding and decoding.

A vocabulary gives each piece a score, and a text's best segmentation is the one
with the highest sum. Pieces hold the space mark only at their start, so the
lattice of a text falls apart wherever a mark follows another character; each part
is solved once and its result reused. The n-best search solves all distinct parts
of a group of texts together, one array step per character position.

Rules taken over from the tokenizer: of equal sums the one whose last piece starts
earlier wins; a character without a piece of its own costs ten points more than the
worst piece and is written as one token per UTF-8 byte; a mark precedes the text.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
PARTS = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*|[^{SPACE}\n]+")
UNKNOWN_PENALTY = 10.0
BATCH_BYTES = 1 << 23  # of text encoded at once
LONG_PART = 64  # characters; longer parts are solved one by one
TOGETHER = 2048  # parts in one array

Segmentation = tuple[float, tuple[int, ...]]


class Vocabulary:
    """Pieces of a tokenizer file with their ids and scores."""

    def __init__(self, model: bytes, max_parts: int = 500_000):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.automaton = ahocorasick.Automaton()
        self.single: set[str] = set()
        self.bytes = [0] * 256
        self.pieces: list[bytes] = []
        self.edges = [(0, -np.inf)] * source.vocab_size()  # length and score
        worst = 0.0
        for i in range(source.vocab_size()):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.pieces.append(bytes([int(piece[1:-1], 16)]))
            elif source.is_control(i) or source.is_unknown(i) or source.is_unused(i):
                self.pieces.append(b"")
            else:
                if SPACE in piece.lstrip(SPACE) or "\n" in piece:
                    raise ValueError(f"piece {piece!r} crosses a word boundary")
                self.automaton.add_word(piece, i)
                self.edges[i] = (len(piece), source.get_score(i))
                if len(piece) == 1:
                    self.single.add(piece)
                self.pieces.append(piece.replace(SPACE, " ").encode())
                worst = min(worst, source.get_score(i))
        self.automaton.make_automaton()
        self.unknown = worst - UNKNOWN_PENALTY
        self.lengths = np.array([length for length, _ in self.edges])
        # Two more edges: none at all, and a character without a piece.
        self.scores = np.array([score for _, score in self.edges] + [-np.inf, self.unknown])
        self.max_parts = max_parts
        self.counts: dict[str, int] = {}

    def split(self, text: str | None) -> list[str]:
        return PARTS.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def count_part(self, part: str) -> int:
        """Number of tokens of the best path; only scores and counts are carried."""
        size = len(part)
        best, tokens = [0.0] + [None] * size, [0] * (size + 1)
        at = 0
        matches = self.automaton.iter(part)
        match = next(matches, None)
        for at in range(size):
            top, count = None, 0
            while match and match[0] == at:  # longest first, so the earliest start wins a tie
                length, score = self.edges[match[1]]
                total = best[at + 1 - length] + score
                if top is None or total > top:
                    top, count = total, tokens[at + 1 - length] + 1
                match = next(matches, None)
            if part[at] not in self.single:
                total = best[at] + self.unknown
                if top is None or total > top:
                    top, count = total, tokens[at] + len(part[at].encode("utf-8", "replace"))
            best[at + 1], tokens[at + 1] = top, count
        return tokens[size]

    def count(self, text: str | None) -> int:
        """Number of tokens of the whole text; 0 for a null or empty one."""
        parts = self.split(text)
        known = self.counts
        try:
            return sum(map(known.__getitem__, parts))
        except KeyError:
            if len(known) > self.max_parts:
                known.clear()
            for part in [p for p in set(parts) if p not in known]:
                known[part] = self.count_part(part)
            return sum(map(known.__getitem__, parts))

    def n_best_part(self, part: str, n: int) -> list[Segmentation]:
        """The ``n`` best segmentations of one part, best first.

        The forward pass knows the best score of every prefix. The backward search
        extends suffixes in order of their own score plus that of the prefix still
        missing, which is exact, so complete segmentations come out in order.
        """
        size = len(part)
        best = [0.0] + [-np.inf] * size
        ending: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(size + 1)]
        matches = self.automaton.iter(part)
        match = next(matches, None)
        for at in range(size):
            edges = ending[at + 1]
            while match and match[0] == at:
                length, score = self.edges[match[1]]
                edges.append((at + 1 - length, score, (match[1],)))
                match = next(matches, None)
            if part[at] not in self.single:
                edges.append((at, self.unknown, tuple(self.bytes[b] for b in part[at].encode("utf-8", "replace"))))
            best[at + 1] = max(best[start] + score for start, score, _ in edges)
        found: list[Segmentation] = []
        order = 0
        heap = [(-best[size], size, 0, 0.0, ())]  # of equal totals, the one closest to the start goes on
        while heap and len(found) < n:
            _, end, _, after, ids = heapq.heappop(heap)
            if end == 0:
                found.append((after, ids))
                continue
            for start, score, piece in ending[end]:
                order += 1
                heapq.heappush(heap, (-(best[start] + score + after), start, order, score + after, piece + ids))
        return found

    def _solve(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Best score, its lead over the second path, and ids of the best path of each part."""
        text, sizes = "".join(parts), np.array([len(p) for p in parts])
        starts, column = np.cumsum(sizes) - sizes, np.arange(len(parts))
        reach, none = int(self.lengths.max()), len(self.edges)
        # Edges by last character, start (the earliest within reach first) and part.
        edge = np.full((sizes.max(), reach, len(parts)), none, np.int32)
        edge[:, -1] = none + 1
        last, piece = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2).T
        part = np.repeat(column, sizes)[last]
        edge[last - starts[part], reach - self.lengths[piece], part] = piece
        # Scores of the best and the second path to each position, after ``reach`` rows that no path meets.
        best, second = np.full((2, reach + len(edge), len(parts)), -np.inf)
        best[reach - 1] = 0.0
        taken = np.empty((len(edge), len(parts)), np.int64)
        for at, edges in enumerate(edge):
            score = self.scores[edges]
            total = best[at : at + reach] + score
            top = taken[at] = total.argmax(axis=0)  # the first of equals starts earliest
            best[at + reach] = total[top, column]
            total[top, column] = second[at + top, column] + score[top, column]
            second[at + reach] = total.max(axis=0)
        path = np.full((len(parts), len(edge)), -1, np.int32)
        going, at = column, sizes - 1
        while len(going):
            top = taken[at, going]
            path[going, at] = edge[at, top, going]
            at = at - (reach - top)
            going, at = going[at >= 0], at[at >= 0]
        row, at = np.nonzero(path >= 0)
        ids, width = path[row, at], np.ones(len(row), np.int64)
        strange = np.flatnonzero(ids > none)
        if len(strange):
            spelt = [text[i].encode("utf-8", "replace") for i in (starts[row] + at)[strange].tolist()]
            width[strange] = [len(b) for b in spelt]
            ids = np.repeat(ids, width)
            ids[ids > none] = [self.bytes[b] for b in b"".join(spelt)]
        ends = np.cumsum(np.bincount(row, width, len(parts)).astype(np.int64)) * 4
        data, final = ids.astype("<u4").tobytes(), sizes + reach - 1
        score = best[final, column]
        return score, score - second[final, column], [data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def _solve_all(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """The same for any number of parts of any length."""
        scores, leads, ids = np.empty(len(parts)), np.empty(len(parts)), [b""] * len(parts)
        order = sorted(range(len(parts)), key=lambda i: len(parts[i]))
        while order and len(parts[order[-1]]) > LONG_PART:
            i = order.pop()
            options = self.n_best_part(parts[i], 2)
            scores[i], leads[i] = options[0][0], options[0][0] - options[1][0] if len(options) > 1 else np.inf
            ids[i] = np.array(options[0][1], "<u4").tobytes()
        for start in range(0, len(order), TOGETHER):
            some = order[start : start + TOGETHER]
            scores[some], leads[some], found = self._solve([parts[i] for i in some])
            for i, data in zip(some, found):
                ids[i] = data
        return scores, leads, ids

    def n_best_of_all(self, texts: Iterable[str | None], n: int = 3) -> list[list[tuple[float, bytes]]]:
        """The ``n`` best segmentations of each whole text as (score, little-endian 32-bit ids).

        A text's runners-up change only the parts with the smallest loss between
        their best and second path, so at most ``n - 1`` parts are searched further.
        """
        numbers: dict[str, int] = defaultdict(count().__next__)
        rows = [np.fromiter(map(numbers.__getitem__, self.split(text)), np.int64) for text in texts]
        parts = list(numbers)
        scores, leads, ids = self._solve_all(parts)
        searched: dict[int, list[Segmentation]] = {}
        result = []
        for row in rows:
            if not len(row):
                result.append([(0.0, b"")])
                continue
            lead = leads[row]
            closest = []
            for _ in range(min(n - 1, len(row))):
                i = int(lead.argmin())
                if lead[i] < np.inf:
                    closest.append(i)
                lead[i] = np.inf
            mixes: list[tuple[float, dict[int, tuple[int, ...]]]] = [(0.0, {})]
            for i in sorted(closest):
                part = int(row[i])
                if part not in searched:
                    searched[part] = self.n_best_part(parts[part], n)
                options = searched[part]
                mixes = heapq.nsmallest(n, [(loss + options[0][0] - score, {**taken, i: path}) for loss, taken in mixes for score, path in options], key=lambda m: m[0])
            total, best = float(scores[row].sum()), [ids[i] for i in row.tolist()]
            # The stretches between the changed parts are the same in all segmentations.
            cuts = sorted(closest)
            kept = [b"".join(best[a:b]) for a, b in zip([0, *[i + 1 for i in cuts]], [*cuts, len(best)])]
            result.append([
                (total - loss, b"".join(chain(*zip(kept, [np.array(taken[i], "<u4").tobytes() for i in cuts]), kept[-1:])))
                for loss, taken in mixes
            ])
        return result

    def n_best(self, text: str | None, n: int = 3) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations of one text."""
        return self.n_best_of_all([text], n)[0]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit ids, without the leading space mark."""
        data = b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return data.decode("utf-8", "replace")[1:]


def token_counts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens) of every document's whole text; 0 for a null or empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(shared.value)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "n_tokens": np.array([vocabulary.count(t) for t in batch["text"]], np.int64)})

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInPandas(count, f"id {source.schema['id'].dataType.simpleString()}, n_tokens long")


def _as_arrow(rows: list[list[tuple[float, bytes]]]) -> pa.Array:
    """Encodings of each row as a list of (score, n_tokens, ids)."""
    flat = [option for row in rows for option in row]
    sizes = np.array([len(ids) // 4 for _, ids in flat], np.int64)
    ids = pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()),
        pa.array(np.frombuffer(b"".join([ids for _, ids in flat]), "<i4")),
    )
    options = pa.StructArray.from_arrays([pa.array([score for score, _ in flat], pa.float64()), pa.array(sizes), ids], ["score", "n_tokens", "ids"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), options)


def encodings(docs: DataFrame, model: bytes, n: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``n`` best encodings of every whole text, and whether the best decodes to the text again.

    ``encodings`` holds score, number of ids and the ids themselves, best first. A null
    or empty text has one encoding without ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                group = batch.slice(start, end - start)
                texts = group.column("text").to_pylist()
                rows = vocabulary.n_best_of_all(texts, n)
                same = [vocabulary.decode(found[0][1]) == (text or "") for text, found in zip(texts, rows)]
                yield pa.RecordBatch.from_arrays([group.column("id"), pa.array(same, pa.bool_()), _as_arrow(rows)], ["id", "round_trip", "encodings"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encode, f"id {kind}, round_trip boolean, encodings array<struct<score:double,n_tokens:long,ids:array<int>>>")


def decode_column(model: bytes, ids: Column | str) -> Column:
    """A column with the text of each array of ids; null for a null array."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = Vocabulary(model)
        for batch in batches:
            yield pd.Series([None if row is None else vocabulary.decode(np.asarray(row, "<u4").tobytes()) for row in batch], dtype=object)

    return decode(ids)
