"""Personal data found by written rules and by a character-level tagger.

The rules define the base spans: e-mail addresses, IPv4 addresses, payment card
numbers and phone numbers. A bidirectional LSTM reads characters, a linear-chain
CRF scores the moves between tags, and the spans it decodes are added where they
overlap no base span -- an address whose dot was dropped, a phone number without
its plus sign.

Texts are tagged in overlapping windows of fixed length, batched so that numpy
works on thousands of characters at once. Windows are decoded on their own and
then reconciled over the whole text: a span cut by a window's edge gives way to
the neighbour that sees it whole, and overlapping spans resolve from the left.
Every kind of span holds a digit or an at sign, so windows without either can
hold none and are not run.

Defined results: a null text counts as empty and has no span; positions are code
points, the end excluded; repeated rows give equal results.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 96, 48

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[^0-9]")

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (d * 2 - 9 if d > 4 else d * 2)
    return total % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """(start, kind, end) of the base spans, leftmost and non-overlapping within each kind."""
    found: list[Span] = []
    last = 0
    for m in AT_DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
            last = m.end()
    for m in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups()):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = DIGITS.sub("", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(DIGITS.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


# Characters are grouped: letters by case, digits together, the signs the kinds use one by one.
SIGNS = "@.+()- _%:/,="
OTHER, LOWER, UPPER, DIGIT, PAD = range(len(SIGNS), len(SIGNS) + 5)
SYMBOLS = PAD + 1
TAGS = 1 + 2 * len(KINDS)  # outside; begin and inside of each kind


def _code_table() -> np.ndarray:
    table = np.full(256, OTHER, np.uint8)
    for c in range(256):
        ch = chr(c)
        if ch in SIGNS:
            table[c] = SIGNS.index(ch)
        elif ch.isdigit() and ch.isascii():
            table[c] = DIGIT
        elif ch.isalpha():
            table[c] = LOWER if ch.islower() else UPPER
    return table


CODES = _code_table()


def encode(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return CODES[np.minimum(points, 255)]


@dataclass
class Tagger:
    """Weights of the two LSTM directions, the tag scores and the CRF moves."""

    forward: tuple[np.ndarray, np.ndarray]
    backward: tuple[np.ndarray, np.ndarray]
    output: np.ndarray
    bias: np.ndarray
    moves: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [*self.forward, *self.backward, self.output, self.bias, self.moves]


def new_tagger(hidden: int = 12, seed: int = 7) -> Tagger:
    rng = np.random.default_rng(seed)

    def side() -> tuple[np.ndarray, np.ndarray]:
        inputs = rng.normal(0, 0.4, (SYMBOLS, 4 * hidden)).astype(np.float32)
        inputs[:, hidden : 2 * hidden] += 1.0  # forget gates start open
        return inputs, rng.normal(0, 0.3, (hidden, 4 * hidden)).astype(np.float32)

    return Tagger(side(), side(), rng.normal(0, 0.3, (2 * hidden, TAGS)).astype(np.float32), np.zeros(TAGS, np.float32), np.zeros((TAGS, TAGS), np.float32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(codes: np.ndarray, weights: tuple[np.ndarray, np.ndarray], trace: list | None = None) -> np.ndarray:
    """Hidden states (time, batch, hidden) for ``codes`` (time, batch)."""
    inputs, recurrent = weights
    size = recurrent.shape[0]
    h = np.zeros((codes.shape[1], size), np.float32)
    c = np.zeros_like(h)
    out = np.empty((len(codes), *h.shape), np.float32)
    for t, code in enumerate(codes):
        gates = inputs[code] + h @ recurrent
        ifo = _sigmoid(gates[:, : 3 * size])
        g = np.tanh(gates[:, 3 * size :])
        previous = c
        c = ifo[:, size : 2 * size] * c + ifo[:, :size] * g
        tanh_c = np.tanh(c)
        if trace is not None:
            trace.append((ifo, g, previous, tanh_c, h))
        h = ifo[:, 2 * size :] * tanh_c
        out[t] = h
    return out


def _lstm_gradient(codes: np.ndarray, weights: tuple[np.ndarray, np.ndarray], trace: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inputs, recurrent = weights
    size = recurrent.shape[0]
    d_inputs, d_recurrent = np.zeros_like(inputs), np.zeros_like(recurrent)
    dh, dc = np.zeros_like(slope[0]), np.zeros_like(slope[0])
    for t in range(len(codes) - 1, -1, -1):
        ifo, g, previous, tanh_c, h_before = trace[t]
        i, f, o = ifo[:, :size], ifo[:, size : 2 * size], ifo[:, 2 * size :]
        dh = dh + slope[t]
        dc = dc + dh * o * (1 - tanh_c**2)
        gates = np.concatenate([dc * g * i * (1 - i), dc * previous * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - g**2)], axis=1)
        np.add.at(d_inputs, codes[t], gates)
        d_recurrent += h_before.T @ gates
        dh, dc = gates @ recurrent.T, dc * f
    return d_inputs, d_recurrent


def emissions(tagger: Tagger, codes: np.ndarray) -> np.ndarray:
    """Tag scores (time, batch, tags)."""
    ahead = _lstm(codes, tagger.forward)
    behind = _lstm(codes[::-1], tagger.backward)[::-1]
    return np.concatenate([ahead, behind], axis=2) @ tagger.output + tagger.bias


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _crf_gradient(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean negative log likelihood of ``tags`` and its slopes for scores and moves."""
    steps, batch, _ = scores.shape
    alpha, beta = np.empty_like(scores), np.zeros_like(scores)
    alpha[0] = scores[0]
    for t in range(1, steps):
        alpha[t] = _log_sum(alpha[t - 1][:, :, None] + moves, 1) + scores[t]
    for t in range(steps - 2, -1, -1):
        beta[t] = _log_sum(moves + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
    total = _log_sum(alpha[-1], 1)
    d_scores = np.exp(alpha + beta - total[:, None])
    d_moves = np.zeros_like(moves)
    for t in range(1, steps):
        d_moves += np.exp(alpha[t - 1][:, :, None] + moves + (scores[t] + beta[t])[:, None, :] - total[:, None, None]).sum(0)
    rows = np.arange(batch)
    truth = np.zeros(batch, np.float32)
    for t in range(steps):
        truth += scores[t, rows, tags[t]]
        d_scores[t, rows, tags[t]] -= 1
        if t:
            truth += moves[tags[t - 1], tags[t]]
            np.add.at(d_moves, (tags[t - 1], tags[t]), -1)
    return float((total - truth).mean()), d_scores / batch, d_moves / batch


def train(codes: np.ndarray, tags: np.ndarray, hidden: int = 12, rounds: int = 9, batch: int = 128, rate: float = 0.02, seed: int = 7) -> Tagger:
    """Fit on labelled windows, ``codes`` and ``tags`` both (window, position), with Adam."""
    tagger = new_tagger(hidden, seed)
    params = tagger.parameters()
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    rng = np.random.default_rng(seed)
    step = 0
    if not len(codes):  # nothing to learn from: every character is outside
        tagger.output[:] = 0
        tagger.bias[0] = 10
    for _ in range(rounds if len(codes) else 0):
        order = rng.permutation(len(codes))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            x, y = np.ascontiguousarray(codes[chosen].T), np.ascontiguousarray(tags[chosen].T)
            ahead_trace: list = []
            behind_trace: list = []
            states = np.concatenate([_lstm(x, tagger.forward, ahead_trace), _lstm(x[::-1], tagger.backward, behind_trace)[::-1]], axis=2)
            _, d_scores, d_moves = _crf_gradient(states @ tagger.output + tagger.bias, tagger.moves, y)
            d_states = d_scores @ tagger.output.T
            slopes = [
                *_lstm_gradient(x, tagger.forward, ahead_trace, d_states[:, :, :hidden]),
                *_lstm_gradient(x[::-1], tagger.backward, behind_trace, d_states[::-1, :, hidden:]),
                np.einsum("tbh,tbk->hk", states, d_scores),
                d_scores.sum((0, 1)),
                d_moves,
            ]
            step += 1
            for p, g, m, v in zip(params, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return tagger


def varied(text: str, span: Span) -> str:
    """The span's text as people also write it, in a form the rules do not know."""
    start, kind, end = span
    found = text[start:end]
    if kind == 0:
        return found.split("@")[0] + "@" + found.split("@")[1].replace(".", "")
    if kind == 2:
        digits = DIGITS.sub("", found)
        return ".".join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return found.lstrip("+") if kind == 3 else found


def training_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Windows labelled by the rules, once as written and once with the spans varied."""
    codes, tags = [], []
    for text in texts:
        spans = rule_spans(text)
        changed, shift, moved = text, 0, []
        for start, kind, end in spans:
            if moved and start + shift < moved[-1][2]:
                continue
            new = varied(text, (start, kind, end))
            changed = changed[: start + shift] + new + changed[end + shift :]
            moved.append((start + shift, kind, start + shift + len(new)))
            shift += len(new) - (end - start)
        for version, labelled in ((text, spans), (changed, moved)) if spans else ((text, spans),):
            code, tag = encode(version), span_tags(len(version), labelled)
            for start in window_starts(code):
                codes.append(_cut(code, start))
                tags.append(np.pad(tag[start : start + WINDOW], (0, max(0, WINDOW - len(code) + start))))
    if not codes:
        return np.empty((0, WINDOW), np.uint8), np.empty((0, WINDOW), np.uint8)
    return np.stack(codes), np.stack(tags)


def viterbi(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Best tag path of every window, (time, batch)."""
    best = scores[0]
    back = np.empty(scores.shape, np.uint8)
    for t in range(1, len(scores)):
        options = best[:, :, None] + moves
        back[t] = options.argmax(1)
        best = options.max(1) + scores[t]
    path = np.empty(scores.shape[:2], np.uint8)
    path[-1] = best.argmax(1)
    rows = np.arange(scores.shape[1])
    for t in range(len(scores) - 1, 0, -1):
        path[t - 1] = back[t, rows, path[t]]
    return path


def tag_spans(tags: np.ndarray) -> list[Span]:
    """(start, kind, end) of the runs in one tag path."""
    found: list[Span] = []
    kind, start = -1, 0
    for at in [*np.flatnonzero(np.diff(tags, prepend=0)), len(tags)]:
        now = (int(tags[at]) - 1) // 2 if at < len(tags) and tags[at] else -1
        begins = at < len(tags) and tags[at] and (int(tags[at]) - 1) % 2 == 0
        if kind >= 0 and (now != kind or begins):
            found.append((start, kind, int(at)))
            kind = -1
        if now >= 0 and kind < 0:
            kind, start = now, int(at)
    return found


def span_tags(length: int, spans: list[Span]) -> np.ndarray:
    tags = np.zeros(length, np.uint8)
    for start, kind, end in spans:
        if not tags[start:end].any():
            tags[start:end] = 2 + 2 * kind
            tags[start] = 1 + 2 * kind
    return tags


def window_starts(codes: np.ndarray) -> np.ndarray:
    """Starts of the windows that hold a digit or an at sign; together they cover every such character twice, but at the ends."""
    signals = np.flatnonzero((codes == DIGIT) | (codes == SIGNS.index("@")))
    if not len(signals):
        return signals
    last = max(0, -(-(len(codes) - WINDOW) // STRIDE))
    own = np.minimum(signals // STRIDE, last)
    return np.unique(np.concatenate([own, np.maximum(own - 1, 0)])) * STRIDE


def _cut(codes: np.ndarray, start: int) -> np.ndarray:
    part = codes[start : start + WINDOW]
    return part if len(part) == WINDOW else np.concatenate([part, np.full(WINDOW - len(part), PAD, np.uint8)])


def reconcile(windows: list[tuple[int, list[Span]]], length: int) -> list[Span]:
    """Spans of a whole text from those of its overlapping windows.

    A span that touches an edge inside the text may be cut; it counts only
    where no other window saw that place whole. The rest resolve from the left,
    longer spans first.
    """
    whole, cut = [], []
    for start, spans in windows:
        for a, kind, b in spans:
            edge = (a == 0 and start > 0) or (b == WINDOW and start + WINDOW < length)
            (cut if edge else whole).append((start + a, kind, min(start + b, length)))
    chosen = _leftmost(whole)
    return sorted(chosen + _leftmost(_apart(cut, chosen)))


def _leftmost(spans: list[Span]) -> list[Span]:
    chosen: list[Span] = []
    for span in sorted(set(spans), key=lambda s: (s[0], -s[2], s[1])):
        if not chosen or chosen[-1][2] <= span[0]:
            chosen.append(span)
    return chosen


def _apart(spans: list[Span], taken: list[Span]) -> list[Span]:
    """``spans`` that overlap none of ``taken``."""
    taken = sorted(taken)
    starts, ends = [s[0] for s in taken], list(accumulate((s[2] for s in taken), max))
    return [s for s in spans if not (i := bisect_left(starts, s[2])) or ends[i - 1] <= s[0]]


def tagger_spans(tagger: Tagger, texts: list[str], batch: int = 2048) -> list[list[Span]]:
    """Spans the tagger finds in each text, whole texts tagged window by window."""
    encoded = [encode(t) for t in texts]
    places = [(i, int(s)) for i, codes in enumerate(encoded) for s in window_starts(codes)]
    windows: list[list[tuple[int, list[Span]]]] = [[] for _ in texts]
    for first in range(0, len(places), batch):
        part = places[first : first + batch]
        codes = np.stack([_cut(encoded[i], s) for i, s in part], axis=1)
        paths = viterbi(emissions(tagger, codes), tagger.moves).T
        for (i, s), path in zip(part, paths):
            if path.any():
                windows[i].append((s, tag_spans(path)))
    return [reconcile(w, len(t)) if w else [] for w, t in zip(windows, texts)]


def plausible(kind: int, found: str) -> bool:
    """Whether a tagged text holds what its kind cannot do without."""
    digits = len(DIGITS.sub("", found))
    if kind == 0:
        return "@" in found[1:-1]
    if kind == 1:
        return len([p for p in re.split(r"[^0-9]+", found) if p]) == 4 and digits <= 12
    return 12 <= digits <= 19 if kind == 2 else 9 <= digits <= 15


def all_spans(tagger: Tagger, texts: list[str | None]) -> Iterator[tuple[list[Span], list[Span]]]:
    """(base spans, added spans) of each text; none of the added overlaps a base span."""
    whole = [t or "" for t in texts]
    for text, tagged in zip(whole, tagger_spans(tagger, whole)):
        base = rule_spans(text)
        yield base, [s for s in _apart(tagged, base) if plausible(s[1], text[s[0] : s[2]])]


def fit_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = 5000) -> Tagger:
    """Train on at most ``max_rows`` texts, drawn by the hash of their identifier and labelled by the rules."""
    drawn = docs.select(F.col(id_col).alias("id")).orderBy(F.xxhash64("id"), "id").limit(max_rows).distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")
    with_signals = texts.where(F.col("text").rlike("[0-9@]")).select("id", "text").collect()
    return train(*training_windows([r.text for r in sorted(with_signals, key=lambda r: (r.id, r.text))]))


SPAN_TYPE = "array<struct<start:int,kind:string,end:int,rule:boolean>>"


def span_column(tagger: Tagger, text_col: str = "text") -> Column:
    """All spans of a text, by start and kind; ``rule`` marks the base spans."""

    @F.pandas_udf(SPAN_TYPE)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([
            [{"start": s, "kind": KINDS[k], "end": e, "rule": (s, k, e) in base} for s, k, e in sorted(base + added)]
            for base, added in all_spans(tagger, list(texts))
        ])

    return spans(F.col(text_col))


def redact_column(tagger: Tagger, text_col: str = "text") -> Column:
    """The text with every span replaced by its kind in square brackets; a null text stays null."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        result = []
        for text, (base, added) in zip(texts, all_spans(tagger, list(texts))):
            parts, at = [], 0
            for start, kind, end in sorted(base + added):
                if start >= at:
                    parts += [text[at:start], f"[{KINDS[kind]}]"]
                at = max(at, end)
            result.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(result)

    return redact(F.col(text_col))
