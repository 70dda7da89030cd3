"""Language identification by a convolutional network over bytes.

Texts are cut into windows of fixed length that together cover them whole. Each
window is read by filters of several widths, every filter keeps its strongest
answer in the window, and a softmax over these answers gives the languages'
probabilities. A text's language is the one with the highest mean log probability
over its windows. The network is trained in numpy on labelled texts.

Defined results: a text that is null or has no letter is ``und`` with score 0;
without any labelled text every text is ``und``; repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """``embedding`` of the bytes, one filter bank per width, and the softmax layer."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    shifts: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.shifts, self.output, self.bias]


def new_network(languages: list[str], size: int = 8, filters: int = 16, seed: int = 11) -> ByteNetwork:
    rng = np.random.default_rng(seed)
    return ByteNetwork(
        languages,
        rng.normal(0, 0.5, (256, size)).astype(np.float32),
        [rng.normal(0, (width * size) ** -0.5, (width * size, filters)).astype(np.float32) for width in WIDTHS],
        np.zeros(filters * len(WIDTHS), np.float32),
        rng.normal(0, 0.2, (filters * len(WIDTHS), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )


def windows(text: str) -> np.ndarray:
    """(window, byte) of the whole text, the last window padded with zero bytes."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return np.concatenate([data, np.zeros(-len(data) % WINDOW, np.uint8)]).reshape(-1, WINDOW)


def _patches(embedded: np.ndarray, width: int) -> np.ndarray:
    return np.concatenate([embedded[:, i : WINDOW - width + 1 + i] for i in range(width)], axis=2)


def log_probabilities(net: ByteNetwork, data: np.ndarray) -> np.ndarray:
    """(window, language) for windows of bytes.

    What a filter answers to a byte at one of its places is looked up, not multiplied anew.
    """
    answers = []
    for width, bank in zip(WIDTHS, net.filters):
        places = bank.reshape(width, net.embedding.shape[1], -1)
        sums = 0
        for i, weights in enumerate(places):
            sums = sums + np.take(net.embedding @ weights, data[:, i : WINDOW - width + 1 + i], axis=0)
        answers.append(sums.max(axis=1))
    return _log_softmax(np.maximum(np.concatenate(answers, axis=1) + net.shifts, 0) @ net.output + net.bias)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _gradient(net: ByteNetwork, data: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
    rows = np.arange(len(data))
    embedded = net.embedding[data]
    patches = [_patches(embedded, width) for width in WIDTHS]
    answers = [p @ bank for p, bank in zip(patches, net.filters)]
    best = [a.argmax(axis=1) for a in answers]
    pooled = np.concatenate([np.take_along_axis(a, b[:, None], 1)[:, 0] for a, b in zip(answers, best)], axis=1) + net.shifts
    active = np.maximum(pooled, 0)
    d_logits = np.exp(_log_softmax(active @ net.output + net.bias))
    d_logits[rows, language] -= 1
    d_logits /= len(data)
    d_pooled = (d_logits @ net.output.T) * (pooled > 0)
    d_embedding, d_filters, first = np.zeros_like(net.embedding), [], 0
    size = net.embedding.shape[1]
    for width, bank, patch, place in zip(WIDTHS, net.filters, patches, best):
        slope = d_pooled[:, first : first + bank.shape[1]]
        first += bank.shape[1]
        chosen = patch[rows[:, None], place]  # (window, filter, width * size)
        d_filters.append(np.einsum("nf,nfk->kf", slope, chosen))
        back = (slope[:, :, None] * bank.T[None]).reshape(*slope.shape, width, size)
        for i in range(width):
            np.add.at(d_embedding, data[rows[:, None], place + i], back[:, :, i])
    return [d_embedding, *d_filters, d_pooled.sum(0), active.T @ d_logits, d_logits.sum(0)]


def train(texts: list[str], languages: list[str], windows_per_text: int = 4, rounds: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 11) -> ByteNetwork:
    """Fit on up to ``windows_per_text`` evenly spaced windows of each text, with Adam."""
    names = sorted(set(languages))
    net = new_network(names, seed=seed)
    data, target = [], []
    for text, language in zip(texts, languages):
        cut = windows(text)
        cut = cut[np.unique(np.linspace(0, len(cut) - 1, windows_per_text).astype(int))] if len(cut) else cut
        data.append(cut)
        target += [names.index(language)] * len(cut)
    if len(names) < 2 or not target:
        return net
    x, y = np.concatenate(data), np.array(target)
    params = net.parameters()
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    rng, step = np.random.default_rng(seed), 0
    for _ in range(rounds):
        order = rng.permutation(len(x))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            step += 1
            for p, g, m, v in zip(params, _gradient(net, x[chosen], y[chosen]), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def predict(net: ByteNetwork, texts: list[str | None], batch: int = 512) -> tuple[list[str], np.ndarray]:
    """Language and its probability for each whole text."""
    total = np.zeros((len(texts), max(1, len(net.languages))))
    count = np.zeros(len(texts))
    known = [bool(t) and bool(net.languages) and any(map(str.isalpha, t)) for t in texts]

    def parts() -> Iterator[tuple[int, np.ndarray]]:
        for i, text in enumerate(texts):
            if known[i]:
                cut = windows(text)
                for start in range(0, len(cut), batch):
                    yield i, cut[start : start + batch]

    def score(waiting: list[tuple[int, np.ndarray]]) -> None:
        owner = np.repeat([i for i, _ in waiting], [len(w) for _, w in waiting])
        np.add.at(total, owner, log_probabilities(net, np.concatenate([w for _, w in waiting])))
        np.add.at(count, owner, 1)

    waiting: list[tuple[int, np.ndarray]] = []
    for part in parts():
        waiting.append(part)
        if sum(len(w) for _, w in waiting) >= batch:
            score(waiting)
            waiting = []
    if waiting:
        score(waiting)
    chance = np.exp(_log_softmax(total / np.maximum(count, 1)[:, None]))
    best = chance.argmax(axis=1)
    names = [net.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
    return names, np.where(known, chance[np.arange(len(texts)), best], 0.0)


def fit_sample(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_rows: int = 4000) -> ByteNetwork:
    """Train on at most ``max_rows`` labelled texts, drawn by the hash of their identifier."""
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL")
    drawn = labelled.select("id").orderBy(F.xxhash64("id"), "id").limit(max_rows).distinct()
    rows = labelled.join(F.broadcast(drawn), "id").where("text <> ''").select("id", "text", "lang").collect()
    rows.sort(key=lambda r: (r.id, r.text, r.lang))
    return train([r.text for r in rows], [r.lang for r in rows])


def language_column(net: ByteNetwork, text_col: str = "text"):
    """struct<lang, score> of each text."""

    @F.pandas_udf("struct<lang:string,score:double>")
    def language(texts: pd.Series) -> pd.DataFrame:
        names, scores = predict(net, list(texts))
        return pd.DataFrame({"lang": names, "score": scores})

    return language(F.col(text_col))
