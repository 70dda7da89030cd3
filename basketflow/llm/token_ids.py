"""Token ids of whole texts, word by word through a cache.

The tokenizer file describes a byte-pair encoding whose tokens never cross white
space, so a text's ids are those of its words in order, and each distinct word is
encoded once per task. Plain words (Latin letters, digits, common signs) go
through a rank table that makes the same merges faster; every other word goes
through the tokenizer itself.
"""

from __future__ import annotations

import json

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# White space, then letters with accents that Unicode keeps as one character.
PLAIN = regex.compile(r"[!-~¡-¬®-ÿ]+")
END = "\n"


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the rest from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordIds:
    """Maps texts to little-endian 32-bit ids; built from the tokenizer file's content."""

    def __init__(self, tokenizer_json: str, max_words: int = 500_000):
        spec = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters, suffix = _byte_letters(), spec["model"]["end_of_word_suffix"]
        vocab = spec["model"]["vocab"]

        def to_bytes(token: str) -> bytes:
            end = token.endswith(suffix)
            return bytes(letters[c] for c in (token[: -len(suffix)] if end else token)) + END.encode() * end

        # Ranks order the merges: a word's last byte joins the end mark first.
        ranks = {bytes([b]): b for b in range(256)} | {bytes([b]) + END.encode(): 256 + b for b in range(256)}
        for merge in spec["model"]["merges"]:
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            ranks.setdefault(to_bytes(left + right), len(ranks))
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        ids = {to_bytes(t): i for t, i in vocab.items() if all(c in letters for c in t.removesuffix(suffix))}
        self.ids = np.zeros(len(ranks), np.uint32)
        self.ends = np.zeros(len(ranks), bool)
        for token, rank in ranks.items():
            self.ids[rank] = ids.get(token, 0)
            self.ends[rank] = len(token) > 1 and token.endswith(END.encode())
        self.max_words = max_words
        self.words: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        plain, sizes, lines = [], [], []
        for word in words:
            text = word.decode("utf-8", "surrogatepass")
            if word.isalpha():  # ASCII letters only: one part
                plain.append(word)
                sizes.append(1)
                lines.append(text.lower())
            elif PLAIN.fullmatch(text):
                parts = self.pattern.findall(text.lower())
                plain.append(word)
                sizes.append(len(parts))
                lines.extend(parts)
            else:
                found = self.tokenizer.encode(text.encode("utf-8", "replace").decode(), add_special_tokens=False).ids
                self.words[word] = np.array(found, np.uint32).tobytes()
        if plain:
            ranks = np.array(self.encoding.encode_ordinary(END.join([*lines, ""])), np.int64)
            data = self.ids[ranks].tobytes()
            ends = np.r_[0, np.flatnonzero(self.ends[ranks]) + 1][np.cumsum([0, *sizes])] * 4
            for word, start, end in zip(plain, ends[:-1].tolist(), ends[1:].tolist()):
                self.words[word] = data[start:end]

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text; none for a null or blank text."""
        words = (text or "").encode("utf-8", "surrogatepass").split()
        known = self.words
        new = [w for w in set(words) if w not in known]
        if new:
            if len(known) + len(new) > self.max_words:
                known.clear()
                new = list(set(words))
            self._learn(new)
        return b"".join([known[w] for w in words])
