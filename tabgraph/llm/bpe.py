"""BPE encoding and decoding that computes shared word beginnings once.

The distinct words of an Arrow batch, sorted, are a trie in depth-first order:
each word keeps the letters it shares with the word before.  Every trie node
stores the last token of its own encoding.  That token is the one known suffix
of the node that stays apart, under the merge rules, from the last token of
the node before it, so a node needs no merging of its own text.  A word's
tokens are read back from its end node.

The vocabulary file is the JSON format of the public ``tokenizers`` library,
for vocabularies with an end-of-word suffix, lower-casing and byte-level
letters.  Its ids follow the order of the merges.

Defined results: null and empty texts have no tokens and decode to an empty
text; special tokens spelled out in a text become their ids, as in the library.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgraph.llm.texts import map_texts
from tabgraph.session import read_table

WORD_FILE = "word_bpe_49k.json"
END = "</w>"
#: Letters at the end of a text by which its possible last tokens are looked up.
TAIL = 3
#: White space in the sense of Unicode, which is what parts words here.
WHITE_SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
#: Words whose tokens a Python worker remembers between texts and tasks, which bounds its memory.
REMEMBERED = 500_000
#: Texts are encoded together until they have so many bytes.
CHUNK_BYTES = 2 << 20


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def chunks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in lists of about ``CHUNK_BYTES``, with null as an empty text."""
    some, size = [], 0
    for text in texts:
        some.append(text or "")
        size += len(some[-1])
        if size >= CHUNK_BYTES:
            yield some
            some, size = [], 0
    yield some


class WordBPE:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.text = {i: t for t, i in [*self.vocab.items(), *special.items()]}
        self.special = special
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for a, b in spec["model"]["merges"]:
            pair = self.vocab[a], self.vocab[b]
            self.merged[pair] = made = self.vocab[a + b]
            self.parts[made] = pair
        self.whole = {t: i for t, i in self.vocab.items() if i not in self.parts or self.apart(*self.parts[i], i)}
        self.ends = self._token_ends()
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(pattern).findall
        self.spaces = re.compile(WHITE_SPACE).split
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")").split
        self.letters = {b: c for b, c in enumerate(byte_letters())}
        self.size = {i: len(t.removesuffix(END)) for t, i in self.vocab.items()}
        self.marks = {t: array("I", [i]).tobytes() for t, i in special.items()}
        self.known = dict(self.marks)
        self.apart = cache(self.apart)

    def _token_ends(self) -> dict[str, list[int]]:
        """For the last ``TAIL`` letters of each longer token, the lengths of all tokens with that end."""
        found: dict[str, set[int]] = {}
        for token in self.whole:
            letters = token.removesuffix(END)
            if len(letters) >= TAIL:
                found.setdefault(letters[-TAIL:] + token[len(letters) :], set()).add(len(letters))
        for tail, sizes in found.items():
            letters = tail.removesuffix(END)
            sizes.update(n for n in range(1, TAIL) if letters[-n:] + tail[len(letters) :] in self.whole)
        return {tail: sorted(sizes, reverse=True) for tail, sizes in found.items()}

    def apart(self, a: int, b: int, before: int = 1 << 62) -> bool:
        """Whether no merge earlier than ``before`` joins tokens ``a`` and ``b`` across their border.

        Undoes the merges inside the two from the latest on, and looks each
        time whether the pieces that then meet would have merged sooner.
        """
        while self.merged.get((a, b), before) >= before:
            if a > b and a in self.parts:
                before, a = a, self.parts[a][1]
            elif b in self.parts:  # of two equal merges the left one comes first
                before, b = b + 1, self.parts[b][0]
            else:
                return True
        return False

    def lengths(self, tail: str, end: str) -> list[int]:
        """Lengths of the tokens that a text ending in the letters ``tail`` may end with, longest first."""
        if tail + end not in self.ends:
            short = [n for n in range(min(len(tail), TAIL - 1), 0, -1) if tail[-n:] + end in self.whole]
            self.ends[tail + end] = short
        return self.ends[tail + end]

    def last_token(self, letters: str, last: list[int], end: str = "") -> int:
        """The last token of ``letters + end``; ``last`` has those of all its beginnings."""
        size = len(letters)
        for length in self.lengths(letters[-TAIL:], end):
            if length <= size and (token := self.whole.get(letters[size - length :] + end)) is not None:
                if length == size or self.apart(last[size - length], token):
                    return token
        raise ValueError(f"no token for {letters!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each word, as little-endian 32-bit numbers, from one walk of the words' trie."""
        spelled = sorted((w.encode().decode("latin-1").translate(self.letters), w) for w in words)
        last, path, out = [0], "", {}
        for letters, word in spelled:
            stem = letters[:-1]
            shared = len(os.path.commonprefix((path, stem)))
            del last[shared + 1 :]
            for depth in range(shared + 1, len(letters)):
                last.append(self.last_token(letters[:depth], last))
            path, at = stem, len(letters)
            token, tokens = self.last_token(letters, last, END), []
            while at:
                tokens.append(token)
                at -= self.size[token]
                token = last[at]
            out[word] = array("I", reversed(tokens)).tobytes()
        return out

    def normalise(self, text: str) -> str:
        """Composed letters in lower case, each letter on its own (so a final sigma stays a plain one)."""
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def pieces(self, text: str) -> list[str]:
        """The parts of a text between white space, in order, special tokens on their own."""
        if not any(t in text for t in self.special):
            return self.spaces(self.normalise(text))
        cut = self.cut(text)
        return [w for i, p in enumerate(cut) for w in ([p] if i % 2 else self.spaces(self.normalise(p)))]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text.  The new words of about ``CHUNK_BYTES`` of text share one trie."""
        for chunk in chunks(texts):
            split = [self.pieces(text) for text in chunk]
            if len(self.known) > REMEMBERED:
                self.known = dict(self.marks)
            new = {p: self.split(p) for p in set().union(*split) - self.known.keys()}
            ids = self.encode_words(set().union(*new.values()))
            self.known |= {p: b"".join([ids[w] for w in words]) for p, words in new.items()}
            for pieces in split:
                yield b"".join(map(self.known.__getitem__, pieces))

    def decode(self, ids: bytes) -> str:
        """The text of the given ids, with a space between tokens."""
        return " ".join(map(self.text.__getitem__, array("I", ids)))


@cache
def word_bpe(path: str) -> WordBPE:
    """The vocabulary of ``path``, read once in each Python worker."""
    return WordBPE(path)


def token_ids(docs: DataFrame, path: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` for each row: token ids in binary, and the text they decode to."""

    def start():
        bpe = word_bpe(path)

        def run(texts: Iterator[bytes | None]) -> Iterator[tuple]:
            for ids in bpe.encode(text and text.decode() for text in texts):
                yield ids, bpe.decode(ids)

        return run

    return map_texts(docs, ["doc_id"], start, {"ids": "binary", "decoded": "string"})


def token_report(docs: DataFrame, path: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` for each row of ``docs``."""
    return token_ids(docs, path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of all documents; the vocabulary's folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_FILE)
    return token_report(read_table(spark, data_dir, "documents"), path)
