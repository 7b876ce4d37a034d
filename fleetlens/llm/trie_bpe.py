"""Encode and decode text with a word-level BPE vocabulary, sharing the work of words with equal beginnings.

The distinct words of a batch form a trie, walked depth first.  Each node holds the last token of its prefix's
encoding; a child's follows from those of its ancestors, so that the encoding of a shared prefix is found once.
A last token fits when merging would not have joined it with, or cut into, the token before it.

Null and empty texts have no tokens.  Rows that repeat are encoded each on their own.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import byte_letters, map_documents, read_table, ship_workers, tokenizer_path


ROWS_DECODED = 500  # at a time, as texts take many times the room of their ids


class TrieBPE:
    """``encode_words`` for a ``tokenizers`` BPE file whose words end in a suffix such as ``</w>``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pre_split = next(
            p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"
        )
        # Tokens by age: single letters first, then merged ones in the order of their merges.
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        made = {a + b for a, b in merges}
        self.names = [t for t in vocab if t not in made and t not in self.added]
        age = {t: i for i, t in enumerate(self.names)}
        self.halves = [(i, i) for i in range(len(self.names))]
        self.joined: dict[tuple[int, int], int] = {}
        for a, b in merges:
            if a + b not in age:
                age[a + b] = len(self.names)
                self.names.append(a + b)
                self.halves.append((age[a], age[b]))
            self.joined.setdefault((age[a], age[b]), age[a + b])
        self.ids = [vocab[t] for t in self.names]
        n = len(self.suffix)
        self.last = {t[:-n]: i for t, i in age.items() if n and t.endswith(self.suffix)} if n else age
        self.inner = {t: i for t, i in age.items() if not (n and t.endswith(self.suffix))}
        self.last_sizes, self.inner_sizes = self._sizes(self.last), self._sizes(self.inner)
        self.checked: dict[tuple[int, int], bool] = {}

    @staticmethod
    def _sizes(names: Iterable[str]) -> dict[str, list[int]]:
        """Lengths of the tokens that end in a given pair of letters (or are one letter), longest first."""
        sizes: dict[str, set[int]] = {}
        for name in names:
            sizes.setdefault(name[-2:], set()).add(len(name))
        return {end: sorted(found, reverse=True) for end, found in sizes.items()}

    def adjacent(self, left: int, right: int) -> bool:
        """Whether merging ever leaves ``left`` and ``right`` side by side.

        Undoes the younger token's merge again and again; had the two letters at the border been joined by a
        merge older than the one undone, they would not have stayed apart.
        """
        a, b, limit, apart = left, right, len(self.names), None
        while apart is None:
            if self.joined.get((a, b), limit) < limit:
                apart = False
            elif a > b:
                limit, a = a, self.halves[a][1]
                if a == limit:
                    limit, b = b + 1, self.halves[b][0]
                    apart = True if b + 1 == limit else None
            else:
                limit, b = b + 1, self.halves[b][0]
                if b + 1 == limit:
                    limit, a = a, self.halves[a][1]
                    apart = True if a == limit else None
        self.checked[left, right] = apart
        return apart

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Tokens of each distinct word.  ``words`` are in byte letters.

        Sorted words come in the trie's depth-first order, so the nodes from the root to the current word are
        all that is kept.
        """
        tokens, before = [-1], ""  # tokens[k]: last token of the current path's first k letters
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del tokens[min(shared, len(word) - 1) + 1 :]
            for k in range(len(tokens), len(word)):
                tokens.append(self._fit(word, k, tokens, self.inner, self.inner_sizes))
            out, k, token = [], len(word), self._fit(word, len(word), tokens, self.last, self.last_sizes)
            while token >= 0:
                out.append(token)
                k -= len(self.names[token]) - (len(self.suffix) if k == len(word) else 0)
                token = tokens[k]
            yield word, out[::-1]
            before = word

    def _fit(self, word: str, end: int, tokens: list[int], names: dict[str, int], sizes: dict[str, list[int]]) -> int:
        """The last token of the first ``end`` letters: the one that stays apart from the token before it."""
        checked = self.checked
        for size in sizes.get(word[max(0, end - 2) : end], ()):
            start = end - size
            if start >= 0 and (token := names.get(word[start:end])) is not None:
                if start == 0:
                    return token
                fits = checked.get((tokens[start], token))
                if fits or fits is None and self.adjacent(tokens[start], token):
                    return token
        token = names[word[end - 1]]
        if end == 1 or self.adjacent(tokens[end - 1], token):
            return token
        raise ValueError(f"no token of the vocabulary ends {word[:end]!r}")


class TextCodec:
    """Whole texts to ids (little-endian, 4 bytes each), remembering up to ``memory`` words."""

    def __init__(self, path: str, memory: int = 400_000):
        import regex

        self.bpe, self.memory = TrieBPE(path), memory
        self.token_ids = [i.to_bytes(4, "little") for i in self.bpe.ids]
        self.letters = byte_letters()
        self.pieces = regex.compile(self.bpe.pre_split)
        self.reserved = re.compile("(" + "|".join(map(re.escape, self.bpe.added)) + ")")
        self.ids: dict[str, bytes] = {}

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks between spaces that are new; when too many are known, keep those in use."""
        if len(self.ids) > self.memory:
            self.ids = {c: self.ids[c] for c in chunks if c in self.ids}
            self.bpe.checked.clear()
        new = {c: self.pieces.findall(c) for c in chunks if c not in self.ids}
        for words in new.values():
            words[:] = [w if w.isascii() and w.isprintable() else "".join(map(self.letters.__getitem__, w.encode())) for w in words]
        encoded = self.bpe.encode_words({w for words in new.values() for w in words})
        coded = {word: b"".join(map(self.token_ids.__getitem__, found)) for word, found in encoded}
        for chunk, words in new.items():
            self.ids[chunk] = b"".join(map(coded.__getitem__, words))

    def chunks(self, text: str) -> list[str]:
        if not text.isascii():
            # Lower case letter by letter: a final capital sigma is no exception.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower().replace("\n", " ").split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = [self.reserved.split(t) if "<|" in t else [t] for t in texts]
        cut = [[p if i % 2 else self.chunks(p) for i, p in enumerate(ps)] for ps in parts]
        self.learn({c for ps in cut for p in ps[::2] for c in p})
        return [
            b"".join(self.bpe.added[p].to_bytes(4, "little") if i % 2 else b"".join(map(self.ids.__getitem__, p)) for i, p in enumerate(ps))
            for ps in cut
        ]


def _groups(texts: list[str], chars: int = 4_000_000) -> Iterator[list[str]]:
    """Runs of texts of about ``chars`` characters, so that the words held at once stay few."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= chars:
            yield group
            group, held = [], 0
    if group:
        yield group


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and the ``ids`` of every document (binary, little-endian 32 bits each)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = TextCodec(tokenizer)
        for batch in batches:
            at = 0
            for group in _groups(batch["text"]):
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[at : at + len(group)].array, "ids": codec.encode(group)})
                at += len(group)

    ship_workers()
    return map_documents(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), run, "doc_id long, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (what ``encode`` returns, perhaps stored meanwhile) with the ``text`` that its ids stand for.

    That is the text as the vocabulary knows it, in lower case and with a space between tokens.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with open(tokenizer, encoding="utf-8") as f:
            spec = json.load(f)
        texts = {i: text for text, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        del spec
        texts = [texts.get(i) for i in range(max(texts) + 1)]
        for batch in batches:
            for part in (batch.iloc[at : at + ROWS_DECODED] for at in range(0, len(batch), ROWS_DECODED)):
                yield part.assign(text=[" ".join(map(texts.__getitem__, array("I", ids))) for ids in part["ids"]])

    ship_workers()
    return map_documents(encoded.select("doc_id", "ids"), run, "doc_id long, ids binary, text string")


def encode_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that these ids decode to."""
    tokenizer = tokenizer_path("word_bpe_49k.json")
    return decode(encode(read_table(spark, folder, "documents"), tokenizer), tokenizer).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
