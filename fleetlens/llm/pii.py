"""Find and mask personal data: labelers vote on candidate spans, and a classifier learns from their votes.

Candidates are spans shaped like e-mail addresses, IP addresses, payment cards and phone numbers, and looser
shapes: addresses spelled out ("ann at mail dot com") and bare numbers.  A regular-expression labeler, a
gazetteer labeler and a context labeler each vote for, against, or abstain.  Expectation-maximisation over the
votes of all documents estimates how reliable each labeler is; a logistic classifier over votes and shape is
trained on the resulting probabilities.  It decides on the looser spans.  Spans of the four strict kinds that
pass their own checks always count.

Null and empty texts have no spans.  Rows that repeat are searched each on their own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import map_documents, read_table, ship_workers

STRICT = ("email", "ip", "card", "phone")
KINDS = (*STRICT, "spelled_email", "number")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# The look-behind keeps a long run of digits from being tried at each of its digits.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# After a plain "at" the dots must be spelled out too; after a bracketed one they may stand as they are.
_SPELLED = re.compile(
    r"\b[a-z0-9._%+-]{1,64} ?(?:(?:\(at\)|\[at\]) ?[a-z0-9-]{1,64}(?: ?(?:\(dot\)|\[dot\]|\bdot\b) ?[a-z0-9-]{1,64}|\.[a-z0-9-]{1,64})+"
    r"|\bat\b ?[a-z0-9-]{1,64}(?: ?(?:\(dot\)|\[dot\]|\bdot\b) ?[a-z0-9-]{1,64})+)\b", re.I
)
_SPELLED_SIGN = re.compile(r"\bdot\b|[(\[]at[)\]]", re.I)
# What follows is checked apart: as part of the pattern it would be tried again from each number of a long list.
_NUMBER = re.compile(r"(?<![\w.,+$#/=-])[0-9](?:[\x20()/.-]{0,2}[0-9])++")
_RUNS_ON = re.compile(r"[\w%=]")

# Top-level domains, trunk and area prefixes and card issuer prefixes that real data start or end with.
DOMAINS = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "it", "nl", "eu")
CARD_PREFIXES = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65")
CALLING_CODES = ("+1", "+33", "+34", "+39", "+44", "+49", "+52", "+61", "+62", "+81", "+86", "+91")
# Words before a span that tell what it is, in the languages of the texts.
FOR = re.compile(r"\b(?:e-?mail|mail|contact|write|call|phone|tel|telefon|teléfono|téléphone|fax|mobile|card|karte|carte|tarjeta|visa|ip|address|ssn|passport)\b[^\w]{0,3}$", re.I)
AGAINST = re.compile(r"\b(?:version|license|isbn|issn|page|order|order id|item|token|sha|commit|chapter|section|year|price|total|no)\b[^\w]{0,3}$", re.I)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(s: str) -> str:
    return re.sub("[^0-9]", "", s)


def strict_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of e-mail and IP addresses, valid card numbers and phone numbers."""
    found, last = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            found.append((start, last, 0))
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m.group().split("."))):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m.group())) <= 19 and _luhn(digits):
            found.append((*m.span(), 2))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m.group())) <= 15:
            found.append((*m.span(), 3))
    return [(s, e, KINDS[k]) for s, e, k in sorted(found, key=lambda x: (x[0], x[2]))]


def votes(text: str, start: int, end: int, kind: str, strict: bool) -> str:
    """The span's votes and shape in short: regular expression, gazetteer, context (+, - or 0), then size class."""
    span, digits = text[start:end], _digits(text[start:end])
    if strict:
        by_shape = "+"
    elif kind == "number":
        by_shape = "0" if 9 <= len(digits) <= 15 else "-"
    else:
        by_shape = "0"
    if "email" in kind:
        listed = re.split(r"[^A-Za-z]+", span.rstrip(")]"))[-1].lower() in DOMAINS
    elif kind == "phone":
        listed = span.startswith(CALLING_CODES)
    elif kind == "ip":
        listed = not span.startswith(("0.", "127.", "255."))
    else:
        listed = len(digits) >= 13 and digits.startswith(CARD_PREFIXES) and _luhn(digits)
    before = text[max(0, start - 24) : start]
    context = "+" if FOR.search(before) else "-" if AGAINST.search(before) else "0"
    return f"{by_shape}{'+' if listed else '-'}{context}{min(len(digits) // 4, 5)}"


def candidates(text: str) -> list[tuple[int, int, str, str]]:
    """``(start, end, kind, votes)`` of all strict spans and of the looser ones that none of them touches."""
    strict = strict_spans(text)
    out = [(s, e, k, votes(text, s, e, k, True)) for s, e, k in strict]
    loose = [(*m.span(), "spelled_email") for m in _SPELLED.finditer(text)] if _SPELLED_SIGN.search(text) else []
    loose += [(*m.span(), "number") for m in _NUMBER.finditer(text) if m.end() - m.start() >= 7 and not _RUNS_ON.match(text, m.end())]
    taken = sorted((s, e) for s, e, _ in strict)
    at, reach = 0, 0
    for s, e, k in sorted(loose):
        while at < len(taken) and taken[at][0] < e:
            reach = max(reach, taken[at][1])
            at += 1
        if s >= reach:
            out.append((s, e, k, votes(text, s, e, k, False)))
            reach = e
    return sorted(out, key=lambda x: (x[0], KINDS.index(x[2])))


def _features(kind: str, vote: str) -> list[float]:
    """Indicators of kind, votes and size class, and a constant."""
    return [
        1.0,
        *(float(kind == k) for k in KINDS),
        *(float(v == sign) for v in vote[:3] for sign in "+-"),
        *(float(vote[3] == str(n)) for n in range(6)),
    ]


def fit_spans(patterns: list[tuple[str, str, int]], rounds: int = 200) -> dict[tuple[str, str], float]:
    """Probability that a span of each ``(kind, votes)`` is personal data, from how often each occurs."""
    if not patterns:
        return {}
    n = np.array([c for _, _, c in patterns], float)
    vote = np.array([["+-0".index(v) for v in p[:3]] for _, p, _ in patterns])
    truth = np.clip(0.5 + 0.25 * ((vote == 0).sum(1) - (vote == 1).sum(1)), 0.05, 0.95)  # start from the majority
    for _ in range(rounds):
        log = np.zeros((len(n), 2))
        for y, q in enumerate((1 - truth, truth)):
            log[:, y] = np.log((n @ q + 1) / (n.sum() + 2))
            for j in range(3):
                rate = np.bincount(vote[:, j], weights=n * q, minlength=3) + 1
                # A labeler is right more often than wrong: a prior that keeps the two classes in their places.
                rate[0 if y else 1] += 2
                log[:, y] += np.log(rate / rate.sum())[vote[:, j]]
        before, truth = truth, 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -30, 30)))
        if np.abs(truth - before).max() < 1e-6:
            break
    x = np.array([_features(k, p) for k, p, _ in patterns])
    w, weight = np.zeros(x.shape[1]), n / n.sum()
    for _ in range(50):  # Newton steps of a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - truth)) + 1e-4 * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return {(k, v): float(1 / (1 + np.exp(-np.clip(f @ w, -30, 30)))) for (k, v, _), f in zip(patterns, x)}


def train(docs: DataFrame) -> dict[tuple[str, str], float]:
    """Count the vote patterns of all documents and fit the classifier.

    The driver gets a row for each distinct pattern only: at most kinds x 3 x 3 x 3 x 6.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(k, v) for text in batch["text"] for _, _, k, v in candidates(text)]
            yield pd.DataFrame(found, columns=["kind", "votes"]).value_counts().reset_index(name="n")

    ship_workers()
    counted = _texts(docs).drop("doc_id").mapInPandas(count, "kind string, votes string, n long")
    rows = counted.groupBy("kind", "votes").agg(F.sum("n").alias("n")).collect()
    return fit_spans(sorted((r["kind"], r["votes"], r["n"]) for r in rows))


def personal_spans(text: str, model: dict[tuple[str, str], float], least: float) -> list[tuple[int, int, str]]:
    """Strict spans, and looser ones that a labeler backs and the classifier finds at least ``least`` probable."""
    return [
        (s, e, k)
        for s, e, k, v in candidates(text)
        if k in STRICT or "+" in v[:3] and model.get((k, v), 0.0) >= least
    ]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def find(docs: DataFrame, model: dict[tuple[str, str], float] | None = None, least: float = 0.9) -> DataFrame:
    """Spans of every document: counts and a digest of the strict ones, and the list of all.

    A span reads ``kind:start:end``, in code points; they are joined by commas.
    """
    model = train(docs) if model is None else model

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                spans = personal_spans(text, model, least)
                base = ",".join(f"{k}:{s}:{e}" for s, e, k in spans if k in STRICT)
                counts = [sum(k == kind for _, _, k in spans) for kind in STRICT]
                rows.append((doc_id, *counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(f"{k}:{s}:{e}" for s, e, k in spans)))
            yield pd.DataFrame(rows, columns=["doc_id", *(f"n_{k}" for k in STRICT), "base_sha256", "spans"])

    ship_workers()
    counts = ", ".join(f"n_{k} long" for k in STRICT)
    return map_documents(_texts(docs), run, f"doc_id long, {counts}, base_sha256 string, spans string")


def mask(docs: DataFrame, model: dict[tuple[str, str], float] | None = None, least: float = 0.9) -> DataFrame:
    """``docs`` with each span of its ``text`` replaced by its kind in angle brackets; a null text stays null."""
    model = train(docs) if model is None else model

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        def one(text):
            if text is None:
                return None
            out, at = [], 0
            for s, e, k in personal_spans(text, model, least):
                if s >= at:
                    out += [text[at:s], f"<{k.upper()}>"]
                at = max(at, e)
            return "".join([*out, text[at:]])

        return texts.map(one)

    ship_workers()
    return docs.withColumn("text", masked("text"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return find(read_table(spark, folder, "documents"))
