"""Personal data in text: strict formats, and look-alikes selected by boosted trees.

E-mail addresses, IP addresses, card numbers and phone numbers in their strict formats are always found.
Generators with high recall propose further spans, which may overlap: anything with an at sign, groups of
digits, and long words that mix letters and digits.  Gradient-boosted trees judge every proposal by its form.  They
learn from proposals of the same corpus that a strict format or a name in front of the value (``token = ...``)
settles, but do not see what settled them: the country code, the missing spaces, the name.  All others are
unlabelled, not wrong.  The settled ones count as a random part of all personal data of their form, so a threshold
for each kind is set on proposals kept from the trees, by the precision that this part implies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from railbands.llm.batches import keyed_texts, map_batches, stored
from railbands.llm.boosting import BoostedTrees, matrix
from railbands.sources.tables import read_table

TEXT_WEIGHT = 20.0  # what all proposals of one text may weigh together when the trees learn
SCORE_STEPS = 10_000  # steps of the score between which a threshold is chosen
PRECISION = 0.95
LEAST_KNOWN = 10  # settled proposals of a kind, kept from the trees, that a threshold needs

MAIL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
NUMERIC = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
LOOSE = ("address", "number", "secret")
STRICT = ("email", *NUMERIC)
KINDS = (*STRICT, *LOOSE)
AT_SIGN = re.compile(r"[^\s@<>\"]{1,64}\x20?@\x20?[^\s@<>\"]{3,255}")
DIGIT_GROUPS = re.compile(r"[+(]{0,2}[0-9][0-9\x20().-]{5,40}[0-9]")
WORD_END = re.compile(r"[A-Za-z0-9_-]*")
WORD_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_-"
DIGITS = re.compile(r"[0-9]+")
COUNTRY_CODE = re.compile(r"\+[0-9]{1,3}(?:[\x20.-]+|(?=\())")
NAMED = re.compile(r"(?i)(?:token|key|secret|password|passwd|pwd)\W{0,4}$")
FIND_COLUMNS = {"doc_id": "bigint", "spans": "array<struct<kind:string,begin:int,end:int,strict:boolean>>"}


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def fits(kind: str, found: str) -> bool:
    """Whether text in the format of ``kind`` also has valid values."""
    if kind == "ip":
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in found.split(".")))
    digits = "".join(DIGITS.findall(found))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15


def run_start(text: str, chars: str, low: int, end: int) -> int:
    """Where the run of ``chars`` that ends at ``end`` begins, not before ``low``."""
    size = 64
    while True:
        before = text[max(low, end - size):end]
        rest = len(before.rstrip(chars))
        if rest or end - size <= low:
            return end - len(before) + rest
        size *= 4


def mail_addresses(text: str) -> list[tuple[str, int, int]]:
    """Addresses in the strict format, found from their at signs, so that long runs of letters cost no more than others."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        host = MAIL_HOST.match(text, at)
        if host and (begin := run_start(text, MAIL_CHARS, done, at)) < at:
            done = host.end()
            found.append(("email", begin, done))
        at = text.find("@", at + 1)
    return found


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, begin, end)`` in the strict formats: leftmost matches of each kind that do not overlap."""
    has_digit = DIGITS.search(text) is not None
    needed = {"ip": has_digit, "card": has_digit, "phone": "+" in text}
    return mail_addresses(text) + [(kind, m.start(), m.end()) for kind, pattern in NUMERIC.items() if needed[kind]
                                   for m in pattern.finditer(text) if fits(kind, m[0])]


def proposals(text: str) -> list[tuple[str, int, int]]:
    """Possible personal data of the loose kinds; spans may overlap each other and the strict ones."""
    found = [("address", m.start(), m.end()) for m in AT_SIGN.finditer(text)] if "@" in text else []
    done = 0
    for m in DIGITS.finditer(text):
        if m.start() < done:
            continue
        begin = run_start(text, WORD_CHARS, done, m.start())
        done = WORD_END.match(text, m.start()).end()
        word = text[begin:done]
        if len(word) >= 16 and not word.replace("-", "").isdigit():
            found.append(("secret", begin, done))
    if done:
        found += [("number", m.start(), m.end()) for m in DIGIT_GROUPS.finditer(text)]
    return found


def describe(text: str, kind: str, begin: int, end: int) -> list[float]:
    """Numbers for the form of a span, the same with and without the cues that settle a training proposal."""
    span, before, after = text[begin:end], text[max(0, begin - 1):begin], text[end:end + 1]
    if kind == "number":
        span = COUNTRY_CODE.sub("", span, count=1).lstrip("+") or span
    elif kind == "address":
        span = span.replace(" ", "")
    else:
        before = after = ""
    groups = DIGITS.findall(span)
    digits = sum(map(len, groups))
    letters = sum(map(str.isalpha, span))
    return [float(LOOSE.index(kind)), len(span), digits, letters / len(span), len(groups), max(map(len, groups), default=0),
            min(map(len, groups), default=0), len(set(span)) / len(span), span.count("."), span.count(" "), span.count("-"),
            "(" in span, "." in span.partition("@")[2], before.isalnum(), after.isalnum()]


def named(text: str, kind: str, begin: int) -> bool:
    """Whether a name in front of a proposal announces a secret."""
    return kind == "secret" and NAMED.search(text[max(0, begin - 24):begin]) is not None


def settled(text: str, kind: str, begin: int, end: int, strict: list[tuple[str, int, int]]) -> bool | None:
    """Whether a training proposal is known to be personal data; None if it is known to be of another kind.

    It is known if it holds a strict span over most of its length, or if a name announces it.
    """
    if kind == "secret":
        return named(text, kind, begin)
    covering = {k for k, b, e in strict if 2 * (min(end, e) - max(begin, b)) > end - begin}
    # Cards and IP addresses are found by their strict formats alone; numbers like them teach nothing about phones.
    return ("email" if kind == "address" else "phone") in covering or (None if covering else False)


def implied_threshold(steps: list[Row], precision: float) -> float:
    """The lowest score from which on ``precision`` of the rows are personal data, if the known ones are a random part of it.

    ``steps`` sum up the rows of nearly equal scores.  The mean score of known rows estimates how large that part is,
    and a score divided by it how likely a row is personal data.  Above every score if there is no such score.
    """
    if sum(s.n_known for s in steps) < LEAST_KNOWN:
        return 2.0
    steps = sorted(steps, key=lambda s: -s.lowest)
    part = sum(s.known_scores for s in steps) / sum(s.known for s in steps)
    good = np.cumsum([s.scores for s in steps]) >= precision * part * np.cumsum([s.rows for s in steps])
    return float(steps[np.flatnonzero(good)[-1]].lowest) if good.any() else 2.0


def settled_proposals(docs: DataFrame, text_weight: float = TEXT_WEIGHT) -> DataFrame:
    """``(kind, held, numbers, label, weight)``: every proposal in ``docs(doc_id, text)`` that is known to be right or wrong.

    One long text must not outweigh the others, so the proposals of a text weigh ``text_weight`` together at most.
    A third is held back from the trees, by the hash of the proposal.
    """
    def work(batches: Iterator[list]) -> Iterator[list]:
        for _, texts in batches:
            rows = []
            for text in texts.to_pylist():
                strict, proposed = strict_spans(text or ""), proposals(text or "")
                for kind, b, e in proposed:
                    if (label := settled(text, kind, b, e, strict)) is not None:
                        held = crc32(text[b:e].encode("utf-8", "replace")) % 3 == 2
                        rows.append((kind, held, describe(text, kind, b, e), float(label), min(1.0, text_weight / len(proposed))))
            if rows:
                yield list(zip(*rows, strict=True))

    return map_batches(docs, work, {"kind": "string", "held": "boolean", "numbers": "array<double>", "label": "double", "weight": "double"})


def fit_selector(docs: DataFrame, precision: float = PRECISION) -> tuple[BoostedTrees, dict[str, float]]:
    """Trees and the threshold of each loose kind, from all documents of ``docs(doc_id, text)``."""
    known = stored(settled_proposals(docs), "settled-proposals")
    trees = BoostedTrees().fit(known.where("not held"))

    def work(batches: Iterator[list]) -> Iterator[list]:
        for kinds, numbers, labels, weights in batches:
            yield [kinds, trees.predict(matrix(numbers)), labels, weights]

    scored = map_batches(known.where("held").select("kind", "numbers", "label", "weight"), work,
                         {"kind": "string", "score": "double", "label": "double", "weight": "double"})
    steps = scored.groupBy("kind", F.floor(F.col("score") * SCORE_STEPS)).agg(
        F.min("score").alias("lowest"), F.sum("weight").alias("rows"), F.sum(F.expr("weight * score")).alias("scores"),
        F.sum("label").alias("n_known"), F.sum(F.expr("weight * label")).alias("known"),
        F.sum(F.expr("weight * label * score")).alias("known_scores")).collect()
    return trees, {kind: implied_threshold([s for s in steps if s.kind == kind], precision) for kind in LOOSE}


def select_spans(text: str, selector: tuple[BoostedTrees, dict[str, float]]) -> list[tuple[str, int, int, bool]]:
    """All spans of a text as ``(kind, begin, end, strict)`` by kind and place; loose ones overlap no other span."""
    strict = strict_spans(text)
    chosen = [(kind, b, e, True) for kind, b, e in strict]
    proposed = proposals(text)
    if proposed:
        trees, thresholds = selector
        scores = trees.predict(np.array([describe(text, *p) for p in proposed], float))
        # The surest proposals come first; a place is taken once.
        taken = bytearray(len(text))
        for _, b, e in strict:
            taken[b:e] = b"x" * (e - b)
        for score, (kind, b, e) in sorted(zip(-scores, proposed, strict=True)):
            if (-score >= thresholds[kind] or named(text, kind, b)) and taken.find(b"x", b, e) < 0:
                taken[b:e] = b"x" * (e - b)
                chosen.append((kind, b, e, False))
    return sorted(chosen, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, selector: tuple[BoostedTrees, dict[str, float]], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``(doc_id, spans)``: the personal data in every whole text, with places counted in characters.

    NULL and empty texts have no spans; repeated rows and NULL ids stay; other columns are ignored; an empty
    table gives no rows.
    """
    def work(batches: Iterator[list]) -> Iterator[list]:
        for ids, texts in batches:
            yield [ids, [[dict(zip(("kind", "begin", "end", "strict"), s, strict=True)) for s in select_spans(t or "", selector)]
                         for t in texts.to_pylist()]]

    return map_batches(keyed_texts(docs, id_col, text_col), work, FIND_COLUMNS)


def redact(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping spans are replaced as one."""
    parts, at = [], 0
    for kind, begin, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if begin >= at:
            parts += [text[at:begin], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_personal_data(docs: DataFrame, selector: tuple[BoostedTrees, dict[str, float]], text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; every other column and a NULL text stay as they are."""
    at = docs.columns.index(text_col)

    def work(batches: Iterator[list]) -> Iterator[list]:
        for arrays in batches:
            texts = [t if t is None else redact(t, select_spans(t, selector)) for t in arrays[at].to_pylist()]
            yield [*arrays[:at], texts, *arrays[at + 1:]]

    return map_batches(docs, work, docs.schema)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts of the strict formats, their digest, and all spans as text."""
    docs = keyed_texts(read_table(spark, data_dir, "documents"), "doc_id", "text")
    found = find_personal_data(docs, fit_selector(docs))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.begin, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.strict & (s.kind == kind))).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, STRICT), F.sha2(written(F.filter("spans", lambda s: s.strict)), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
