"""Search for personal data: plain patterns, widened by a skip-chain conditional random field.

The patterns find complete e-mail addresses, IP addresses, card numbers and phone numbers. The
same data often comes again in a form that they miss: a phone number without its country code,
an address without its domain. The field labels all number- and address-like units of a text
together. Its potentials are

* a unit's shape (what such units are, where the patterns decide);
* neighbouring units in the text;
* skip links between distant units that repeat one another's digits or name.

Pattern matches are fixed labels; loopy message passing carries them over the links to the other
units. A unit that ends up more likely an entity than not is added.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.spans import Span, find_spans, in_order

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)
#: Rows whose pattern matches the potentials are estimated from, at most (on average).
TRAINING_ROWS = 20_000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
#: Starting a match inside a run of digits would only find what its first digit finds.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What may be personal data: numbers with separators (a long run of digits stands alone), and
#: words with an at sign.
_UNIT = re.compile(r"[0-9]{12,}|[+(]?[0-9](?:[\x20().-]{0,2}(?![0-9]{12})[0-9])+|[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]*[A-Za-z0-9]")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def is_ip(text: str) -> bool:
    """Whether four numbers with points between them are 255 at most, however many digits they have."""
    parts = [x.lstrip("0") or "0" for x in text.split(".")]
    return len(parts) == 4 and all(len(x) <= 3 and x.isdigit() and int(x) <= 255 for x in parts)


def patterns(text: str) -> list[Span]:
    """The complete forms: per kind, the leftmost matches that don't overlap."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            end = m.end()
            found.append(("email", start, end))
        at = text.find("@", max(end, at + 1))
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if is_ip(m[0])]
    for kind, pattern, least, most in (("card", _CARD, 14, 19), ("phone", _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                found.append((kind, *m.span()))
    return in_order(found, KINDS)


def units(text: str, known: list[Span]) -> list[tuple[int, int, int, str]]:
    """(start, end, label or -1, text): pattern matches with their labels, and the units beside them."""
    out = [(a, b, LABELS.index(kind), text[a:b]) for kind, a, b in known]
    taken = sorted((a, b) for _, a, b in known)
    i = 0
    for m in _UNIT.finditer(text):
        while i < len(taken) and taken[i][1] <= m.start():
            i += 1
        if i == len(taken) or taken[i][0] >= m.end():
            out.append((*m.span(), -1, m[0]))
    return sorted(out)


def shape(unit: str) -> str:
    """Number of digits (up to 20) and the separators used, or an address without a domain."""
    if "@" in unit:
        return "@." if "." in unit.partition("@")[2] else "@"
    return f"{min(20, sum(c.isdigit() for c in unit))}{''.join(sorted(set(re.sub('[0-9]', '', unit))))}"


def possible(unit: str) -> list[bool]:
    """Which labels a unit can have. What fails the check of a kind is never of that kind, whatever it
    is linked with."""
    digits = re.sub("[^0-9]", "", unit)
    name = "@" in unit
    return [True, name, not name and is_ip(unit), not name and 14 <= len(digits) <= 19 and luhn(digits),
            not name and 7 <= len(digits) <= 15]


def link_keys(unit: str) -> set[str]:
    """What similar units have in common: an address's name, all digits, or the last seven, nine
    and ten of a longer number."""
    if "@" in unit:
        return {unit.partition("@")[0].lower() + "@"}
    digits = re.sub("[^0-9]", "", unit)
    return {digits[-n:] for n in (7, 9, 10, len(digits)) if n >= 7 and len(digits) >= n}


def links(found: list[tuple[int, int, int, str]]) -> list[tuple[int, int]]:
    """Each unit and the last one before it with a common key: as connected as all pairs."""
    last: dict[str, int] = {}
    out = set()
    for i, unit in enumerate(found):
        for key in link_keys(unit[3]):
            if key in last:
                out.add((last[key], i))
            last[key] = i
    return sorted(out)


class SkipChain:
    """Potentials (as logarithms) estimated from counts, and the labelling of a text's units."""

    def __init__(self, counts: dict[tuple[str, str, str], int]) -> None:
        n = len(LABELS)
        prior = np.where(np.arange(n) == 0, 0.9, 0.1 / (n - 1))
        of = defaultdict(prior.copy)
        for (what, key, label), count in counts.items():
            if what == "shape":
                of[key][LABELS.index(label)] += count
        self.shapes = {key: np.log(x / x.sum()) for key, x in of.items()}
        self.unseen = np.log(prior)
        chain, skip = np.ones((n, n)), np.full((n, n), 0.1) + 20 * np.eye(n)
        for (what, key, label), count in counts.items():
            if what != "shape":
                table = chain if what == "chain" else skip
                table[LABELS.index(key), LABELS.index(label)] += count
        # How much likelier two labels meet than by chance.
        self.chain, self.skip = (np.log(t * t.sum() / t.sum(1, keepdims=True) / t.sum(0)) for t in (chain, skip))

    def label(self, found: list[tuple[int, int, int, str]], rounds: int = 50) -> np.ndarray:
        """Each unit's label probabilities by loopy belief propagation. Messages that haven't settled
        after ``rounds`` rounds are used as they are then; they are damped, so that they hardly
        swing."""
        n = len(LABELS)
        own = np.array([np.where(possible(u[3]), self.shapes.get(shape(u[3]), self.unseen), -50.0) if u[2] < 0
                        else np.where(np.arange(n) == u[2], 0.0, -50.0) for u in found])
        skips = links(found)
        pairs = [(i, i + 1) for i in range(len(found) - 1)] + skips
        if not pairs:
            return np.exp(own)
        a, b = np.array(pairs).T
        tables = np.array([self.chain] * (len(found) - 1) + [self.skip] * len(skips))
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(a))
        messages = np.zeros((len(source), n))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, target, messages)
            new = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + tables, axis=1)
            new = (new - np.logaddexp.reduce(new, axis=1, keepdims=True) + messages) / 2
            if np.abs(new - messages).max() < 1e-4:
                break
            messages = new
        belief = own.copy()
        np.add.at(belief, target, messages)
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))


def personal_data(text: str, field: SkipChain) -> list[Span]:
    """All findings of a text in order. Only links to known entities add any, so texts without one
    need no labelling."""
    known = patterns(text)
    found = units(text, known) if known else []
    if all(label >= 0 for _, _, label, _ in found):  # nothing that a known entity could label
        return known
    more = [(LABELS[int(p.argmax())], start, end) for (start, end, label, _), p
            in zip(found, field.label(found), strict=True) if label < 0 and p.argmax() > 0]
    return in_order(known + more, KINDS)


def count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often shapes have labels, and labels meet as neighbours or over skip links."""
    counts: dict[tuple[str, str, str], int] = defaultdict(int)
    for batch in batches:
        for text in batch["text"].to_pylist():
            found = units(text or "", patterns(text or ""))
            labels = [LABELS[max(0, u[2])] for u in found]
            pairs = links(found)
            # What repeats a known entity is for the links to judge, not a case against its shape.
            repeats = {i for pair in pairs if labels[pair[0]] != labels[pair[1]] for i in pair}
            for i, label in enumerate(labels):
                if label != "other" or i not in repeats:
                    counts["shape", shape(found[i][3]), label] += 1
            for a, b in zip(labels, labels[1:], strict=False):
                counts["chain", a, b] += 1
            for i, j in pairs:
                if found[i][3] == found[j][3]:
                    counts["skip", labels[i], labels[j]] += 1
    if counts:
        yield pa.record_batch([*(pa.array(x) for x in zip(*counts, strict=True)),
                               pa.array(counts.values(), pa.int64())], ["what", "key", "label", "n"])


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = TRAINING_ROWS) -> SkipChain:
    """Estimate the potentials from about ``rows`` rows, picked by the hash of id and text, so that
    copies of a text don't come all together. The counts come to one row per shape and label."""
    share = math.ceil(docs.count() / rows) or 1
    text = F.col(text_col)
    counts = (docs.where(F.pmod(F.xxhash64(id_col, text), F.lit(share)) == 0).select(text.alias("text"))
              .mapInArrow(count_labels, "what string, key string, label string, n long")
              .groupBy("what", "key", "label").agg(F.sum("n").alias("n")))
    return SkipChain({(r.what, r.key, r.label): r.n for r in counts.collect()})


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id column, ``spans`` (kind, start, end) of all findings in the whole text, and
    ``known``, those that the patterns find alone.

    A null text is empty and has none. Rows are searched one by one, so repeated rows and null
    ids simply appear again in the result. An empty table gives an empty result.
    """
    field = train(docs, id_col, text_col)
    return find_spans(docs, {"spans": partial(personal_data, field=field), "known": patterns}, id_col, text_col)
