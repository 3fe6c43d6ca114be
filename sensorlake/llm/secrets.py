"""Search for credentials in texts: known forms, and strings that look random.

Beside three known forms, every long run of letters and digits is compared with random strings of
the encoding that its characters suggest, and with ordinary names of the same alphabet. Three
things tell them apart, and the evidence of all three is added up:

* frequencies: ordinary text uses some characters far more often than others;
* neighbours: in words, a letter depends on the one before it;
* runs of lower-case letters, upper-case letters and digits: ordinary names change between them
  rarely, random strings all the time.

The sum is the logarithm of a likelihood ratio, so it bounds the probability that an ordinary name
looks as random. A text's candidates are accepted by the Benjamini-Hochberg rule, so texts full of
long names don't collect chance findings. Strings that are too uneven or too correlated for random
ones, such as counted-up alphabets, are left out before.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from functools import cache
from itertools import accumulate

from pyspark.sql import DataFrame

from sensorlake.llm.spans import Span, find_spans, in_order, replace_spans

KNOWN = ("assign", "access", "hex")
KINDS = (*KNOWN, "random")

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII)  # or "ſ" and the Kelvin sign would pass for letters
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Runs that may be encoded bytes.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")

ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             "0123456789abcdefghijklmnopqrstuvwxyz",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_")
#: How rare each letter is after a letter, from a to z, in the words of program texts and their
#: descriptions: half bits, from A for none. The last row is for letters that begin a word.
RARITY = ("""NJIJONKPKPMHJHPJPGIGLMNMLP GKKMHMNNHKOFMMHLOIJLIOOPJO HNKLHNOHKQIJMNFMPJKHJOPPMQ HLLIEKMOGOPJMMILPKJKKNONNP
JMIHLKLOMPOIKHMKMGGHOLMJNP IMLLIHNOFQPIMMGLPIJJIOOPMP JMMNEMLJIQPJLJJMPHILJOPPOO FNMLFNOOHQMLLMGMPKLIKPOPLP
KLIJKLJPPPOIJEILPKHHOLPNQL GMKJFLMNIPLLLLGLQLHNGMNQOQ ILKLELLLGONJLKKKPLHKKNLPMQ HNMKFNOOGPOHNNGMPNJJJNPPJQ
FKNMFNOOHQOLKMHHPNJMKOOPNP INIHHKGOJPMMMLIMPMHGKKOPNP LKJINLLOLOMIIFKJQGJJILJNPP GNLLGMOKJQOHNNHJPGJIKNOPKP
MLMLNKOOMQOIMLOLLJIJCMNQPO GNJKFMLPGQMLKLHMPJIILNOPLQ KNJMFMNJHPLKMMJJNNIFJNMPLQ HNKLFLOJGQOLMMILOHJKLONOKO
JIKLJLLPJQPHIGMIQHHHPOPOQP FMLMDMNNGQPLLMJMQLKLOOMPMP GMLLGMNJFPMKLIHMPHILOOONPP JMIKHKOMIPOKJMLGOLKENNNKLO
JLKKILMOJQOIIIKFPKGHNMMNNM GNLMCMNMGQNMMNJMPMMKMPNPLL JJHIJJJKINNJJJLINIHJKLLMOO""").split()
#: How often a lower-case letter, a capital, a digit or a sign is followed by each of these in
#: ordinary names, and the same for names in one case.
MIXED = {"a": {"a": 0.85, "A": 0.04, "0": 0.02, "-": 0.09}, "A": {"a": 0.33, "A": 0.55, "0": 0.04, "-": 0.08},
         "0": {"a": 0.14, "A": 0.07, "0": 0.7, "-": 0.09}, "-": {"a": 0.65, "A": 0.15, "0": 0.15, "-": 0.05}}
ONE_CASE = {"a": {"a": 0.88, "0": 0.03, "-": 0.09}, "0": {"a": 0.21, "0": 0.7, "-": 0.09},
            "-": {"a": 0.8, "0": 0.15, "-": 0.05}}
#: Share of false findings allowed among a text's findings.
FALSE_DISCOVERIES = 0.001
#: Below this probability a test speaks against a random string.
NOT_RANDOM = 0.001


def normal_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


@cache
def cell_shares(size: int) -> list[float]:
    """The shares of an alphabet that fall into each of eight equal parts."""
    return [sum(x * 8 // size == c for x in range(size)) / size for c in range(8)]


def uniformity(places: list[int], size: int) -> float:
    """Probability that uniform characters are as uneven. Characters are counted in eight equal
    parts of the alphabet; the tail is Wilson and Hilferty's."""
    cells = [0] * 8
    for x in places:
        cells[x * 8 // size] += 1
    chi = sum((n - len(places) * p) ** 2 / (len(places) * p) for n, p in zip(cells, cell_shares(size), strict=True))
    return normal_tail(((chi / 7) ** (1 / 3) - (1 - 2 / 63)) / math.sqrt(2 / 63))


def serial_correlation(places: list[int]) -> float:
    """Probability that independent characters are as correlated with their neighbours."""
    n, mean = len(places), sum(places) / len(places)
    spread = sum((x - mean) ** 2 for x in places)
    if not spread:
        return 0.0
    r = sum((a - mean) * (b - mean) for a, b in zip(places, places[1:], strict=False)) / spread
    return 2 * normal_tail(abs(r + 1 / n) * math.sqrt(n))


def ordinary(text: str, alphabet: str) -> float:
    """Bound on the probability that an ordinary name of this alphabet looks as random: how much
    likelier the string is as such a name than as random characters, 1 at most."""
    one_case = not ("a" in alphabet and "A" in alphabet)
    follows = ONE_CASE if one_case else MIXED
    log, kind, letter = len(text) * math.log(len(alphabet)), "-", 26
    for c in text:
        before, kind = kind, "0" if c.isdigit() else "-" if not c.isalpha() else "A" if c.isupper() and not one_case else "a"
        log += math.log(follows[before][kind])
        if kind in "aA":
            if kind == "A" and before == "a":  # a new word
                letter = 26
            place = ord(c.lower()) - 97
            log -= (ord(RARITY[letter][place]) - 65) * math.log(2) / 2
            letter = place
        else:
            log -= math.log(10 if kind == "0" else 3)
            letter = 26
    return math.exp(min(log, 0.0))


def random_strings(text: str) -> list[Span]:
    """The runs of a text that pass for random strings."""
    tested = []
    for m in _CANDIDATE.finditer(text):
        own = m[0].rstrip("=")
        alphabet = next((a for a in ALPHABETS if set(own) <= set(a)), None)
        if alphabet is None or len(own) < 16:
            continue
        places = [alphabet.index(c) for c in own]
        random = min(uniformity(places, len(alphabet)), serial_correlation(places)) >= NOT_RANDOM
        tested.append((ordinary(own, alphabet) if random else 1.0, m.start(), m.end()))
    tested.sort()
    accepted = max((i for i, (p, _, _) in enumerate(tested, 1) if p <= FALSE_DISCOVERIES * i / len(tested)), default=0)
    return [("random", a, b) for _, a, b in tested[:accepted]]


def secrets(text: str) -> list[Span]:
    """All findings of a text in order. Random strings inside known forms aren't repeated."""
    known = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    known += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    known += [("hex", *m.span()) for m in _HEX.finditer(text)]
    known.sort(key=lambda s: s[1])
    starts, reach = [a for _, a, _ in known], [0, *accumulate((b for _, _, b in known), max)]
    # the furthest end of those that start before a string's own end
    more = [s for s in random_strings(text) if reach[bisect_left(starts, s[2])] <= s[1]]
    return in_order(known + more, KINDS)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id column and ``spans`` (kind, start, end) of all findings in the whole text.

    A null text is empty and has none. Rows are searched one by one, so repeated rows and null
    ids simply appear again in the result.
    """
    return find_spans(docs, {"spans": secrets}, id_col, text_col)


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every finding replaced by its kind in brackets; all rows and other columns
    stay."""
    return replace_spans(docs, secrets, text_col)
