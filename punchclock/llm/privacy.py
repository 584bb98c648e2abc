"""Find and redact personal data: fixed rules, and candidates judged by boosted trees.

Fixed rules find e-mail, IP, card and international phone numbers, and what they find always
counts. Beside them, generous patterns propose further spans that may overlap: written-out
addresses, local phone numbers, identity numbers and access keys. Boosted trees score each by
its format and the words before it, and a threshold per kind decides.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from punchclock.llm.boosting import BoostedTrees
from punchclock.llm.texts import add_text_columns

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "id", "secret")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

CANDIDATES = (
    ("email", re.compile(r"\b[\w.+-]{1,64} ?(?:\(at\)|\[at\]| at ) ?[\w-]{1,63}(?: ?(?:\(dot\)|\[dot\]| dot |\.) ?[A-Za-z]{2,12}){1,3}\b", re.A)),
    ("phone", re.compile(r"(?<![\w+])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,5}){1,4}(?!\w)", re.A)),
    ("id", re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", re.A)),
    ("secret", re.compile(r"(?<![\w/+=-])[\w/+=-]{16,}", re.A)),
)
CUES = (
    re.compile(r"(?i)secret|token|key|passw|api|credential|auth"),
    re.compile(r"(?i)phone|tel\b|tel[.:]|call|fax|mobile|cell|dial"),
    re.compile(r"(?i)ssn|social security|identity|passport|tax id"),
    re.compile(r"(?i)mail|contact|write to|reach"),
)
# What gives a value to a name such as "api_key", right before the value.
ASSIGNED = re.compile(r"(?i)(?:secret|token|key|passw|api|credential|auth)\w*[\"']? ?(?:[:=]|is) ?[\"']?$")
CASE_CHANGE = re.compile(r"[a-z](?=[A-Z])|[A-Z](?=[a-z])")
CONSONANTS = re.compile(r"(?i)[b-df-hj-np-tv-xz]+")
# Parts of harmless names in the made-up examples.
WORDS = (
    "get set user name http response request factory builder string config service client manager handler index "
    "message table column value default session context connection exception abstract application controller "
    "between international research university development social system network world health history school "
    "public private window button event listener thread process buffer stream length search result"
).split()

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """What the fixed rules find, leftmost first per kind, in one pass over the text each."""
    found = []
    free = 0
    at = text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((start, domain.end(), "email"))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    if not DIGIT.search(text):
        return found
    for m in DOTTED.finditer(text):
        parts, start = m[0].split("."), m.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in four):
                found.append((start, end, "ip"))
            start = end + 1
    for kind, pattern, least, most in (("card", CARD, 12, 19), ("phone", PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = "".join(filter(str.isdigit, m[0]))
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                found.append((*m.span(), kind))
    return found


def candidate_spans(text: str) -> list[Span]:
    """Spans that may be personal data."""
    patterns = CANDIDATES if DIGIT.search(text) else (*CANDIDATES[: bool(re.search(r"\bat\b", text))], CANDIDATES[-1])
    spans = [(*m.span(), kind) for kind, pattern in patterns for m in pattern.finditer(text)]
    return [s for s in spans if s[2] != "secret" or _may_be_secret(text, s[0], s[1])]


def _may_be_secret(text: str, start: int, end: int) -> bool:
    """Whether a long word has a digit, or letters of both cases, or is the value of a key."""
    value = text[start:end]
    mixed = not value.islower() and not value.isupper() and any(map(str.isalpha, value))
    return mixed or bool(DIGIT.search(value) or ASSIGNED.search(text[max(0, start - 30) : start]))


def features(text: str, span: Span) -> list[float]:
    """Format of the span, and what stands around it."""
    start, end, kind = span
    value, before = text[start:end], text[max(0, start - 30) : start]
    digits, letters, upper = (sum(map(test, value)) for test in (str.isdigit, str.isalpha, str.isupper))
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
    groups = re.findall(r"\d+", value)
    vowels = sum(map(value.lower().count, "aeiou"))
    return [
        KINDS.index(kind), end - start, digits, digits / len(value), upper / max(letters, 1), changes / len(value),
        len(set(value)), len(groups), max(map(len, groups), default=0), len(groups[-1]) if groups else 0,
        value.startswith("("), value.count("-") + value.count("/"), "(" in value or "[" in value, " dot " in value,
        before[-1:] in ("=", ":", '"', "'") or before[-2:] in (": ", "= ", '= "'),
        *(bool(cue.search(before)) for cue in CUES),
        vowels / max(letters, 1), len(CASE_CHANGE.findall(value)) / len(value), max(map(len, CONSONANTS.findall(value)), default=0),
    ]


def made_up_examples(count: int, seed: int = 23) -> list[tuple[str, Span, int]]:
    """Invented texts, each with a span and whether it is personal data."""
    rng = random.Random(seed)
    pick = rng.choice
    number = lambda n: "".join(pick("0123456789") for _ in range(n))
    token = lambda signs, low, high: "".join(pick(signs) for _ in range(rng.randint(low, high)))
    word = lambda: token("aeioulnrstm", 3, 9)
    several = lambda join, form=str: join.join(form(pick(WORDS)) for _ in range(rng.randint(3, 5)))
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    personal = {
        "email": lambda: (pick(["mail ", "contact ", "", "write to "]), f"{word()}{pick(['(at)', ' (at) ', ' [at] ', ' at '])}{word()}{pick([' dot ', '(dot)', ' [dot] '])}{pick(['com', 'org', 'net'])}"),
        "phone": lambda: (pick(["phone ", "call ", "Tel: ", "fax ", "mobile "]), pick(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}"]).format(number(3), number(3), number(4))),
        "id": lambda: (pick(["SSN ", "social security number ", "SSN: ", ""]), f"{number(3)}-{number(2)}-{number(4)}"),
        "secret": lambda: (pick(['token = "', "api_key=", "secret: ", "password ", 'key = "', "auth ", ""]), pick([token("0123456789abcdef", 32, 40), "AKIA" + token(signs[:26] + signs[52:], 16, 16), token(signs, 24, 40)])),
        "secret without digits": lambda: (pick(['token = "', "api_key=", "secret: ", "token: ", 'key = "', "auth ", ""]), pick([token(signs[:52], 16, 32), token(signs[:52], 16, 32), token(signs[26:52], 20, 32), token(signs[:26], 20, 32)])),
    }
    harmless = {
        "email": lambda: (pick(["we met ", "look ", "they were "]), f"{word()} at {word()}.{pick(['The', 'In', 'and', 'It'])}"),
        "phone": lambda: (pick(["on ", "from ", "about ", "in ", "score "]), pick([f"{number(4)}-{number(2)}-{number(2)}", f"{number(2)}/{number(2)}/{number(4)}", f"{number(2)}.{number(2)}", f"{number(4)}-{number(4)}", f"{number(3)} {number(3)}", f"{number(2)} {number(2)} {number(2)}"])),
        "secret": lambda: (pick(["see ", "the ", "in ", "file "]), pick([f"{word()}-{word()}-{word()}-{number(rng.randint(1, 4))}", f"{word()}/{word()}/{word()}/{number(4)}", number(rng.randint(16, 22)), f"{word()}{word()}{word()}{word()}{number(1)}"])),
        "secret without digits": lambda: (pick(["see ", "the ", "in ", 'key = "', "token: ", "key: ", "auth = "]), pick([several("", str.title), pick(WORDS) + several("", str.title), several("-", str.title), several("/", pick([str, str.title])), several("_", pick([str, str.upper])), several("-")])),
    }
    examples = []
    while len(examples) < count:
        label = rng.randrange(2)
        kind = pick(list(personal if label else harmless))
        lead, value = (personal if label else harmless)[kind]()
        text = f"{word()} {word()} {lead}{value} {word()}"
        start = text.index(value, len(text) - len(value) - 10 if len(text) > len(value) + 10 else 0)
        spans = [s for s in candidate_spans(text) if s[0] < start + len(value) and s[1] > start]
        examples += [(text, s, label) for s in spans if s[2] == kind.split()[0]]
    return examples


@dataclass
class Detector:
    trees: BoostedTrees
    thresholds: dict[str, float]

    def spans(self, text: str, rules: list[Span]) -> list[Span]:
        """Candidates that pass their threshold and overlap neither a rule's span nor a surer one."""
        candidates = candidate_spans(text)
        if not candidates:
            return []
        scores = self.trees.predict(np.array([features(text, s) for s in candidates], float))
        sure = sorted((-p, s) for p, s in zip(scores.tolist(), candidates) if p >= self.thresholds[s[2]])
        edges = np.zeros(len(text) + 1, bool)
        for start, end, _ in rules:
            edges[start:end] = True
        chosen = []
        for _, span in sure:
            if not edges[span[0] : span[1]].any():
                edges[span[0] : span[1]] = True
                chosen.append(span)
        return chosen


def train_detector(count: int = 6_000, precision: float = 0.995) -> Detector:
    """Boost on two thirds of the examples; the rest sets each kind's threshold.

    A threshold is the lowest score from which on at least ``precision`` of the kept-aside
    examples of that kind are personal data, and 0.5 at least.
    """
    examples = made_up_examples(count)
    x = np.array([features(text, span) for text, span, _ in examples], float)
    y = np.array([label for *_, label in examples], float)
    aside = np.arange(len(y)) % 3 == 0
    trees = BoostedTrees().fit(x[~aside], y[~aside])
    scores = trees.predict(x)
    thresholds = {}
    for number, kind in enumerate(KINDS):
        own = np.flatnonzero(aside & (x[:, 0] == number))
        order = own[np.argsort(-scores[own])]
        right = np.flatnonzero(np.cumsum(y[order]) >= precision * np.arange(1, len(order) + 1))
        thresholds[kind] = max(0.5, float(scores[order[right[-1]]])) if len(right) else 1.1
    return Detector(trees, thresholds)


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("rule", IntegerType())]))


def _all_spans(text: str, detector: Detector) -> list[tuple[int, int, str, int]]:
    rules = rule_spans(text)
    found = [(*s, 1) for s in rules] + [(*s, 0) for s in detector.spans(text, rules)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def add_personal_spans(docs: DataFrame, detector: Detector, text_col: str = "text", out_col: str = "personal") -> DataFrame:
    """Append the personal data of each whole text: kind, start, end (exclusive) and rule.

    Positions count code points. ``rule`` is 1 for spans of the fixed rules, 0 for those the
    trees chose. Null and empty texts have none. A column named ``out_col`` is replaced.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("rule", pa.int32())]))

    def compute(texts: list[bytes]) -> list[pa.Array]:
        rows = [_all_spans(t.decode("utf-8", "replace"), detector) for t in texts]
        return [pa.array([[{"kind": k, "start": a, "end": b, "rule": r} for a, b, k, r in row] for row in rows], kind)]

    return add_text_columns(docs, text_col, StructType([StructField(out_col, SPANS)]), lambda: compute)


def redact(docs: DataFrame, detector: Detector, text_col: str = "text") -> DataFrame:
    """Replace personal data by its kind in brackets, such as ``[email]``; columns stay as they are.

    Of overlapping spans, the union is replaced, named after the first. Null texts stay null.
    """

    def clean(text: str) -> str:
        out, free = [], 0
        for start, end, kind, _ in _all_spans(text, detector):
            if start >= free:
                out += [text[free:start], f"[{kind}]"]
            free = max(free, end)
        return "".join([*out, text[free:]])

    known = docs.withColumn("_known", docs[f"`{text_col}`"].isNotNull())
    compute = lambda texts, known: [pa.array([clean(t.decode("utf-8", "replace")) if k else None for t, k in zip(texts, known)], pa.string())]
    return add_text_columns(known, text_col, StructType([docs.schema[text_col]]), lambda: compute, ("_known",)).select(*[f"`{c}`" for c in docs.columns])
