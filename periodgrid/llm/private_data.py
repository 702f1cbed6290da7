"""Finding and masking personal data: e-mail addresses, IP addresses, payment cards and phone numbers.

Strict patterns give the base spans. They are precise, but miss data written in other ways: two cards
side by side, a phone number without its country code, an address at an international domain. So generous
patterns propose further spans, which may overlap, and boosted trees judge each by its form and
surroundings.

The trees need no labelled texts. They learn from the proposals that cover a base span of their kind
which properties such data have, and so recognise it where the strict patterns failed. Half of
the documents fit the trees; the other half set, for each kind, the lowest score whose proposals are
right often enough. Properties are yes or no, so counts of their combinations over all documents are all
that leaves the cluster.

Everything that touches texts is a built-in column expression.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]

#: Loops are possessive and starts are tied to the beginning of a run, which changes no match but keeps
#: long runs of digits or letters from taking quadratic time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENEROUS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){0,8}",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{4,5})(?![0-9])",
    "phone": r"(?:\+[0-9]{1,3}[\x20.-]?(?:\(?[0-9]{2,4}\)?[\x20.-]?){2}[0-9]{3,4}|\+[0-9]{2,3}[\x20.-][0-9](?:[\x20.-][0-9]{2}){4}"
    r"|(?<![0-9])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4})(?![0-9])",
}
BYTE_PARTS = r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"

#: Characters before a proposal in which its surroundings are looked up.
CONTEXT = 24
#: Depth-two trees, the share of its correction that each one makes, and the least number of proposals in a branch.
TREES, RATE, LEAST_IN_BRANCH = 24, 0.4, 5
#: Least share of right proposals above a kind's threshold.
PRECISION = 0.9

_SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern as spans. What lies between them, found by splitting the text at them, tells where they start."""

    def placed(values: Column) -> Column:
        between = F.slice(F.split(text, pattern), 1, F.size(values))

        def add(done: Column, part: Column) -> Column:
            return _let(done["at"] + F.length(part["between"]), lambda start: _let(start + F.length(part["value"]), lambda end: F.struct(
                end.alias("at"),
                F.concat(done["spans"], F.array(F.struct(
                    F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["value"].alias("value")
                ))).alias("spans"),
            )))

        parts = F.zip_with(between, values, lambda b, v: F.struct(b.alias("between"), v.alias("value")))
        return F.aggregate(parts, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda done: done["spans"])

    nothing = F.array().cast(_SPAN)
    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda v: F.when(F.size(v) > 0, placed(v)).otherwise(nothing))


def _valid(span: Column) -> Column:
    """Whether a strict match is what its kind asks for."""
    digits = _digits(span["value"])
    return (
        F.when(span["kind"] == "ip", span["value"].rlike(BYTE_PARTS))
        .when(span["kind"] == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
        .when(span["kind"] == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _properties(text: Column, span: Column) -> dict[str, Column]:
    value, digits = span["value"], _digits(span["value"])
    before = F.lower(F.substring(text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)), F.least(span["start"], F.lit(CONTEXT))))
    after = F.substring(text, span["end"] + 1, F.lit(1))
    return {
        "check_digit": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "named_domain": value.rlike(r"@.+\.\p{L}{2,}$"),
        "grouped": value.rlike(r"[\x20().-]"),
        "free_before": before.rlike(r"(?:^|[\s(\[<:;,+]|\+[0-9]{1,3}[\x20-])$"),
        "free_after": after.rlike(r"^(?:$|[^\p{L}\p{N}@_-])"),
        "announced": before.rlike(r"phone|tel|call|fax|mobile|card|visa|pay|mail|contact|host|server|address"),
        "assigned": before.rlike("[=\"']\\s*$"),
    }


PROPERTIES = ["check_digit", "named_domain", "grouped", "free_before", "free_after", "announced", "assigned"]


def _overlap(one: Column, other: Column) -> Column:
    return (one["start"] < other["end"]) & (other["start"] < one["end"])


def find_spans(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``row`` (a struct of all columns but the text), ``text``, ``base`` (strict spans) and ``proposed`` (generous ones with their properties).

    Spans count code points from 0, with the end exclusive. A null text has none.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    # Every pattern needs a digit or an @, which most texts lack.
    some = text.rlike("[0-9@]")
    strict = F.concat(*(_matches(text, k, STRICT[k]) for k in KINDS))
    generous = F.filter(
        F.concat(*(_matches(text, k, GENEROUS[k]) for k in KINDS)), lambda s: (s["kind"] != "ip") | s["value"].rlike(BYTE_PARTS)
    )

    def described(span: Column) -> Column:
        named = [F.coalesce(p, F.lit(False)).alias(n) for n, p in _properties(text, span).items()]
        return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), *named)

    flags = "".join(f",{p}:boolean" for p in PROPERTIES)
    nothing = F.array().cast(f"array<struct<kind:string,start:int,end:int{flags}>>")
    rest = [F.col(f"`{c}`") for c in documents.columns if c != text_column]
    return documents.select(
        F.struct(F.lit(0).alias("_"), *rest).alias("row"), F.col(text_column).alias("text"),
        F.when(some, F.filter(strict, _valid)).otherwise(F.array().cast(_SPAN)).alias("base"),
        F.when(some, F.transform(generous, described)).otherwise(nothing).alias("proposed"),
    )


#: A tree: a property, then for "yes" and for "no" a further property with its two values, or one value for both.
Tree = tuple[str, tuple[str, float, float], tuple[str, float, float]]
Counts = dict[tuple[str, ...], list[float]]


def fit_trees(counts: Counts) -> list[Tree]:
    """Gradient boosting on combinations of properties: true names -> [wrong, right] proposals."""
    names = [*PROPERTIES, *KINDS]
    score: dict[tuple[str, ...], float] = defaultdict(float)
    trees: list[Tree] = []

    def branch(rows: list[tuple[str, ...]], slope: dict, curve: dict) -> tuple[float, float, float]:
        """Gain, value and weight of one leaf."""
        g, h, n = sum(slope[r] for r in rows), sum(curve[r] for r in rows), sum(sum(counts[r]) for r in rows)
        return (g * g / (h + 1), RATE * g / (h + 1), n)

    def best(rows: list[tuple[str, ...]], slope: dict, curve: dict) -> tuple[float, tuple[str, float, float]]:
        whole = branch(rows, slope, curve)
        found = (whole[0], (names[0], whole[1], whole[1]))
        for name in names:
            yes, no = (branch([r for r in rows if (name in r) is want], slope, curve) for want in (True, False))
            if min(yes[2], no[2]) >= LEAST_IN_BRANCH and yes[0] + no[0] > found[0] + 1e-9:
                found = (yes[0] + no[0], (name, yes[1], no[1]))
        return found

    for _ in range(TREES if counts else 0):
        chance = {r: 1 / (1 + math.exp(-score[r])) for r in counts}
        slope = {r: n[1] - sum(n) * chance[r] for r, n in counts.items()}
        curve = {r: sum(n) * chance[r] * (1 - chance[r]) for r, n in counts.items()}
        splits = []
        for name in names:
            yes, no = (best([r for r in counts if (name in r) is want], slope, curve) for want in (True, False))
            splits.append((yes[0] + no[0], (name, yes[1], no[1])))
        tree = max(splits, key=lambda s: s[0])[1]
        trees.append(tree)
        for row in counts:
            name, yes, no = tree
            leaf = yes if name in row else no
            score[row] += leaf[1] if leaf[0] in row else leaf[2]
    return trees


def tree_score(trees: list[Tree], row: tuple[str, ...]) -> float:
    total = 0.0
    for name, yes, no in trees:
        leaf = yes if name in row else no
        total += leaf[1] if leaf[0] in row else leaf[2]
    return total


def thresholds(trees: list[Tree], counts: Counts) -> dict[str, float]:
    """Per kind, the score above which at least :data:`PRECISION` of its proposals are right; none if there is no such score.

    It lies halfway to the next lower score that was seen or, below the lowest, halfway to even odds, so that
    rare combinations of properties are not left out.
    """
    found = {}
    for kind in KINDS:
        wrong = right = 0.0
        scored = sorted(((tree_score(trees, r), *n) for r, n in counts.items() if kind in r), reverse=True)
        for at, (score, bad, good) in enumerate(scored):
            wrong, right = wrong + bad, right + good
            lower = scored[at + 1][0] if at + 1 < len(scored) else min(score, 0.0)
            if (lower < score or at + 1 == len(scored)) and right and right >= PRECISION * (right + wrong):
                found[kind] = (score + lower) / 2 - 1e-9
    return found


def learn(found: DataFrame) -> tuple[list[Tree], dict[str, float]]:
    """Trees and thresholds from all documents of :func:`find_spans`."""
    half = F.xxhash64(F.size("proposed"), "proposed") % 2 == 0
    label = F.exists("base", lambda b: (b["kind"] == F.col("p.kind")) & _overlap(b, F.col("p")))
    rows = (
        found.where(F.size("proposed") > 0).select("base", half.alias("half"), F.explode("proposed").alias("p"))
        .groupBy("half", label.alias("right"), "p.kind", *(f"p.{p}" for p in PROPERTIES)).count().collect()
    )
    counts: dict[bool, Counts] = {True: defaultdict(lambda: [0.0, 0.0]), False: defaultdict(lambda: [0.0, 0.0])}
    for row in rows:
        true = (row["kind"], *(p for p in PROPERTIES if row[p]))
        counts[row["half"]][true][row["right"]] += row["count"]
    trees = fit_trees(counts[True])
    return trees, thresholds(trees, counts[False])


def _chosen(trees: list[Tree], limits: dict[str, float]) -> Column:
    """The proposals that score high enough and touch neither a base span nor each other."""
    def has(span: Column, name: str) -> Column:
        return span["kind"] == name if name in KINDS else span[name]

    def good(span: Column) -> Column:
        if not limits:
            return F.lit(False)
        score = F.lit(0.0)
        for name, yes, no in trees:
            score = score + F.when(has(span, name), F.when(has(span, yes[0]), yes[1]).otherwise(yes[2])).otherwise(
                F.when(has(span, no[0]), no[1]).otherwise(no[2]))
        limit = F.lit(math.inf)
        for kind, least in limits.items():
            limit = F.when(span["kind"] == kind, least).otherwise(limit)
        return (score >= limit) & ~F.exists("base", lambda b: _overlap(b, span))

    plain = F.transform(F.filter("proposed", good), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    return F.aggregate(F.array_sort(plain), none, lambda done, s: F.when(
        F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) <= s["start"], F.concat(done, F.array(s))).otherwise(done))


def _listed(spans: Column) -> Column:
    """Spans as kind, start and end, by kind as in :data:`KINDS` and then by start."""
    order = F.array(*(F.lit(k) for k in KINDS))
    keyed = F.transform(spans, lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def find_private_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """One row per input row: ``row`` (a struct of all its columns but the text), ``text``, ``base_spans`` and ``spans``.

    Both are arrays of (kind, start, end); ``spans`` has the strict spans and the learned ones. A null text stays null and has
    no spans. Repeated rows are judged alike, and other columns may have any names.
    """
    trees, limits = learn(find_spans(documents.select(F.col(text_column).alias("text"))))
    plain = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return find_spans(documents, text_column).select(
        "row", "text", _listed(F.col("base")).alias("base_spans"), _listed(F.concat(plain, _chosen(trees, limits))).alias("spans")
    )


def mask(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets. Of overlapping spans, the first one counts."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        masked = F.concat(done["text"], between, F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.when(s["start"] >= done["at"], F.struct(s["end"].alias("at"), masked.alias("text"))).otherwise(done)

    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(by_place, start, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))))
