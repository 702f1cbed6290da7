"""Quality filtering by rules that vote.

No single rule decides. Each looks at one property of a text and votes for good,
votes for poor, or abstains. How far a vote can be trusted is not set by hand: expectation-maximisation
estimates, over the votes on all documents, how often each rule votes each way on good and on poor texts.
Bayes' rule then gives every text a probability of being good.

The votes of six rules have at most 3^6 combinations, so the estimate needs only their counts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters", "n_marks"]

#: Shortest text, in words, and largest share of repeated words, in percent, of a text that may stay.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Least probability of being good that keeps a text.
LEAST_GOOD = 0.5
#: How the estimate starts: the share of poor texts, and the shares of votes for (poor, good) that a rule
#: gives to poor and to good texts. A poor text is mostly poor in one way, so most rules still find it good;
#: a good text hardly ever earns a vote against it.
START_POOR, START_ON_POOR, START_ON_GOOD = 0.1, (0.2, 0.75), (0.003, 0.95)
ROUNDS = 100

#: Each rule: a ratio of two measures, the value up to which it votes for good, and that from which it votes for poor.
RULES: dict[str, tuple[str, str, float, float]] = {
    "symbols": ("n_symbols", "n_words", 0.05, 0.3),
    "repeated_words": ("n_repeat_words", "n_words", 0.15, 0.4),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.1, 0.4),
    "capitals": ("n_capitals", "n_letters", 0.2, 0.5),
    "marks": ("n_marks", "n_words", 0.1, 0.4),
    "word_length": ("word_chars", "n_words", 12.0, 20.0),
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more, the first one included."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def measure_text(text: bytes) -> tuple[int, ...]:
    """The :data:`MEASURES` of one UTF-8 text; words are runs without ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    shouted = text.translate(None, bytes(set(range(256)) - set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")))
    letters = len(text) - len(text.translate(None, b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    squeezed = text.translate(None, WHITE_SPACE)
    return (
        len(words),
        len(squeezed.decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(shouted),
        letters,
        text.count(b"!") + text.count(b" | "),
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [measure_text(bytes(text.as_buffer())) for text in batch.column("text")]
        columns = zip(*found, strict=True) if found else [()] * len(MEASURES)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *(pa.array(c, pa.int64()) for c in columns)], names=["row", *MEASURES]
        )


def measure(documents: DataFrame, text_column: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``row``, a struct of the columns ``carry`` (all, if None), and the :data:`MEASURES` of each text.

    A null text is empty. Column names may be the same as those of measures.
    """
    carried = [F.col(f"`{c}`") for c in (documents.columns if carry is None else carry)]
    texts = documents.select(F.struct(*carried).alias("row"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    schema = texts.select("row").schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    return texts.mapInArrow(_measure, schema)


def votes() -> dict[str, Column]:
    """Per rule: 1 for good, -1 for poor, 0 if it abstains. A text without what a rule looks at earns no vote."""
    out = {}
    for rule, (part, whole, good, poor) in RULES.items():
        share = F.try_divide(F.col(part), F.col(whole))
        out[rule] = F.when(share <= good, 1).when(share >= poor, -1).otherwise(0)
    return out


def estimate(counts: Mapping[tuple[int, ...], int]) -> tuple[float, list[dict[int, float]]]:
    """Log odds of being good, before any vote and per rule and vote, from the number of texts with each set of votes."""
    total = sum(counts.values())
    poor, rules = START_POOR, len(RULES)

    def start(shares: tuple[float, float]) -> dict[int, float]:
        return {-1: shares[0], 1: shares[1], 0: 1 - sum(shares)}

    on_poor, on_good = [start(START_ON_POOR)] * rules, [start(START_ON_GOOD)] * rules
    for _ in range(ROUNDS if total else 0):
        weight = {}
        for given, n in counts.items():
            bad = math.log(poor) + sum(math.log(on_poor[r][v]) for r, v in enumerate(given))
            good = math.log(1 - poor) + sum(math.log(on_good[r][v]) for r, v in enumerate(given))
            weight[given] = n / (1 + math.exp(min(700.0, good - bad)))
        bad_total = sum(weight.values())
        poor = min(max((bad_total + 1) / (total + 10), 1e-6), 0.5)

        def shares(of: Mapping[tuple[int, ...], float], first: tuple[float, float], trust: float) -> list[dict[int, float]]:
            """Shares of votes, where the start counts as ``trust`` texts."""
            whole = trust + sum(of.values())
            return [
                {v: (trust * s + sum(w for g, w in of.items() if g[r] == v)) / whole for v, s in start(first).items()}
                for r in range(rules)
            ]

        on_poor = shares(weight, START_ON_POOR, 2)
        # That good texts are rarely voted poor is what tells the two kinds apart, so it weighs as much as all texts.
        on_good = shares({g: n - weight[g] for g, n in counts.items()}, START_ON_GOOD, 10 + total)
    return math.log((1 - poor) / poor), [
        {v: math.log(on_good[r][v] / on_poor[r][v]) for v in (-1, 0, 1)} for r in range(rules)
    ]


def base_failed() -> Column:
    """Whether a measured text is too short or mostly repetition, which no vote can outweigh."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def good_probability(measured: DataFrame) -> Column:
    """An expression for the probability that a measured text is good.

    It is fitted to all of ``measured`` but the texts that fail anyway: these break many rules
    at once, and would hide those that break a single one.
    """
    given = votes()
    counts = measured.where(~base_failed()).groupBy(*(v.alias(r) for r, v in given.items())).count().collect()
    prior, weights = estimate({tuple(c[: len(given)]): c["count"] for c in counts})
    odds = F.lit(prior)
    for vote, weight in zip(given.values(), weights, strict=True):
        odds = odds + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
    return 1 / (1 + F.exp(-odds))


def judged(measured: DataFrame, probability: Column) -> DataFrame:
    """Adds base_failed, good_probability and kept."""
    return measured.withColumns({"base_failed": base_failed(), "good_probability": probability}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("good_probability") >= LEAST_GOOD)
    )
