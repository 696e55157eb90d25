"""Quality rules learned from labelled text statistics.

Sequential covering finds one rule after the other: a conjunction of thresholds that covers
low-quality documents and few others. A rule is grown on one part of the labelled rows by the
condition that gains most, then pruned on the other part; what it covers is set aside and the
next rule is learned from the rest. The ordered rules become one Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.arrow import map_slices
from quire.llm.labelled import training_labels
from quire.llm.shingles import mix
from quire.session import cut_lineage

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
              "n_capitals", "n_marks")

#: What rules put thresholds on, as expressions over the statistics.
FEATURES = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_a_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "marks_a_word": "n_marks / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold``, or ``feature < threshold`` where ``above`` is false."""

    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values >= self.threshold if self.above else values < self.threshold

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.6g}"


def text_statistics(docs: DataFrame) -> DataFrame:
    """Count ``STATISTICS`` over each whole text, one row per input row with its ``doc_id``.

    Words are runs without ASCII white space. ``word_chars`` are their code points,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal
    an earlier line, ``n_repeat_words`` the words inside three-word windows found more than
    once, ``n_lines`` the lines with a word, ``n_capitals`` the letters A-Z and ``n_marks`` the
    characters ``!?``. A null text has none of anything.
    """
    def count(columns):
        ids, texts = columns
        return ids, *zip(*map(_count, texts), strict=True)

    return map_slices(docs.select("doc_id", F.col("text").cast("binary")), count,
                      "doc_id long, " + ", ".join(f"{name} long" for name in STATISTICS), 1)


def _count(text: bytes | None) -> tuple[int, ...]:
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    blanks = sum(map(text.count, (b" ", b"\t", b"\n", b"\r", b"\x0b", b"\x0c")))
    data = np.frombuffer(text, np.uint8)
    return (len(words), len(text.decode()) - blanks, sum(text.count(b"%c" % c) for c in b"#*$%&|<>"),
            len(lines) - len(set(lines)), _repeated_words(words), len(lines),
            int(np.count_nonzero((data >= 65) & (data <= 90))), text.count(b"!") + text.count(b"?"))


def _repeated_words(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    windows = mix(mix(mix(hashes[:-2]) + hashes[1:-1]) + hashes[2:])
    _, group, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[group] > 1)
    covered = np.zeros(len(words), dtype=bool)
    for step in range(3):
        covered[starts + step] = True
    return int(covered.sum())


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, seed: int = 5,
                max_rules: int = 12, precision: float = 0.9) -> list[list[Condition]]:
    """Learn ordered rules for rows where ``bad`` is true. A rule is kept while, on the rows it
    was pruned on, at least ``precision`` of what it covers is bad. Without rows of both kinds
    there are no rules."""
    part = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left, rules = np.ones(len(bad), dtype=bool), []
    while len(rules) < max_rules and (bad & left & part).any() and (~bad & left).any():
        rule = _prune(_grow(table, bad, left & part), table, bad, left & ~part)
        covered = _covered(rule, table) & left
        proof = covered & ~part
        if not rule or not proof.any() or bad[proof].mean() < precision:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def _covered(rule: list[Condition], table: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(table.values()))), dtype=bool)
    for condition in rule:
        out &= condition.holds(table)
    return out


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> list[Condition]:
    """Add the condition of the greatest information gain until no good row is covered."""
    rule, covered = [], rows.copy()
    while (covered & ~bad).any() and len(rule) < 5:
        gain, best = max((_best_threshold(name, values[covered], bad[covered])
                          for name, values in table.items()), key=lambda found: found[0])
        if gain <= 0:
            break
        rule.append(best)
        covered &= best.holds(table)
    return rule


def _best_threshold(name: str, values: np.ndarray, bad: np.ndarray) -> tuple[float, Condition]:
    order = np.argsort(values, kind="stable")
    values, bad = values[order], bad[order]
    cuts = np.flatnonzero(np.diff(values) > 0) + 1
    if not len(cuts):
        return 0.0, Condition(name, True, float("-inf"))
    below, total = np.cumsum(bad)[cuts - 1], bad.sum()
    base = np.log2(total / len(bad))
    best = (0.0, Condition(name, True, float("-inf")))
    for above, hits, size in ((True, total - below, len(bad) - cuts), (False, below, cuts)):
        gains = hits * (np.log2(np.maximum(hits, 1e-9) / size) - base)
        at = int(np.argmax(gains))
        if gains[at] > best[0]:
            middle = (values[cuts[at] - 1] + values[cuts[at]]) / 2
            best = (float(gains[at]), Condition(name, above, float(middle)))
    return best


def _prune(rule: list[Condition], table: dict[str, np.ndarray], bad: np.ndarray,
           rows: np.ndarray) -> list[Condition]:
    """Cut last conditions off while that improves (bad - good) / covered on unseen rows."""
    def worth(some: list[Condition]) -> float:
        covered = _covered(some, table) & rows
        return 2 * bad[covered].mean() - 1 if covered.any() else -1.0

    return max((rule[:size] for size in range(len(rule), 0, -1)), key=worth, default=[])


def verdict(rules: list[list[Condition]]) -> Column:
    """False for rows that a rule covers, in the order of the rules, else true."""
    out = F.lit(None).cast("boolean")
    for rule in rules:
        every = F.lit(True)
        for condition in rule:
            every = every & condition.column()
        out = F.coalesce(out, F.when(every, F.lit(False)))
    return F.coalesce(out, F.lit(True))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000
                        ) -> tuple[DataFrame, list[list[Condition]]]:
    """Judge every document by base rules and by rules learned from labelled ones.

    Needs ``doc_id`` and ``text``; ``labels`` holds ``doc_id`` and ``quality`` (1 is good). At
    most ``sample_rows`` labelled rows reach the driver, as statistics only. Returns the
    statistics with ``base_failed`` (under 50 words, or over half of them in repeated windows)
    and ``kept``, one row per input row, and the learned rules. Without labels of both kinds
    only the base rules judge.
    """
    statistics = cut_lineage(text_statistics(docs))
    known = (statistics.join(training_labels(labels, sample_rows), "doc_id")
             .selectExpr("doc_id", "quality", *(f"{e} as {n}" for n, e in FEATURES.items()))
             .toPandas().sort_values(["doc_id", *FEATURES]))
    rules = learn_rules({name: known[name].to_numpy(dtype=float) for name in FEATURES},
                        known["quality"].to_numpy() == 0) if len(known) else []
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return (statistics.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & verdict(rules))), rules
