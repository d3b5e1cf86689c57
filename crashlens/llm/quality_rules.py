"""Quality filtering by rules whose reliability is learned without labels.

Each rule votes that a text is good or bad, or abstains. Expectation
maximisation over the counts of all vote patterns estimates how often each rule
votes either way on good and on bad texts, and so how far to trust it. A text
stays when its votes make it more likely good than bad, instead of having to
pass every rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.words import chunks

MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
SYMBOLS, WHITE = "#*$%&|<>", " \t\n\v\f\r"

#: Name of the measure; good up to; bad from. In between, the rule abstains.
RULES = [
    ("symbols_per_word", 0.02, 0.1),
    ("repeated_word_share", 0.15, 0.3),
    ("repeated_line_share", 0.1, 0.35),
    ("capital_share", 0.1, 0.3),
    ("exclamations_per_word", 0.05, 0.2),
    ("unfinished_line_share", 0.3, 0.7),
    ("missing_word_variety", 0.6, 0.75),
    ("non_letter_share", 0.12, 0.2),
    ("odd_word_end_share", 0.03, 0.15),
]
ODD_ENDS = frozenset(b"#*$%&|<>=+~^_@/\\")

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_REPORT = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ",votes:int,p_good:double>"


def _repeated_words(words: list[bytes]) -> int:
    """Words inside any window of three words that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    seen, again = set(), set()
    for w in windows:
        (again if w in seen else seen).add(w)
    if not again:
        return 0
    total, covered = 0, 0
    for i, w in enumerate(windows):
        if w in again:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def measure(text: str) -> tuple[list[int], int]:
    """The counts of a text, and its votes as one number in base 3 (0 bad, 1 abstained, 2 good)."""
    content = text.encode()
    words = content.split()
    lines = [line for line in content.split(b"\n") if line.strip()]
    n = len(words)
    counts = [n, len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)),
              len(lines) - len(set(lines)), _repeated_words(words)]
    if not n:
        return counts, (3 ** len(RULES) - 1) // 2
    letters, capitals = sum(map(str.isalpha, text)), sum(map(str.isupper, text))
    unfinished = sum(line.rstrip()[-1:] not in b".!?:;\"')" for line in lines)
    values = [counts[2] / n, counts[4] / n, counts[3] / len(lines), capitals / max(letters, 1),
              text.count("!") / n, unfinished / len(lines), 1 - len(set(words)) / n, 1 - letters / counts[1],
              sum(w[-1] in ODD_ENDS for w in words) / n]
    votes = 0
    for value, (_, good, bad) in zip(values, RULES):
        votes = votes * 3 + (2 if value <= good else 0 if value >= bad else 1)
    return counts, votes


def learn(patterns: dict[int, int], rounds: int = 200) -> np.ndarray:
    """The probability of being good for every vote pattern, from how often each occurs.

    Starts from the share of good votes among those cast. There a bad vote counts
    as three, since each kind of bad text breaks few of the rules. Without any
    pattern all are 0.5.
    """
    n = len(RULES)
    votes = np.arange(3 ** n)[:, None] // 3 ** np.arange(n - 1, -1, -1) % 3
    seen = np.zeros(3 ** n)
    for k, count in patterns.items():
        seen[k] = count
    good, bad = (votes == 2).sum(1), (votes == 0).sum(1)
    p = (good + 1) / (good + 3 * bad + 2)
    if not seen.sum():
        return np.full(3 ** n, 0.5)
    cast = votes[:, :, None] == np.arange(3)
    for _ in range(rounds):
        odds = np.zeros(3 ** n)
        for share, sign in ((seen * p, 1), (seen * (1 - p), -1)):
            table = np.einsum("i,ijk->jk", share, cast) + 1
            table /= table.sum(1, keepdims=True)
            odds += sign * (np.log(share.sum() + 1) + (cast * np.log(table)).sum((1, 2)))
        new = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(new - p).max() < 1e-9:
            break
        p = new
    return p


def _reported(docs: DataFrame, text_col: str, report: str, p_good: np.ndarray) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text_col):
            found = [measure(t) for t in pc.fill_null(batch.column(text_col), "").to_pylist()]
            columns = [pa.array(c, pa.int64()) for c in zip(*(c for c, _ in found))]
            votes = np.array([v for _, v in found], np.int32)
            made = pa.StructArray.from_arrays([*columns, pa.array(votes), pa.array(p_good[votes])],
                                              [*COUNTS, "votes", "p_good"])
            yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, report])

    empty = docs.withColumn(report, F.lit(None).cast(_REPORT))
    return docs.mapInArrow(run, empty.schema)


def judge(docs: DataFrame, text_col: str = "text", report: str = "quality_report") -> DataFrame:
    """``docs`` with a struct column of the counts, the votes, p_good, base_failed and kept.

    ``base_failed`` marks texts with fewer than 50 words or with more than half
    of their words in repeated windows of three; others are kept from a p_good of
    0.5. A NULL text has no words and fails. Repeated rows are judged alike, and
    no other column matters. The votes of all texts are read once to learn from.
    """
    counted = _reported(docs.select(text_col), text_col, report, np.zeros(3 ** len(RULES)))
    rows = counted.groupBy(F.col(report)["votes"].alias("votes")).count().collect()  # at most 3 ** rules
    judged = _reported(docs, text_col, report, learn({r["votes"]: r["count"] for r in rows}))
    found = F.col(report)
    failed = ((found["n_words"] < MIN_WORDS)
              | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"]))
    return judged.withColumn(report, found.withField("base_failed", failed)
                             .withField("kept", ~failed & (found["p_good"] >= 0.5)))


def drop_low_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text is kept, with all their columns."""
    return judge(docs, text_col, "_quality_report").where("_quality_report.kept").drop("_quality_report")
