"""Stretches of a text that repeat with a period, such as a phrase said over and over.

The words of a text go one by one through a suffix automaton. Its suffix links form a
tree in which the path from a word's state to the root holds all phrases that end at
that word. The path is cut into segments by where their phrases ended last, as a
link-cut tree does on access: each new word takes over its whole path, so few segments
are touched per word. If phrases of a segment ended ``d`` words before and one of them
has ``d`` words, two equal phrases stand side by side. Each such square is extended to
the whole run.

Most texts hold no run. A run always repeats phrases of half the least length inside
itself, so only stretches whose phrases repeat go through the automaton.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.words import chunks, mix, numbered, split_words

#: Shorter runs are ordinary language.
LEAST_WORDS = 12


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links and longest phrases of all states, and the state that each word leads to."""
    link, longest, moves, ends = [0], [0], [{}], []
    last = 0
    for word in words:
        new = len(link)
        link.append(0)
        longest.append(longest[last] + 1)
        moves.append({})
        at = last
        while word not in moves[at]:
            moves[at][word] = new
            if not at:
                break
            at = link[at]
        else:
            after = moves[at][word]
            if longest[after] > longest[at] + 1:
                split = len(link)
                link.append(link[after])
                longest.append(longest[at] + 1)
                moves.append(moves[after].copy())
                link[after] = split
                while moves[at].get(word) == after:
                    moves[at][word] = split
                    if not at:
                        break
                    at = link[at]
                after = split
            link[new] = after
        last = new
        ends.append(new)
    return link, longest, ends


def _chains(link: list[int], longest: list[int]) -> list[int]:
    """The top of each state's chain; a chain goes on to the child with the most states below."""
    order = np.argsort(longest, kind="stable").tolist()[1:]
    below, heavy, top = [1] * len(link), [0] * len(link), list(range(len(link)))
    for state in reversed(order):
        below[link[state]] += below[state]
    for state in order:
        if not heavy[link[state]] or below[state] > below[heavy[link[state]]]:
            heavy[link[state]] = state
    for state in order:
        if link[state] and heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def runs(words: list[int], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All maximal runs (start, length, period) with two whole periods and ``least`` words, in order."""
    link, longest, ends = suffix_automaton(words)
    top = _chains(link, longest)
    # Of each chain its segments, the one nearest the root last: longest phrase, and where it ended last.
    segments: list[list[tuple[int, int]] | None] = [None] * len(link)
    found = []
    for i, state in enumerate(ends):
        while state:
            first, own = top[state], longest[state]
            shorter = longest[link[first]]
            held = segments[first]
            if held is None:
                held = segments[first] = []
            while held and shorter < own:
                reach, before = held[-1]
                d = i - before
                if shorter < d <= min(reach, own) and (i < 2 * d or words[i - 2 * d] != words[i - d]):
                    found.append((i - 2 * d + 1, d))
                if reach > own:
                    break
                held.pop()
                shorter = reach
            held.append((own, i))
            state = link[first]
    out = []
    for start, period in found:
        end = start + 2 * period
        while end < len(words) and words[end] == words[end - period]:
            end += 1
        if end - start >= least:
            out.append((start, end - start, period))
    return sorted(out, key=lambda run: (run[0], run[2]))


def repeating_stretches(words: np.ndarray, offsets: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Stretches inside texts, as (first, end), that hold all runs of at least ``least`` words.

    Every word of a run belongs to a phrase of half that length which stands twice in the run.
    """
    size = (least + 1) // 2
    n = max(len(words) - size + 1, 0)
    phrase = np.zeros(n, np.uint64)
    for k in range(size):
        phrase = phrase * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    at = np.flatnonzero(np.repeat(offsets[1:], np.diff(offsets))[:n] - np.arange(n) >= size)
    of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[at]
    while len(at):
        keys = mix(phrase[at] + mix(of.astype(np.uint64)))
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        left, of = at[twice], of[twice]
        if not len(left):
            break
        # Phrases that neither overlap nor touch are in different stretches. Cutting goes on while it helps.
        apart = np.concatenate([[True], (np.diff(left) > size) | (np.diff(of) > 0)])
        if len(left) > 0.9 * len(at):
            firsts = np.flatnonzero(apart)
            return list(zip(left[firsts].tolist(), (left[np.append(firsts[1:], len(left)) - 1] + size).tolist()))
        at, of = left, np.cumsum(apart)
    return []


def _found(least: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words, offsets = split_words(pc.fill_null(batch.column("text"), ""))
            codes, hashes = numbered(words)
            starts, lengths, periods = [], [], []
            for a, b in repeating_stretches(hashes[codes], offsets, least):
                for start, length, period in runs(codes[a:b].tolist(), least):
                    starts.append(a + start)
                    lengths.append(length)
                    periods.append(period)
            starts, lengths, periods = (np.array(x, np.int64) for x in (starts, lengths, periods))
            of = np.searchsorted(offsets, starts, "right") - 1
            change = np.zeros(len(codes) + 1, np.int64)
            np.add.at(change, starts + periods, 1)
            np.add.at(change, starts + lengths, -1)
            kept = np.cumsum(change)[:-1] == 0
            ends = np.concatenate([[0], np.cumsum(kept)])[offsets].astype(np.int32)
            collapsed = pc.binary_join(pa.ListArray.from_arrays(ends, words.filter(pa.array(kept))), " ")
            each = pa.StructArray.from_arrays([pa.array(x) for x in (starts - offsets[of], lengths, periods)],
                                              ["start", "length", "period"])
            places = np.searchsorted(of, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(places, each), collapsed],
                                             ["doc_id", "runs", "collapsed"])
    return run


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per row of ``docs``: doc_id, runs, collapsed.

    A run (start, length, period) is a longest stretch of ``length`` words from word
    ``start`` in which words ``period`` apart are equal, with ``period`` as small as
    possible, two whole periods and ``least_words`` words. Runs are sorted by start and
    period. ``collapsed`` is the text with each run reduced to its first period, its
    words joined by single spaces. NULL and empty texts have no runs and collapse to
    an empty text. Each row stands alone, also if ids repeat or are NULL. A task needs
    memory in proportion to its longest repeating stretch.
    """
    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = read.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(_found(least_words), f"doc_id {kind}, "
                           "runs array<struct<start:long,length:long,period:long>>, collapsed string")
