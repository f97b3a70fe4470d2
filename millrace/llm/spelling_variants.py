"""Words that differ by one letter, grouped under their most frequent spelling.

The vocabulary is dealt into groups of words that agree but for a window of a few
letters. A group has one bitset per place and letter of the window, with a bit for each
word. One pass over a word's letters then follows two sets at once for all words of the
group: those without an error so far, and those with one, which for a left-out or an
additional letter goes on at shifted places.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import slices, stored, texts

SHORTEST, RAREST = 6, 5  # code points and occurrences of a word that counts
TIMES = 5  # how much more frequent a form is than its variant
WINDOW = 3  # letters; a group holds at most 90^3 + 90^2 words then, whatever the corpus
WINDOWS = 16  # at most in a word; longer words have wider ones
HELD = 1 << 19  # words that a task counts before it hands them on

_RUN = re.compile(f"[a-zÀ-ÿ]{{{SHORTEST},}}")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def told() -> pa.RecordBatch:
        rows = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          ["word", "n"])
        counts.clear()
        return rows

    for batch in slices(batches):
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            counts.update(_RUN.findall(text.lower().decode(errors="replace")))  # of bytes, only A-Z change
        if len(counts) > HELD:
            yield told()
    yield told()


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: runs of letters of six code points and more that occur five times or more.

    A-Z are lower-cased. Null and empty texts have no words; repeated rows count again.
    """
    return (texts(docs).select("text").mapInArrow(_count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= RAREST))


def windowed(words: DataFrame) -> DataFrame:
    """Each word once for every window that its one error may lie in.

    ``full`` tells words with all letters of the window (``middle``) from those with one
    fewer, which are windowed like the longer words that they may be a part of.
    """
    word = F.col("word")

    def cut(full: bool):
        length = F.char_length(word) + (0 if full else 1)
        wide = F.greatest(F.lit(WINDOW), F.ceil(length / WINDOWS).cast("int"))
        inside = wide - (0 if full else 1)
        # The last window may be narrower.
        return F.transform(F.sequence(F.lit(0), length - 1, wide), lambda start: F.struct(
            length.alias("length"), start.alias("start"), word.substr(F.lit(1), start).alias("head"),
            word.substr(start + 1, F.least(inside, F.char_length(word) - start)).alias("middle"),
            word.substr(start + inside + 1, length).alias("tail"), F.lit(full).alias("full")))

    return words.select("n", F.inline(F.concat(cut(True), cut(False))))


def near_words(group: list[tuple[str, bool]], previous: str) -> Iterator[tuple[int, int]]:
    """For each word of a group the bits of its near words; bit k stands for the k-th word.

    ``group`` has each word's letters in the window, and whether it is full; ``previous`` is
    the letter before the window. Of equal letters in a row only the first can be the one
    that the other word lacks, so two words are near in one window alone.
    """
    index: defaultdict[tuple[int, str], int] = defaultdict(int)
    full = 0
    for bit, (middle, is_full) in enumerate(group):
        full |= is_full << bit
        for place, letter in enumerate(middle):
            index[place, letter] |= 1 << bit
    everything = (1 << len(group)) - 1
    for middle, is_full in group:
        exact, replaced, lacking, longer, before = everything, 0, 0, 0, previous
        for place, letter in enumerate(middle):
            same = index.get((place, letter), 0)
            longer = (longer | exact & ~index.get((place, before), 0)) & index.get((place + 1, letter), 0)
            lacking = lacking & index.get((place - 1, letter), 0) | (exact if letter != before else 0)
            replaced = replaced & same | exact & ~same
            exact &= same
            before = letter
        if is_full:
            yield replaced & full | lacking & ~full
        else:
            yield (longer | exact & ~index.get((len(middle), before), 0)) & full


NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("rarity", pa.int64()), ("form", pa.string())])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of each group: how many near words it has there, and the most frequent one."""
    for batch in batches:
        words, counts, rarities, forms = [], [], [], []
        for head, tail, group in zip(*(batch.column(c).to_pylist() for c in ("head", "tail", "group")), strict=True):
            letters = [(w["middle"], w["full"]) for w in group]
            for (middle, _), near in zip(letters, near_words(letters, head[-1:]), strict=True):
                if near:
                    # The words are sorted, so the lowest bit is the most frequent one's.
                    best = group[(near & -near).bit_length() - 1]
                    words.append(head + middle + tail)
                    counts.append(near.bit_count())
                    rarities.append(best["rarity"])
                    forms.append(head + best["middle"] + tail)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip((words, counts, rarities, forms), NEAR.types,
                                                                         strict=True)], schema=NEAR)


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of the vocabulary with its more frequent spelling.

    Two words are near if one inserted, deleted or replaced code point makes them equal.
    ``form`` is the most frequent near word, on a tie the first in code-point order, if it
    occurs five times as often as the word; ``root`` is where the forms of forms end.
    """
    words = stored(vocabulary(docs), "vocabulary")
    member = F.struct((-F.col("n")).alias("rarity"), "middle", "full")
    groups = (windowed(words).groupBy("length", "start", "head", "tail")
              .agg(F.sort_array(F.collect_list(member)).alias("group")).where(F.size("group") > 1)
              .select("head", "tail", "group"))
    near = (groups.mapInArrow(_compare, "word string, n_near long, rarity long, form string").groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rarity", "form")).alias("best")))
    accepted = -F.col("best.rarity") >= TIMES * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(accepted, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(accepted, -F.col("best.rarity")).alias("form_n")), "variants")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # A form is five times as frequent as its word, so no chain of 64-bit counts has more than
    # 27 steps; each join doubles those that are taken.
    for _ in range(5):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
