"""Licence notices found by a positional index of their rare words.

A template is a phrase. The two of its words that fewest documents hold are its anchors.
Where both stand in a document at their distance in the phrase, the phrase may begin
there, and the other words are checked in place. Of a text, only the positions of template
words are kept.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import stored, texts, words


class Template(NamedTuple):
    """A licence's label and phrase. ``_`` stands for any word: very common ones are not indexed.

    The first ``key`` words (0: all) must all be there; the others only raise the score.
    ``base`` marks the phrases whose places are counted.
    """

    label: str
    phrase: str
    key: int = 0
    base: bool = False


TEMPLATES = (
    Template("mit", "under the mit license", base=True),
    Template("apache-2", "apache license version 2", base=True),
    Template("cc-by-nc", "cc by nc", base=True),
    Template("cc-by-sa", "cc by sa"),
    Template("gpl-3", "gnu general public license version 3"),
    Template("gpl-2", "gnu general public license version 2"),
    Template("mpl-2", "mozilla public license version 2", key=3),
    Template("mit", "permission _ hereby granted free _ charge _ any person obtaining _ copy", key=7),
    Template("bsd", "redistribution _ use _ source _ binary forms _ _ without modification", key=8),
    Template("bsd", "bsd _ clause"),
    Template("gpl-3", "gnu general public license _ published _ _ free software foundation either version 3"),
    Template("gpl-2", "gnu general public license _ published _ _ free software foundation either version 2"),
    Template("gpl-2", "gnu general public license _ published _ _ free software foundation version 2"),
    Template("gpl-3", "gnu general public license _ published _ _ free software foundation version 3"),
    Template("lgpl", "gnu lesser general public license"),
    Template("lgpl", "gnu library general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("cc0", "cc0 _ _ universal"),
    Template("cc0", "creativecommons org publicdomain zero"),
    Template("cc-by", "cc by 4"),
    Template("cc-by", "cc by 3"),
    Template("cc-by", "creative commons attribution 4"),
    Template("cc-by", "creative commons attribution 3"),
    Template("cc-by", "creative commons attribution license"),
    Template("cc-by-nc", "creative commons attribution noncommercial"),
    Template("cc-by-sa", "creative commons attribution sharealike"),
)


def _words(template: Template) -> list[tuple[int, str]]:
    return [(n, w) for n, w in enumerate(template.phrase.split()) if w != "_"]


def _vocabulary(templates: Sequence[Template]) -> list[str]:
    return sorted({w for t in templates for _, w in _words(t)})


def template_words(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``hits``: the places of all words that a template has."""
    vocabulary = _vocabulary(templates)
    rows = texts(docs).select("doc_id", words(F.col("text")).alias("words"))
    hit = F.transform("words", lambda word, place: F.when(
        F.lower(word).isin(vocabulary),
        F.struct(F.translate(word, string.ascii_uppercase, string.ascii_lowercase).alias("word"),
                 place.alias("place"))))
    return rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.array_compact(hit).alias("hits"))


def _posting(word: str) -> Column:
    return F.transform(F.filter("hits", lambda h: h["word"] == word), lambda h: h["place"]).alias(word)


def _places(template: Template, documents_with: dict[str, int]) -> Column:
    """Where the template's key words all stand, and the largest share of all its words at one of these places.

    Each word shifts its own places to where the phrase would begin; what the words have in common is found by
    hashing, so a text that repeats a notice takes time in proportion to its length.
    """
    phrase = _words(template)
    rarest = sorted(phrase, key=lambda x: (documents_with.get(x[1], 0), x))
    key = [(n, w) for n, w in rarest if not template.key or n < template.key]
    others = [x for x in phrase if x not in key]

    def beginnings(place: int, word: str) -> Column:
        return F.transform(F.col("postings")[word], lambda p: p - place)

    def shared_with(word: tuple[int, str]) -> Callable[[Column], Column]:
        return lambda places: F.when(F.size(places) > 0, F.array_intersect(places, beginnings(*word))).otherwise(places)

    def largest_share(places: Column) -> Column:
        if not others:
            return F.lit(1.0)
        # A place stands here once for each further word; equal ones lie side by side.
        there = F.array(F.sort_array(F.flatten(F.array(*(F.array_intersect(places, beginnings(*w)) for w in others)))))

        def most(there: Column) -> Column:
            def at_least(n: int) -> Column:
                return F.exists(F.transform(there, lambda p, i: p == F.get(there, i + n - 1)), lambda same: F.coalesce(same, F.lit(False)))

            return sum((at_least(n).cast("int") for n in range(1, len(others) + 1)), F.lit(len(key))) / len(phrase)

        return F.get(F.transform(there, most), F.lit(0))

    # Arrays of one element name what lies in them, which is then computed once.
    found = F.array(F.array_intersect(beginnings(*key[0]), beginnings(*key[1])))
    for word in key[2:]:
        found = F.transform(found, shared_with(word))
    return F.transform(F.filter(found, lambda places: F.size(places) > 0), lambda places: F.struct(
        F.lit(template.label).alias("label"), F.lit(template.base).alias("base"), places.alias("begins"),
        largest_share(places).alias("share")))


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """Labels of the licences that each whole text names, and the places of base phrases.

    ``score`` is the largest share of a template's words found at one place, 0 without any.
    Labels are empty and places null where nothing is found, as in an empty text. A phrase needs two key words.
    """
    rows = stored(template_words(docs, templates), "license-words")
    held = (rows.select(F.explode(F.array_distinct(F.transform("hits", lambda h: h["word"]))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    documents_with = {r["word"]: r["n"] for r in held.collect()}  # a row for each template word at most
    postings = F.struct(*map(_posting, _vocabulary(templates)))
    found = rows.select("doc_id", "n_words", postings.alias("postings")).select("doc_id", "n_words", F.flatten(F.array(
        *(_places(t, documents_with) for t in templates))).alias("places"))
    base = F.flatten(F.transform(F.filter("places", lambda p: p["base"]), lambda p: p["begins"].cast("array<long>")))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base).alias("first_word"), F.array_max(base).alias("last_word"),
        labels(F.filter("places", lambda p: p["base"])).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))
