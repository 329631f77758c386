"""Search for licence names and notices that may hold a few typing errors.

A phrase with at most k edits, cut into k + 1 pieces, still holds one piece unchanged
(pigeonhole principle). The pieces are therefore looked up exactly, and only around a
hit does the regex library's bounded-error matching verify the phrase and count its edits.
"""

from __future__ import annotations

from bisect import bisect

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import alnum_words, per_text

#: Licence names that count where their words stand exactly, with their labels
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Short notices that may differ by some characters: phrase, label, most edits
NOTICES = [
    ("gnu general public license", "gpl", 2),
    ("gnu lesser general public license", "lgpl", 2),
    ("apache license version 2", "apache", 2),
    ("mozilla public license", "mpl", 2),
    ("released under the mit license", "mit", 2),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit", 5),
    ("redistribution and use in source and binary forms", "bsd", 4),
    ("creative commons attribution", "cc-by", 2),
    ("licensed under cc by nc", "cc-by-nc", 1),
    ("all rights reserved", "all-rights-reserved", 1),
]


class FuzzyPhrases:
    """Finds phrases in words joined by single spaces, with up to a given number of edits each."""

    def __init__(self, phrases: list[tuple[str, str, int]]):
        self.seeds = []
        for phrase, label, edits in phrases:
            text, size = phrase.encode(), len(phrase.encode())
            pattern = regex.compile(rb"(?b)(?<= )(?:" + regex.escape(text) + rb"){e<=%d}(?= )" % edits)
            cuts = [size * k // (edits + 1) for k in range(edits + 2)]
            self.seeds += [(text[a:b], a, size, edits, pattern, label) for a, b in zip(cuts, cuts[1:])]

    def find(self, text: bytes) -> list[tuple[int, int, str, int]]:
        """(start byte, end byte, label, edits) of each match, in order. Of overlapping matches of one phrase,
        the one with the fewest edits counts, and the first of equal ones."""
        found = {}
        for seed, offset, size, edits, pattern, label in self.seeds:
            at = text.find(seed)
            while at >= 0:
                start = max(0, at - offset - edits)
                match = pattern.search(text, start, min(len(text), at - offset + size + edits + 1))
                if match:
                    found.setdefault(pattern, set()).add((sum(match.fuzzy_counts), *match.span(), label))
                at = text.find(seed, at + 1)
        kept = []
        for matches in found.values():
            places = []  # in order and apart, so only the neighbours can overlap
            for errors, start, end, label in sorted(matches):
                k = bisect(places, (start, end))
                if (k == 0 or places[k - 1][1] <= start) and (k == len(places) or places[k][0] >= end):
                    places.insert(k, (start, end, label, errors))
            kept += places
        return sorted(kept)


def license_notices(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    names: dict[str, str] = NAMES, notices: list[tuple[str, str, int]] = NOTICES) -> DataFrame:
    """Per document the licences it names, and where.

    Returns id_col, n_words, n_base (places where a name's words stand consecutively),
    first_word and last_word (the smallest and largest start of these, null without any),
    base_labels and labels (sorted, distinct; the latter also from the notices), score (1 for
    an exact name, else one minus the share of edited characters in the best notice, 0 without
    any) and spans (first word, words, label and edits of each notice found).

    Words are lower-cased runs of letters, digits and non-ASCII characters of the whole text. A
    null text has none. Repeated rows are searched each; other columns are ignored.
    """
    exact = [(b" " + " ".join(name.split()).encode() + b" ", label) for name, label in names.items()]

    def make():
        fuzzy = FuzzyPhrases(notices)

        def one(text):
            words = alnum_words(text)
            line = b" " + b" ".join(words) + b" "
            places, base = [], set()
            for name, label in exact:
                at = line.find(name)
                while at >= 0:
                    places.append(line.count(b" ", 0, at))
                    base.add(label)
                    at = line.find(name, at + 1)
            spans, labels, score = [], set(base), 1.0 if base else 0.0
            for start, end, label, edits in fuzzy.find(line):
                start, end = line.rfind(b" ", 0, start + 1) + 1 if line[start] != 32 else start + 1, end
                spans.append({"word": line.count(b" ", 0, start) - 1, "words": len(line[start:end].split()),
                              "label": label, "edits": edits})
                labels.add(label)
                score = max(score, 1 - edits / max(1, end - start))
            return (len(words), len(places), min(places, default=None), max(places, default=None),
                    sorted(base), sorted(labels), max(0.0, score), spans)

        def handle(ids, texts):
            columns = list(zip(*map(one, texts)))
            return dict(zip([id_col, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score",
                             "spans"], [ids, *columns]))
        return handle

    kind = documents.schema[id_col].dataType.simpleString()
    return per_text(documents, id_col, text_col, f"`{id_col}` {kind}, n_words bigint, n_base bigint, first_word bigint, "
                    "last_word bigint, base_labels array<string>, labels array<string>, score double, "
                    "spans array<struct<word:bigint,words:bigint,label:string,edits:int>>", make)


def licensed_documents(spark, sf_dir: str) -> DataFrame:
    """The licences that all documents name, with comma-joined labels."""
    return license_notices(spark.read.parquet(f"{sf_dir}/documents.parquet")).withColumns({
        "base_labels": F.array_join("base_labels", ","), "labels": F.array_join("labels", ",")})
