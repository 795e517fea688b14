"""Find licence notices in texts.

Licence templates, as word sequences, form a generalised suffix automaton.  Texts are streamed through
it; long matches are chained in template order, and a template counts as present when the chain covers
enough of its words.  Licences of one family differ by single words, so of templates that claim the same
words of a text only the one that fits best counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.llm.arrow_columns import with_struct
from ledgerflow.llm.automaton import SuffixAutomaton, words_of

# Phrases that name a licence by themselves, as (phrase, label).
PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]
# Licences of the Creative Commons and GNU families, as (label, name in notices).
CREATIVE_COMMONS = [
    ("cc-by", "Attribution"),
    ("cc-by-sa", "Attribution-ShareAlike"),
    ("cc-by-nd", "Attribution-NoDerivatives"),
    ("cc-by-nd", "Attribution-NoDerivs"),
    ("cc-by-nc", "Attribution-NonCommercial"),
    ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivs"),
]
GNU = [
    ("gpl", "GNU General Public License", ("2", "3")),
    ("lgpl", "GNU Lesser General Public License", ("2.1", "3")),
    ("lgpl", "GNU Library General Public License", ("2",)),
    ("agpl", "GNU Affero General Public License", ("3",)),
]
# Short notices of common licences, as (label, notice).
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the "
     "License at http://www.apache.org/licenses/LICENSE-2.0"),
    *((label, f"licensed under a Creative Commons {name} {version} License")
      for label, name in CREATIVE_COMMONS for version in ("4.0 International", "3.0 Unported")),
    *((label, f"Licensed under {label.replace('-', ' ')} {version}")
      for label in dict(CREATIVE_COMMONS) for version in ("4.0", "3.0")),
    *((label, f"This work is licensed under the {name}") for label, name, _ in GNU),
    *((f"{label}-{version}", f"This work is licensed under the {name}, version {version}")
      for label, name, versions in GNU for version in versions),
    *((label, f"you can redistribute it and/or modify it under the terms of the {name} as published by the "
       "Free Software Foundation") for label, name, _ in GNU),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
     "provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
     "is hereby granted"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("mpl-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("epl-2", "made available under the terms of the Eclipse Public License 2.0"),
    ("all-rights-reserved", "All rights reserved"),
    ("all-rights-reserved", "All rights reserved. No part of this publication may be reproduced"),
]
# Shortest match that can enter a chain, and the share of a template that a chain must cover.
MATCH_WORDS = 3
COVERAGE = 0.8
# Words that may stand between two matches of a chain.
GAP_WORDS = 5
SCAN = (
    "struct<n_words:bigint,phrases:array<struct<start:bigint,label:string>>,"
    "spans:array<struct<start:bigint,end:bigint,label:string,coverage:double>>,score:double>"
)


class LicenceMatcher:
    """Finds phrases and chains of template matches in word sequences."""

    def __init__(self, phrases=PHRASES, templates=TEMPLATES):
        self.phrases = [(words_of(phrase), label) for phrase, label in phrases]
        self.templates = [(label, words_of(notice)) for label, notice in templates]
        sequences = [words for words, _ in self.phrases] + [words for _, words in self.templates]
        self.automaton = SuffixAutomaton()
        for words in sequences:
            self.automaton.add(words)
        link, length = self.automaton.link, self.automaton.length
        # Where each state's runs end: (template, words up to there); phrases by the state of their last word.
        self.ends: list[set[tuple[int, int]]] = [set() for _ in link]
        self.phrase_at: list[list[tuple[int, str]]] = [[] for _ in link]
        for number, (_, words) in enumerate(self.templates):
            for at, state, _ in self.automaton.walk(words):
                self.ends[state].add((number, at + 1))
        for words, label in self.phrases:
            *_, (_, state, _) = self.automaton.walk(words)
            self.phrase_at[state].append((len(words), label))
        order = sorted(range(1, len(link)), key=length.__getitem__)
        for state in reversed(order):
            self.ends[link[state]] |= self.ends[state]
        # Per state and template, the longest run that ends a match in the template: (state, length).
        self.longest: list[dict[int, tuple[int, int]]] = [{} for _ in link]
        for state in order:
            self.phrase_at[state] = self.phrase_at[state] + self.phrase_at[link[state]]
            own = {number: (state, length[state]) for number, _ in self.ends[state]}
            self.longest[state] = self.longest[link[state]] | own
        self.shortest = min([MATCH_WORDS, *(len(words) for words, _ in self.phrases)])

    def scan(self, words: list[str]) -> dict:
        """Phrase places, covered template spans and the best coverage (0 to 1)."""
        phrases, matches, before, growing = [], [], -1, {}
        for at, state, matched in self.automaton.walk(words, self.shortest):
            for size, label in self.phrase_at[state]:
                if size <= matched:
                    phrases.append({"start": at + 1 - size, "label": label})
            runs = {
                number: (at, run, min(matched, size))
                for number, (run, size) in self.longest[state].items()
                if min(matched, size) >= MATCH_WORDS
            }
            for number, last in growing.items():
                if before + 1 != at or number not in runs or runs[number][2] != last[2] + 1:  # could not grow
                    matches.append((number, *last))
            before, growing = at, runs
        matches += [(number, *last) for number, last in growing.items()]
        spans, best = self._chains(matches) if matches else ([], 0.0)
        return {"n_words": len(words), "phrases": phrases, "spans": spans, "score": best}

    def _chains(self, matches: list[tuple[int, int, int, int]]) -> tuple[list[dict], float]:
        """Join matches in text and template order into chains; keep those that cover their template.

        Of chains that share words of the text, the one stays that covers most words beyond those it misses.
        """
        open_chains: dict[int, tuple[list[int], int]] = {}  # template: covered words of the text, template end
        found, best = [], 0.0

        def close(number: int) -> None:
            nonlocal best
            covered, _ = open_chains.pop(number)
            size = len(self.templates[number][1])
            best = max(best, len(covered) / size)
            if len(covered) / size >= COVERAGE:
                found.append((size - 2 * len(covered), covered[0], number, covered))

        for number, at, state, matched in matches:
            places = [end for other, end in self.ends[state] if other == number]
            chain = open_chains.get(number)
            if chain:
                covered, done = chain
                after = [end for end in places if end > done]
                if after and at - matched <= covered[-1] + GAP_WORDS:
                    new = min(matched, min(after) - done, at - covered[-1])
                    open_chains[number] = [*covered, *range(at + 1 - new, at + 1)], min(after)
                    continue
                close(number)
            open_chains[number] = list(range(at + 1 - matched, at + 1)), min(places)
        for number in list(open_chains):
            close(number)
        spans, taken = [], set()
        for _, start, number, covered in sorted(found):
            if taken.isdisjoint(covered):
                taken.update(covered)
                label, words = self.templates[number]
                spans.append({"start": start, "end": covered[-1] + 1, "label": label, "coverage": len(covered) / len(words)})
        return sorted(spans, key=lambda s: (s["start"], s["end"], s["label"])), best


def scan_licences(
    documents: DataFrame, into: str = "licence", phrases=PHRASES, templates=TEMPLATES
) -> DataFrame:
    """``documents`` with a struct column of the licence notices in each text.

    ``into`` gets n_words, phrases (start word and label of every place), spans (word ranges covered
    by a template, with label and coverage; no two share a word) and score, the best coverage of any template.  A null or
    empty text has no words, no notices and score 0.  An existing column named ``into`` is replaced.
    """

    def prepare():
        matcher = LicenceMatcher(phrases, templates)
        return lambda texts: [matcher.scan(words_of(text)) for text in texts]

    return with_struct(documents, into, SCAN, "text", prepare)
