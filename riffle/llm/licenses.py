"""Finding licence notices in files by matching statistics against known templates.

A generalised suffix automaton holds every substring of the templates' words.
Streaming a file through it gives, at each word, the longest match that ends
there. Long matches that follow one another in the same template are chained
into spans, and a template whose words are mostly covered by a chain counts.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame

from riffle.llm.texts import map_texts

# Word sequences that settle a licence by themselves.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}


def gpl_notices(version: int) -> list[str]:
    """The ways to name a version of the GPL, mostly without the words that sentences put around them."""
    return [
        f"this work is licensed under the gnu general public license version {version}",
        f"gnu general public license version {version}", f"gnu general public license {version} 0", f"gnu general public license v{version}",
        f"gnu general public license v {version}", f"license gpl version {version}",
        f"version {version} of the gnu general public license", f"gnu gpl version {version}", f"gnu gpl v{version}", f"gnu gpl {version} 0",
        f"the gpl version {version}", f"under gpl version {version}", f"the gpl v{version}", f"under gpl v{version}", f"under the gplv{version}",
        f"licensed under gplv{version}", f"released under gplv{version}", f"gpl {version} 0", f"license gpl v{version}",
    ]


# What tells each licence's notices from other text, by licence. Short ones leave out how a sentence
# begins ("this program is licensed under"), and have to be found whole.
TEMPLATES = {
    "mit": [
        "licensed under the mit", "released under the mit", "licensed under mit", "released under mit", "license identifier mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files to deal in the software without restriction including without limitation the rights to"
        " use copy modify merge publish distribute sublicense and or sell copies of the software",
    ],
    "apache-2": [
        "apache license version 2", "apache license 2 0", "apache license v2", "apache software license 2 0", "apache 2 0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at"
        " http www apache org licenses license 2 0",
    ],
    "gpl-2": gpl_notices(2),
    "gpl-3": gpl_notices(3),
    "gpl": [
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
        " public license as published by the free software foundation",
    ],
    "lgpl": ["gnu lesser general public license", "gnu library general public license", "under the lgpl", "lgpl version 2", "lgpl version 3", "lgpl 2 1", "lgpl 3 0"],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that"
        " the following conditions are met",
        "under the bsd license", "under a bsd license", "under bsd license", "bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd",
        "under a bsd style license",
    ],
    "mpl-2": ["mozilla public license v 2", "mozilla public license v2", "mozilla public license version 2", "mozilla public license 2 0", "mpl 2 0"],
    "isc": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
        " granted",
        "under the isc license", "under isc license", "license identifier isc",
    ],
    "cc-by-nc": ["cc by nc", "creative commons attribution noncommercial", "creative commons attribution non commercial"],
    "cc-by-sa": ["cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike"],
    "cc-by": [
        *[f"cc by {v} 0" for v in (1, 2, 3, 4)], "cc by 2 5", *[f"creative commons attribution {v} 0" for v in (1, 2, 3, 4)],
        "creative commons attribution 2 5", "creative commons attribution license", "creative commons attribution international",
    ],
    "unlicense": ["free and unencumbered software released into the public domain", "under the unlicense", "license identifier unlicense"],
}

LEAST_MATCH = 3  # words of a match that can join a chain
LARGEST_GAP = 6  # words of the file between two matches of a chain
LEAST_COVER = 0.85  # share of a template's words that a chain must cover
SHORT = 12  # words of a template that has to be covered whole, since any word may be its name or version

# Keeps digits, letters and all bytes of non-ASCII characters, lower-cases A-Z, and blanks the rest.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


class Templates:
    """A suffix automaton over several word sequences."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, list[str]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.at: list[set[tuple[int, int]]] = [set()]  # template and position of the last word, of each state's substrings
        self.labels, self.sizes = [], []
        self.phrases = [(label, phrase.encode().split()) for label, phrase in phrases.items()]
        for label, texts in [*templates.items(), *((None, [p]) for p in phrases.values())]:
            for text in texts:
                self.add(label, text.encode().split())
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.at[self.link[state]] |= self.at[state]
        # The phrases that end wherever a state's substrings end.
        self.ending: list[list[tuple[str, int]]] = [[] for _ in self.next]
        for label, phrase in self.phrases:
            whole = 0
            for word in phrase:
                whole = self.next[whole][word]
            for state in range(len(self.next)):
                up = state
                while up > 0 and up != whole:
                    up = self.link[up]
                if up == whole:
                    self.ending[state].append((label, len(phrase)))

    def add(self, label: str | None, words: list[bytes]) -> None:
        """Adds a sequence, word by word, from the root."""
        number, last = len(self.sizes), 0
        self.labels.append(label)
        self.sizes.append(len(words))
        for place, word in enumerate(words):
            last = self.extend(last, word)
            self.at[last].add((number, place))

    def state(self, length: int, next: dict, link: int) -> int:
        self.next.append(next)
        self.length.append(length)
        self.link.append(link)
        self.at.append(set())
        return len(self.next) - 1

    def split(self, parent: int, word: bytes) -> int:
        """The state for the longest of ``parent``'s substrings and ``word``, cut out of a longer one if need be."""
        found = self.next[parent][word]
        if self.length[found] == self.length[parent] + 1:
            return found
        copy = self.state(self.length[parent] + 1, dict(self.next[found]), self.link[found])
        self.link[found] = copy
        while parent >= 0 and self.next[parent].get(word) == found:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self.split(last, word)
        new = self.state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self.split(last, word)
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], dict[str, tuple[float, int, int]]]:
        """Places of phrases (first word, label), and each label's best chain: cover, first word, end."""
        places: list[tuple[int, str]] = []
        chains: dict[int, tuple[int, int, int, int]] = {}  # template: covered words, first word, end, place in the template
        best: dict[str, tuple[float, int, int]] = {}
        steps, root = self.next, self.next[0]
        state = size = 0
        for i, word in enumerate(words):
            if not state:
                if word in root:
                    state, size = root[word], 1
                continue
            following = steps[state].get(word)
            if following is None:
                if size >= LEAST_MATCH:
                    self.chain(state, size, i, chains, best)
                while state and word not in steps[state]:
                    state = self.link[state]
                    size = self.length[state]
                following = steps[state].get(word, 0)
                size = size + 1 if following else 0
            else:
                size += 1
            state = following
            for label, length in self.ending[state]:
                if length <= size:
                    places.append((i + 1 - length, label))
        if size >= LEAST_MATCH:
            self.chain(state, size, len(words), chains, best)
        return places, best

    def chain(self, state: int, size: int, end: int, chains: dict, best: dict) -> None:
        """Puts a match of ``size`` words before ``end`` into the chains of the templates that have it, or its last words."""
        done: set[int] = set()
        while size >= LEAST_MATCH:
            found = [(t, last) for t, last in self.at[state] if t not in done and self.labels[t] is not None]
            for template, last in found:
                covered, first, before, place = chains.get(template, (0, 0, -LARGEST_GAP, -1))
                fresh = min(size, end - before, last - place)  # words not covered yet
                if fresh > 0 and covered and end - fresh - before <= LARGEST_GAP:
                    chain = (covered + fresh, first, end, last)
                else:
                    chain = (size, end - size, end, last)
                chains[template] = chain
                cover = chain[0] / self.sizes[template]
                if cover < 1 and self.sizes[template] <= SHORT:
                    cover /= 2
                # Of equal covers the first one counts, from its first word on.
                label = self.labels[template]
                if label not in best or (-cover, chain[1]) < (-best[label][0], best[label][1]):
                    best[label] = (cover, chain[1], end)
            done.update(t for t, _ in found)
            state = self.link[state]
            size = self.length[state]


@lru_cache(maxsize=1)
def known_templates() -> Templates:
    return Templates(PHRASES, TEMPLATES)


def scan_licenses(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the licences that its whole text names.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where the
    settling phrases stand. ``labels`` adds licences whose notices are covered by a
    chain of matches, ``spans`` tells where in words, and ``score`` is the best
    cover (1 where a phrase stands). Null and empty texts have no words and no
    labels; repeated rows and null ids give a row each; other columns are left out.
    """

    def start():
        templates = known_templates()

        def one(text: bytes) -> tuple:
            words = words_of(text)
            places, best = templates.scan(words)
            base = {label for _, label in places}
            chained = {label: b for label, b in best.items() if b[0] >= LEAST_COVER}
            starts = [p for p, _ in places]
            score = 1.0 if base else max((b[0] for b in best.values()), default=0.0)
            spans = [f"{label}:{first}-{end}" for label, (_, first, end) in sorted(chained.items())]
            return (
                len(words), len(places), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | chained.keys())), min(score, 1.0), spans,
            )

        return lambda texts: [list(c) for c in zip(*map(one, texts))]

    fields = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans array<string>"
    return map_texts(docs, text, [id], fields, start)
