"""Licence notices and identifier tags in texts.

One Aho-Corasick automaton finds every notice phrase and every licence tag in a
single pass over a text's words. The expression behind a tag, such as
`(MIT OR GPL-2.0-only WITH Classpath-exception-2.0)`, is parsed by a
shunting-yard parser and evaluated to how freely the text may be reused.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgermart.llm.tasks import map_texts

# Phrases that name a licence in running text, as lower-case words.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MORE_PHRASES = {
    "permission is hereby granted free of charge": "mit",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"

# How freely each licence lets a text be reused: 1 with notice only, 0 not at all.
REUSE = {
    "mit": 1.0, "apache-2": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "cc-by": 1.0,
    "mpl-2": 0.7, "lgpl": 0.6, "gpl": 0.4, "agpl": 0.3, "cc-by-sa": 0.4,
    "cc-by-nc": 0.2, "all-rights-reserved": 0.0,
}
UNLISTED_REUSE = 0.1
EXCEPTION_BONUS = 0.2  # an exception after `with` loosens a licence

# Identifiers that start with a key belong to its licence family.
FAMILIES = {
    "apache-2": "apache-2", "bsd-": "bsd", "0bsd": "bsd", "mpl-2": "mpl-2", "lgpl-": "lgpl",
    "agpl-": "agpl", "gpl-": "gpl", "cc0-": "cc0", "cc-by-nc": "cc-by-nc",
    "cc-by-sa": "cc-by-sa", "cc-by-": "cc-by",
}

# Identifiers without a version or a hyphen; other plain words name no licence.
PLAIN_IDENTIFIERS = frozenset("mit isc zlib unlicense wtfpl beerware curl ncsa postgresql ruby vim x11 "
                              "openssl icu ftl json libpng ijg hpnd php python artistic".split())
_VERSIONED = re.compile(r"[a-z][a-z0-9.]*(-[a-z0-9.]+)*-v?[0-9][a-z0-9.]*(-[a-z0-9.]+)*")

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))
_TAG_LINE = re.compile(r"SPDX[-\s]*License[-\s]*Identifier\s*:[ \t]*([^\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"\s*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
_BINDS = {"or": 1, "and": 2, "with": 3}


def licence_family(identifier: str) -> str:
    name = identifier.lower().rstrip("+.")
    return next((label for start, label in FAMILIES.items() if name.startswith(start)), name)


def is_identifier(token: str) -> bool:
    """Whether a word behind a tag names a licence: one of a known family, a versioned
    name such as EPL-2.0, a licence of the project's own, or a listed plain name."""
    name = token.lower().rstrip("+.")
    return (licence_family(name) in REUSE or name in PLAIN_IDENTIFIERS
            or name.startswith("licenseref-") or _VERSIONED.fullmatch(name) is not None)


def to_postfix(expression: str) -> list[str]:
    """The longest well-formed start of a licence expression in postfix order:
    `with` binds tightest, then `and`, then `or`. Text after it is not part of
    the expression; an operator or bracket left open there is ignored."""
    output: list[str] = []
    waiting: list[str] = []
    want_name, at = True, 0
    while match := _TOKEN.match(expression, at):
        token = match[1]
        low = token.lower()
        if want_name:
            if token == "(":
                waiting.append(token)
            elif token == ")" or low in _BINDS:
                break
            else:
                output.append(token)
                want_name = False
        elif low in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[low]:
                output.append(waiting.pop())
            waiting.append(low)
            want_name = True
        elif token == ")" and "(" in waiting:
            while (top := waiting.pop()) != "(":
                output.append(top)
        else:
            break
        at = match.end()
    while want_name and output and waiting:  # nothing follows the last operator
        if waiting.pop() in _BINDS:
            break
    return output + [x for x in reversed(waiting) if x != "("]


def evaluate(postfix: list[str]) -> tuple[set[str], float]:
    """(licences named, reuse): `and` is as strict as its stricter side, `or` as
    free as its freer side."""
    stack: list[tuple[set[str], float]] = []
    for token in postfix:
        if token not in _BINDS:
            label = licence_family(token)
            stack.append(({label}, REUSE.get(label, UNLISTED_REUSE)))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left[0], min(1.0, left[1] + EXCEPTION_BONUS)))
        else:
            choose = min if token == "and" else max
            stack.append((left[0] | right[0], choose(left[1], right[1])))
    return stack[-1] if stack else (set(), 1.0)


def _automaton(phrases: dict[str, str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in phrases.items():
        found.add_word(f" {phrase} ", (len(phrase) + 2, label, phrase in BASE_PHRASES))
    found.add_word(f" {TAG} ", (len(TAG) + 2, None, False))
    found.make_automaton()
    return found


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """One text's row of `scan_licences`, without its id."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    base, labels, places, reuse, tagged = set(), set(), [], [], False
    seen = word = 0
    hits = sorted((end + 1 - size, label, is_base)
                  for end, (size, label, is_base) in automaton.iter(line) if label) \
        if len(words) > 2 else []
    tagged = f" {TAG} " in line
    for start, label, is_base in hits:
        labels.add(label)
        reuse.append(REUSE[label])
        if is_base:
            word += line.count(" ", seen, start)  # blanks before a word tell its place
            seen = start
            places.append(word)
            base.add(label)
    if tagged:
        for match in _TAG_LINE.finditer(text):
            postfix = to_postfix(match[1])
            if postfix and is_identifier(postfix[0]):
                names, free = evaluate(postfix)
                labels |= names
                reuse.append(free)
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), min(reuse, default=0.0))


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per row of docs (doc_id, text), from its whole text:

    n_words; n_base, first_word and last_word: how often a base phrase's words
    stand in a row, and the first and last such place (null if none);
    base_labels and labels: licences named by base phrases, and by any notice or
    tag, sorted and joined by commas; score: how freely all notices together let
    the text be reused, 0 if there is none.

    Words are runs of ASCII letters, lower-cased, digits and non-ASCII
    characters. A null or empty text has no words and no licences."""
    phrases = BASE_PHRASES | MORE_PHRASES
    automata: list[ahocorasick.Automaton] = []

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not automata:
            automata.append(_automaton(phrases))
        rows = [scan_text(t, automata[0]) for t in batch.column("text").to_pylist()]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
            ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels",
             "score"])

    return map_texts(docs.select("doc_id", "text"), scan,
                     "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                     "base_labels string, labels string, score double")
