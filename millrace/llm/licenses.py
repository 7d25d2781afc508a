"""Find licence notices and identifier tags in texts, and evaluate licence expressions.

One Aho-Corasick automaton holds the notice phrases and the identifier tag, word by
word. Where the tag is found, the expression after it (``MIT OR (GPL-2.0 AND BSD)``)
is parsed with the shunting-yard method.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from millrace.llm.texts import annotate, utf8
from millrace.sources.tables import read_table

# Phrases whose places are counted, with their labels.
COUNTED_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Further notices: names and short names of licences, and the opening words of their texts.
NOTICES = {
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license": "apache-2",
    "apache 2 0": "apache-2",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "isc license": "isc",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "boost software license": "boost",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "gnu general public license": "gpl",
    "gnu gpl": "gpl",
    "gplv2": "gpl",
    "gplv3": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu lgpl": "lgpl",
    "lgplv3": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu agpl": "agpl",
    "agplv3": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "creative commons attribution 3 0": "cc-by",
    "creative commons attribution 4 0": "cc-by",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons zero": "cc0",
    "cc0": "cc0",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"

# How freely a text may be used under a licence, from 0 (not at all) to 1.
FREEDOM = {
    "mit": 1.0, "apache-2": 1.0, "bsd": 1.0, "isc": 1.0, "boost": 1.0, "cc0": 1.0, "unlicense": 1.0,
    "mpl": 0.6, "epl": 0.6, "eupl": 0.5, "cc-by": 0.9, "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.3, "agpl": 0.2,
    "cc-by-nc": 0.1, "all-rights-reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.2

# ASCII letters in lower case and digits are kept, other ASCII becomes a space.
WORD_BYTES = bytes(
    ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)
) + bytes(range(128, 256))
EXPRESSION = re.compile(rb"spdx-license-identifier[\x20\t]*:([^\r\n]*)", re.IGNORECASE)
TOKEN = re.compile(r"\s*(\(|\)|[A-Za-z0-9.+-]+)")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def label_of(identifier: str) -> str:
    """The label of a licence identifier: its family if that is known, else itself."""
    name = identifier.lower()
    families = [family for family in FREEDOM if re.match(rf"{re.escape(family)}(?![a-z])", name)]
    return max(families, key=len, default=name)


def postfix(expression: str) -> list[str] | None:
    """The expression's operands and operators in postfix order; None if it is malformed.

    ``with`` binds before ``and``, and ``and`` before ``or``. Text that cannot belong to
    an expression, such as the end of a comment, ends it.
    """
    output, operators, at, operand_next = [], [], 0, True
    while match := TOKEN.match(expression, at):
        at, token = match.end(), match[1]
        if token == "(":
            if not operand_next:
                return None
            operators.append(token)
        elif token == ")":
            while operators and operators[-1] != "(":
                output.append(operators.pop())
            if operand_next or not operators:
                return None
            operators.pop()
        elif token.lower() in PRECEDENCE:
            if operand_next:
                return None
            token, operand_next = token.lower(), True
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[token]:
                output.append(operators.pop())
            operators.append(token)
        elif operand_next:
            output.append(token)
            operand_next = False
        else:
            break
    if operand_next or "(" in operators:
        return None
    return output + operators[::-1]


@lru_cache(maxsize=10_000)
def evaluate(expression: str) -> tuple[set[str], float]:
    """The labels of an expression and how freely it lets a text be used.

    ``or`` leaves the choice, so the freer side counts; ``and`` binds to both; ``with``
    adds an exception, which halves what the licence withholds. A malformed expression
    is ``unknown``.
    """
    stack: list[tuple[set[str], float]] = []
    for token in postfix(expression) or ["unknown"]:
        if token not in PRECEDENCE:
            stack.append(({label_of(token)}, FREEDOM.get(label_of(token), UNKNOWN_FREEDOM)))
            continue
        (right, b), (left, a) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left, (1 + a) / 2))
        else:
            stack.append((left | right, max(a, b) if token == "or" else min(a, b)))
    return stack[0]


def phrase_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*COUNTED_PHRASES, *NOTICES, TAG]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan_text(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score`` of one text."""
    words = text.translate(WORD_BYTES).split()
    # One character per byte, so that positions are those of the joined words.
    joined = b" %b " % b" ".join(words)
    places, base, labels, tagged = [], set(), set(), False
    for end, phrase in automaton.iter(joined.decode("latin-1")):
        if phrase in COUNTED_PHRASES:
            places.append(end - len(phrase) - 1)
            base.add(COUNTED_PHRASES[phrase])
        elif phrase in NOTICES:
            labels.add(NOTICES[phrase])
        else:
            tagged = True
    # A word's number is that of the space before it.
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32) if places else np.empty(0, np.int64)
    starts = np.searchsorted(spaces, places).tolist()
    freedom = []
    for expression in {match[1] for match in EXPRESSION.finditer(text)} if tagged else ():
        named, score = evaluate(expression.decode("utf-8", "replace"))
        labels |= named
        freedom.append(score)
    notices = labels if not freedom else set()
    freedom += [FREEDOM[label] for label in base | (notices & FREEDOM.keys())]
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | labels)), min(freedom, default=0.0))


def license_notices(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The licences each text names, one row per row of ``docs``.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
    ``n_base`` counts the places of :data:`COUNTED_PHRASES`, ``first_word`` and
    ``last_word`` are where the first and last of them start (null without any).
    ``score`` tells how freely the text may be used: the least that its notices
    allow, and 0 if it has none. A null text is empty.
    """
    def make():
        automaton = phrase_automaton()
        return lambda utf8: scan_text(utf8, automaton)

    return annotate(docs, [doc_id], utf8(text), {
        "n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
        "base_labels": "string", "labels": "string", "score": "double"}, make)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return license_notices(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                           "doc_id", "text")
