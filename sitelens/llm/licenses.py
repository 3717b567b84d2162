"""Licence notices and identifier tags in whole texts.

An Aho-Corasick automaton over words finds notice phrases and identifier tags
in one pass.  The expression behind a tag, such as ``(MIT OR GPL-2.0) AND
BSD-3-Clause``, is put into postfix order by a shunting-yard parser and
evaluated: ``OR`` lets the reader choose the freer side, ``AND`` binds both, and
``WITH`` adds an exception to one licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notice phrases (lower-case words) and the label each stands for.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
    "lesser general public license": "lgpl",
    "apache license": "apache",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "public domain": "public-domain",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "permission is hereby granted free of charge": "mit",
}
TAG = "spdx license identifier"
#: How freely text under a label may be reused, from 0 (not at all) to 1.
FREEDOM = {
    "reserved": 0.0, "cc-by-nc": 0.3, "gpl": 0.4, "cc-by-sa": 0.5, "lgpl": 0.5, "mpl": 0.6,
    "cc-by": 0.8, "apache": 0.9, "bsd": 0.9, "mit": 0.9, "public-domain": 1.0,
}
UNKNOWN = 0.2
#: Starts of licence identifiers, and the label they belong to; the longest counts.
IDENTIFIERS = {
    "cc-by": "cc-by", "cc-by-nc": "cc-by-nc", "cc-by-sa": "cc-by-sa", "cc0": "public-domain", "unlicense": "public-domain",
    "gpl": "gpl", "agpl": "gpl", "lgpl": "lgpl", "apache": "apache", "mit": "mit", "bsd": "bsd", "isc": "bsd", "mpl": "mpl",
}
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TAG_LINE = re.compile(r"spdx[^0-9a-z\n]+license[^0-9a-z\n]+identifier[^0-9a-z(\n]*([^\n]*)", re.IGNORECASE)
_SYMBOL = re.compile(r"[()]|[0-9A-Za-z][0-9A-Za-z.+-]*")
#: ASCII letters lower-cased, other ASCII characters outside words blanked.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def label_of(identifier: str) -> str | None:
    name = identifier.lower()
    starts = [s for s in IDENTIFIERS if name == s or name.startswith((s + "-", s + "+")) or (s in ("cc0",) and name.startswith(s))]
    return IDENTIFIERS[max(starts, key=len)] if starts else None


def to_postfix(expression: str) -> list[str]:
    """Operands and operators of a licence expression in postfix order.

    Reading ends where the expression does: at an operand that follows another
    one, at a closing bracket that was never opened, or at the end.  Brackets
    left open close at the end.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for symbol in _SYMBOL.findall(expression):
        word = symbol.lower()
        if word in _PRECEDENCE:
            if operand_next:
                break
            while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif symbol == "(":
            if not operand_next:
                break
            waiting.append(symbol)
        elif symbol == ")":
            if operand_next or "(" not in waiting:
                break
            while waiting[-1] != "(":
                output.append(waiting.pop())
            waiting.pop()
        else:
            if not operand_next:
                break
            output.append(symbol)
            operand_next = False
    while operand_next and waiting:
        operand_next = waiting.pop() == "("
    output.extend(w for w in reversed(waiting) if w != "(")
    return output


def evaluate(postfix: list[str]) -> tuple[float, set[str]]:
    """How freely text under the expression may be reused, and its labels."""
    stack: list[float] = []
    labels: set[str] = set()
    for symbol in postfix:
        if symbol in _PRECEDENCE:
            right, left = stack.pop(), stack.pop()
            stack.append(max(left, right) if symbol == "or" else min(left, right) if symbol == "and" else min(1.0, left + 0.1))
        else:
            label = label_of(symbol)
            if label:
                labels.add(label)
            stack.append(FREEDOM.get(label, UNKNOWN))
    return (stack[-1] if stack else UNKNOWN), labels


def build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*PHRASES, TAG]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(text: str, automaton: ahocorasick.Automaton) -> tuple[int, list[dict], list[str], float]:
    """Words, phrase places, labels of tagged expressions, and freedom of reuse.

    A word is a run of ASCII letters, digits and characters beyond ASCII; the
    words of a phrase stand next to each other whatever separates them.
    """
    words = text.encode().translate(_FOLD).split()
    line = " " + b" ".join(words).decode("latin-1") + " "
    places, tagged, freedom = [], set(), [1.0]
    seen, at = 0, 0
    for end, phrase in automaton.iter(line):
        start = end - len(phrase) - 1
        seen, at = (seen + line.count(" ", at, start), start) if start >= at else (line.count(" ", 0, start), start)
        if phrase == TAG:
            tagged.add(seen)
        else:
            places.append({"phrase": phrase, "word": seen})
            freedom.append(FREEDOM[PHRASES[phrase]])
    labels: set[str] = set()
    if tagged:
        for tag in _TAG_LINE.finditer(text):
            value, found = evaluate(to_postfix(tag[1]))
            freedom.append(value)
            labels |= found
    return len(words), places, sorted(labels), min(freedom)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence evidence per document.

    Returns ``id_col``, ``n_words``, ``places`` (phrase, label and first word of
    every notice, in text order), ``tag_labels`` (licences named by identifier
    tags) and ``freedom``, from 0 (all rights reserved) to 1 (nothing in the text
    limits reuse): the least free notice decides.  A null or empty text has no
    words and a freedom of 1.  Null and repeated ids stay as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton()
        for batch in batches:
            found = [scan(t.as_py() or "", automaton) for t in batch.column(1)]
            words, places, labels, freedom = zip(*found) if found else ((), (), (), ())
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(words, pa.int64()),
                    pa.array(places, pa.list_(pa.struct({"phrase": pa.string(), "word": pa.int64()}))),
                    pa.array(labels, pa.list_(pa.string())),
                    pa.array(freedom, pa.float64()),
                ],
                names=["id", "n_words", "places", "tag_labels", "freedom"],
            )

    labels = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(
        run, f"id {kind}, n_words long, places array<struct<phrase: string, word: long>>, tag_labels array<string>, freedom double"
    )
    return found.select(
        F.col("id").alias(id_col),
        "n_words",
        F.transform("places", lambda p: F.struct(p.phrase.alias("phrase"), labels[p.phrase].alias("label"), p.word.alias("word"))).alias("places"),
        "tag_labels",
        "freedom",
    )
