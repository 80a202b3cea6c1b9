"""License and copyright notices, found by ordered signature rules."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from civicflow.session import ship_package
from civicflow.sources.tables import read_table

#: What separates words: ASCII other than digits and (folded) letters.
GAP = rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+"
#: All bytes, with those that separate words turned into spaces.
SPACED = re.sub(GAP[:-1], b" ", bytes(range(256)))
#: All bytes, with those of words turned into "a" and the others into spaces.
MARKS = re.sub(rb"[^ ]", b"a", SPACED)
#: Texts are split into words in pieces of about this many bytes, which bounds a task's memory.
PIECE_BYTES = 1 << 16
#: No rule's match has more words than this.
MOST_WORDS = 40
#: What a rule may need besides whole words: the start of license, licence and licensed, and a word that a year may follow at once.
PARTS = (b"licen", b"copyright")
#: Phrases that always count, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licenses: SPDX identifier, and the ways their names are written, words separated by spaces.
LICENSES = {
    "0bsd": ["zero clause bsd"],
    "afl-3.0": ["academic free license"],
    "agpl-3.0": ["gnu affero general public license", "affero gpl", "agplv3", "agpl"],
    "apache-2.0": ["apache license", "apache software license", "apache 2"],
    "apsl-2.0": ["apple public source license"],
    "artistic-2.0": ["artistic license"],
    "blueoak-1.0.0": ["blue oak model license"],
    "bsd-2-clause": ["simplified bsd", "freebsd license", "bsd 2 clause"],
    "bsd-3-clause": ["new bsd", "modified bsd", "revised bsd", "bsd 3 clause"],
    "bsd-4-clause": ["original bsd", "bsd 4 clause"],
    "bsl-1.0": ["boost software license"],
    "busl-1.1": ["business source license"],
    "cc-by-4.0": ["creative commons attribution"],
    "cc-by-sa-4.0": ["creative commons attribution sharealike", "creative commons attribution share alike", "cc by sa"],
    "cc-by-nc-4.0": ["creative commons attribution noncommercial", "creative commons attribution non commercial", "cc by nc"],
    "cc-by-nd-4.0": ["creative commons attribution noderivatives", "creative commons attribution no derivatives", "cc by nd"],
    "cc0-1.0": ["creative commons zero", "cc0"],
    "cddl-1.0": ["common development and distribution license"],
    "cecill-2.1": ["cecill"],
    "cpal-1.0": ["common public attribution license"],
    "cpl-1.0": ["common public license"],
    "ecl-2.0": ["educational community license"],
    "elastic-2.0": ["elastic license"],
    "epl-2.0": ["eclipse public license"],
    "eupl-1.2": ["european union public licence", "european union public license"],
    "gfdl-1.3": ["gnu free documentation license"],
    "gpl-2.0": ["gnu gpl v2", "gplv2", "gpl 2"],
    "gpl-3.0": ["gnu gpl v3", "gplv3", "gpl 3"],
    "isc": ["isc license"],
    "lgpl-2.1": ["gnu lesser general public license", "gnu library general public license", "lgpl"],
    "lppl-1.3c": ["latex project public license"],
    "mit": ["mit license", "mit licence", "expat license", "x11 license"],
    "mpl-2.0": ["mozilla public license"],
    "ms-pl": ["microsoft public license"],
    "ms-rl": ["microsoft reciprocal license"],
    "ncsa": ["university of illinois ncsa open source license"],
    "odbl-1.0": ["open database license", "open data commons open database"],
    "ofl-1.1": ["sil open font license"],
    "openssl": ["openssl license"],
    "osl-3.0": ["open software license"],
    "php-3.01": ["php license"],
    "postgresql": ["postgresql license"],
    "psf-2.0": ["python software foundation license"],
    "qpl-1.0": ["q public license"],
    "ruby": ["ruby license"],
    "sleepycat": ["sleepycat license"],
    "sspl-1.0": ["server side public license"],
    "unlicense": ["the unlicense"],
    "upl-1.0": ["universal permissive license"],
    "vim": ["vim license"],
    "w3c": ["w3c software notice"],
    "wtfpl": ["do what the fuck you want to public license"],
    "zlib": ["zlib license"],
    "zpl-2.1": ["zope public license"],
}
#: Sentences that identify a notice without naming its license.
NOTICES = {
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose"],
    "bsd-3-clause": ["neither the name of", "redistribution and use in source and binary forms"],
    "apache-2.0": ["you may not use this file except in compliance with the license"],
    "gpl": ["this program is free software you can redistribute it and or modify it"],
    "public-domain": ["released into the public domain", "dedicated to the public domain"],
    "copyright": ["copyright c", "copyright 19", "copyright 20"],
}
#: Licenses with several versions: words that every way to write the name has, the name,
#: and the label of each version. In these patterns a space stands for any gap between words.
VERSIONED = [
    ("general public licen", "(?:gnu )?general public licen[cs]e(?: gpl)?", {"1": "gpl-1.0", "2": "gpl-2.0", "3": "gpl-3.0"}),
    ("gpl", "(?:gnu )?gpl", {"1": "gpl-1.0", "2": "gpl-2.0", "3": "gpl-3.0"}),
    ("lesser", "(?:gnu )?lesser (?:general public licen[cs]e|gpl)(?: lgpl)?", {"2 1": "lgpl-2.1", "3": "lgpl-3.0"}),
    ("library", "(?:gnu )?library (?:general public licen[cs]e|gpl)(?: lgpl)?", {"2": "lgpl-2.0", "2 1": "lgpl-2.1"}),
    ("lgpl", "(?:gnu )?lgpl", {"2": "lgpl-2.0", "2 1": "lgpl-2.1", "3": "lgpl-3.0"}),
    ("affero", "(?:gnu )?affero (?:general public licen[cs]e|gpl)(?: agpl)?", {"1": "agpl-1.0", "3": "agpl-3.0"}),
    ("agpl", "(?:gnu )?agpl", {"1": "agpl-1.0", "3": "agpl-3.0"}),
    ("free documentation licen", "(?:gnu )?free documentation licen[cs]e", {"1 1": "gfdl-1.1", "1 2": "gfdl-1.2", "1 3": "gfdl-1.3"}),
    ("apache licen", "apache (?:software )?licen[cs]e", {"1": "apache-1.0", "1 1": "apache-1.1", "2": "apache-2.0"}),
    ("mozilla public licen", "mozilla public licen[cs]e(?: mpl)?", {"1": "mpl-1.0", "1 1": "mpl-1.1", "2": "mpl-2.0"}),
    ("mpl", "mpl", {"1": "mpl-1.0", "1 1": "mpl-1.1", "2": "mpl-2.0"}),
    ("eclipse public licen", "eclipse public licen[cs]e(?: epl)?", {"1": "epl-1.0", "2": "epl-2.0"}),
    ("artistic licen", "artistic licen[cs]e", {"1": "artistic-1.0", "2": "artistic-2.0"}),
]
#: Creative Commons licenses by the words after "creative commons", with all their versions.
COMMONS = {
    "cc-by": "attribution",
    "cc-by-sa": "attribution share ?alike",
    "cc-by-nc": "attribution non ?commercial",
    "cc-by-nd": "attribution no ?deriv(?:ative)?s?(?: works)?",
    "cc-by-nc-sa": "attribution non ?commercial share ?alike",
    "cc-by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?",
}
COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
#: A tag that names licenses by SPDX identifiers, joined by "or", "and" and "with" an exception.
EXPRESSION = re.compile(rb"spdx-license-identifier:[ \t]*(\(*[0-9a-z.+-]+\)*(?:[ \t]+(?:or|and|with)[ \t]+\(*[0-9a-z.+-]+\)*)*)")
IDENTIFIER = re.compile(rb"(with[ \t]+)?\(*([0-9a-z.+-]+)")
#: Short names that mean a license only in such company: label, words that it needs and pattern.
SHORT = [
    ("gpl", "gnu gpl", "gnu gpl"),
    ("gpl", "gpl licen", "gpl licen[cs]ed?"),
    ("gpl", "under gpl", "<grant>gpl"),
    ("lgpl", "under lgpl", "<grant>(?:gnu )?lgpl"),
    ("bsd", "bsd licen", "bsd(?: style)? licen[cs]ed?"),
    ("bsd", "under bsd", "<grant>(?:a )?bsd"),
    ("bsd-2-clause", "clause bsd", "(?:2|two) clause bsd"),
    ("bsd-3-clause", "clause bsd", "(?:3|three) clause bsd"),
    ("bsd-4-clause", "clause bsd", "(?:4|four) clause bsd"),
    ("mit", "mit licensed", "mit licensed"),
    ("mit", "under mit", "<grant>(?:an )?mit"),
    ("apache-2.0", "under apache", "<grant>apache"),
    ("isc", "under isc", "<grant>isc"),
    ("mpl-2.0", "under mpl", "<grant>mpl"),
    ("zlib", "under zlib", "<grant>zlib"),
]


@dataclass(frozen=True)
class Rule:
    """One signature. It runs only on texts with all words (or PARTS) that it ``needs``; of two
    rules, the one with the higher ``priority`` wins where it contains the other's match."""
    label: str
    needs: frozenset[bytes]
    pattern: re.Pattern
    priority: int
    confidence: float


def _spoken(phrase: str) -> bytes:
    return GAP.join(re.escape(word.encode()) for word in phrase.split())


def _rule(label: str, needs: str, body: bytes, priority: int, confidence: float) -> Rule:
    word = rb"[0-9a-z\x80-\xff]"
    return Rule(label, frozenset(re.split(rb"[-. ]", needs.encode())), re.compile(rb"(?<!" + word + rb")" + body + rb"(?!" + word + rb")"),
                priority, confidence)


def build_rules() -> list[Rule]:
    """All rules in the order in which they apply, highest priority first.

    Every license gets a rule for its bare identifier before or after the word license, for each
    written name, and for each name in a phrase that grants it. An identifier with a version is
    a rule by itself.
    Versions of a license have rules for the number after the name, before it, and in the
    notice of its publisher, "or later" included.
    """
    grant = rb"(?:licen[cs]ed|released|distributed|available|published|provided)" + GAP + rb"under" + GAP + rb"(?:the" + GAP + rb")?(?:terms" + GAP + rb"of" + GAP + rb"(?:the" + GAP + rb")?)?"
    rules = []
    for spdx, names in LICENSES.items():
        tag = re.escape(spdx.encode())
        rules.append(_rule(spdx, f"{spdx} licen", tag + GAP + rb"licen[cs]e|licen[cs]e:?[ \t]+" + tag, 2, 0.8))
        for name in names:
            rules.append(_rule(spdx, f"under {name}", grant + _spoken(name), 3, 0.95))
            rules.append(_rule(spdx, name, _spoken(name), 1, 0.6))
    spoken = lambda pattern: pattern.encode().replace(b" ", rb"(?:" + GAP + rb")").replace(b"<grant>", grant)
    for needs, name, versions in VERSIONED:
        for number, label in versions.items():
            version = f"(?:version |ver |v ?){number}" + ("" if " " in number else "(?: 0)?")
            later = "(?: or (?:at your option )?(?:any )?(?:later|newer)(?: versions?)?)?"
            for form in (f"{name} {version}{later}", f"{version}{later} of the {name}",
                         f"{name} as published by the free software foundation (?:either )?{version}(?: of the license)?{later}"):
                rules.append(_rule(label, needs, spoken(f"(?:<grant>)?{form}"), 3, 0.95))
    for label, name in COMMONS.items():
        for number in COMMONS_VERSIONS:
            form = f"(?:<grant>)?creative commons {name}(?: licen[cs]e)? (?:version |ver |v ?)?{number.replace('.', ' ')}(?: (?:international|unported|generic))?"
            rules.append(_rule(f"{label}-{number}", "creative commons attribution", spoken(form.replace(" ?", "(?:<gap>)?")).replace(b"<gap>", GAP), 3, 0.95))
    for label in sorted(KNOWN):
        if re.search(r"-[0-9]+\.[0-9]", label):
            rules.append(_rule(label, label, re.escape(label.encode()) + rb"(?:-only|-or-later|\+)?", 3, 0.9))
    rules += [_rule(label, needs, spoken(pattern), 1, 0.7) for label, needs, pattern in SHORT]
    rules.append(_rule("copyright", "copyright", rb"copyright[ \t]*(?:\xc2\xa9|\(c\))?[ \t]*[0-9]{4}", 2, 0.9))
    for label, sentences in NOTICES.items():
        for sentence in sentences:
            start = _spoken(sentence) + (rb"[0-9]{2}" if sentence[-1].isdigit() else b"")
            rules.append(_rule(label, sentence.rstrip(" 0123456789"), start, 2, 0.9))
    return sorted(rules, key=lambda r: -r.priority)


#: Identifiers that a tag may name.
KNOWN = {*LICENSES, *(label for _, _, versions in VERSIONED for label in versions.values()),
         *(f"{label}-{number}" for label in COMMONS for number in COMMONS_VERSIONS)}
BASE = [_rule(label, phrase, _spoken(phrase), 0, 0.5) for phrase, label in PHRASES.items()]
RULES = build_rules()
#: Every word that rules need, and how many do.
USES = Counter(word for rule in BASE + RULES for word in rule.needs)
NEEDED = frozenset(USES)
#: Each rule's place in RULES, listed under the one of its words that the fewest rules need.
BY_WORD: dict[bytes, list[int]] = {word: [] for word in NEEDED}
for place, rule in enumerate(RULES):
    BY_WORD[min(sorted(rule.needs), key=USES.__getitem__)].append(place)


def _hint() -> str:
    """A pattern for one word of every rule, the longest that it needs but for common ones."""
    words = {max(sorted(rule.needs), key=lambda word: (word not in (b"by", b"under"), len(word))) for rule in BASE + RULES}
    whole = b"|".join(sorted(words.difference(PARTS)))
    return (rb"(?:^|[^0-9a-z])(?:" + whole + rb")(?:[^0-9a-z]|$)|spdx|" + b"|".join(PARTS)).decode()


#: Matches every text that has a notice, and a few others. Arrow searches a whole column for it.
HINT = _hint()


def stretch(text: bytes, word: bytes) -> tuple[int, int]:
    """The part of a text in lower case in which every match with ``word`` lies."""
    text = text.translate(SPACED)
    first, last = text.find(word), text.rfind(word)
    before, after = text[:first].rsplit(None, MOST_WORDS), text[last:].split(None, MOST_WORDS)
    return len(before[0]) if len(before) > MOST_WORDS else 0, len(text) - (len(after[-1]) if len(after) > MOST_WORDS else 0)


def rules_for(text: bytes, present: set[bytes]) -> list[tuple[Rule, int, int]]:
    """The rules whose needs are all ``present``, in the order in which they apply, and the
    part of the text that each has to search."""
    chosen = []
    for word in present:
        if places := [at for at in BY_WORD[word] if RULES[at].needs <= present]:
            part = stretch(text, word)
            chosen += [(at, *part) for at in places]
    return [(RULES[at], start, end) for at, start, end in sorted(chosen)]


def surviving(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """``found`` without matches that lie inside one of higher priority, or inside a longer
    one of the same priority."""
    kept: list[tuple[int, int, Rule]] = []
    for _, level in groupby(sorted(found, key=lambda f: (-f[2].priority, f[0], -f[1])), key=lambda f: f[2].priority):
        # A match is inside another if one that starts no later ends no earlier.
        higher = sorted((start, end) for start, end, _ in kept)
        reach, furthest, at = -1, -1, 0
        for start, end, rule in level:
            while at < len(higher) and higher[at][0] <= start:
                reach, at = max(reach, higher[at][1]), at + 1
            if end > max(reach, furthest):
                kept.append((start, end, rule))
                furthest = end
    return kept


def tagged(text: bytes) -> Iterator[tuple[int, int, Rule]]:
    """The licenses that SPDX tags name, one match for each."""
    for m in EXPRESSION.finditer(text) if b"spdx" in text else ():
        for part in IDENTIFIER.finditer(text, *m.span(1)):
            label = re.sub(r"(-only|-or-later|\+)$", "", part.group(2).decode())
            if not part.group(1) and label in KNOWN:
                yield *part.span(2), Rule(label, frozenset(), EXPRESSION, 4, 1.0)


def count_words(text: bytes) -> int:
    """The number of words in a text in lower case."""
    marks = text.translate(MARKS)
    return marks.count(b" a") + marks.startswith(b"a")


def words_needed(text: bytes) -> set[bytes]:
    """The words (and PARTS) in a text in lower case that rules need."""
    present = {part for part in PARTS if part in text}
    text, at = text.translate(SPACED), 0
    while at < len(text):
        end = text.find(b" ", at + PIECE_BYTES)
        end = len(text) if end < 0 else end
        present.update(NEEDED.intersection(text[at:end].split()))
        at = end
    return present


def scan(text: bytes, hinted: bool = True) -> tuple[int, int, int | None, int | None, str, str, float]:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text.
    Where HINT is known not to match, ``hinted`` is false and the words are only counted."""
    text = text.lower()                 # of bytes: A-Z alone
    if not hinted:
        return count_words(text), 0, None, None, "", "", 0.0
    present = words_needed(text)
    base = [(m.start(), rule) for rule in BASE if rule.needs <= present for m in rule.pattern.finditer(text)]
    found = [(*m.span(), rule) for rule, start, end in rules_for(text, present) for m in rule.pattern.finditer(text, start, end)]
    found += tagged(text)
    kept = surviving(found)
    places = [at for at, _ in base]
    ends = [count_words(text[:at]) for at in (min(places), max(places))] if places else (None, None)
    labels = {rule.label for _, rule in base}
    return (count_words(text), len(base), *ends, ",".join(sorted(labels)),
            ",".join(sorted(labels | {rule.label for _, _, rule in kept})),
            max([r.confidence for _, r in base] + [r.confidence for _, _, r in kept], default=0.0))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License notices in each document's whole text; null and empty texts have none.

    Returns doc_id, n_words, n_base (places of the fixed phrases), first_word and last_word
    (where the first and last of them start, in words from 0; else null), base_labels,
    labels (those of the rules too) and score, the confidence of the surest match.
    """
    fields = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
              "base_labels": "string", "labels": "string", "score": "double"}
    types = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hints = pc.match_substring_regex(batch.column("text"), HINT, ignore_case=True)
            rows = [scan((text.as_py() or "").encode(), hint.as_py()) for text, hint in zip(batch.column("text"), hints, strict=True)]
            columns = list(zip(*rows, strict=True)) if rows else [[]] * len(fields)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, types[t]) for c, t in zip(columns, fields.values(), strict=True))],
                names=["doc_id", *fields])

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{n} {t}" for n, t in fields.items()))


def licenses_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of all documents."""
    return scan_licenses(read_table(spark, folder, "documents"))
