"""Corpus operators against brute force, on small rows with nulls, repeats, ties and long texts."""

from __future__ import annotations

import base64
import bz2
import collections
import gzip
import hashlib
import json
import lzma
import random
import re
import zlib

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from civicflow.llm import (decontamination, licenses, mixing, near_duplicates, quality, secrets,
                           sharding, suffix_dedup, tool_calls, toxicity)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BLANK_WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, size string, shard string"


def sentence(seed: int, words: int) -> str:
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i * seed) % 997}" for i in range(words))


LONG = sentence(1, 6000)
TEXTS = [
    (1, sentence(2, 120)), (2, sentence(2, 120)), (2, sentence(2, 120)), (3, sentence(2, 119) + " other"),
    (4, None), (5, ""), (6, " \t\n"), (7, "É é ÉCOLE " + sentence(3, 80)), (8, LONG), (9, "x " + LONG),
    (10, "one two"), (11, "One, TWO!"), (None, sentence(4, 90)), (None, None), (12, "a\nb\na\n\n\nb c\nb c"),
    (13, sentence(5, 40) + " " + sentence(4, 90)), (14, "a b c " * 60), (15, "#" * 30 + " " + sentence(6, 70)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None][n % 2], ["a", "b", None][n % 3], "own", "own") for n, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def multiset(rows) -> collections.Counter:
    return collections.Counter(map(tuple, rows))


def test_repeats_are_cut_as_a_scan_of_all_strings_would(docs, empty):
    first, want = {}, []
    for i, t in TEXTS:
        text = (t or "").encode()
        for p in range(len(text) - 49):
            key = text[p:p + 50]
            first[key] = min(first.get(key, 1 << 70), 1 << 62 if i is None else i)
    for i, t in TEXTS:
        text = (t or "").encode()
        gone = bytearray(len(text))
        for p in range(len(text) - 49):
            if first[text[p:p + 50]] < (1 << 62 if i is None else i):
                gone[p:p + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(text, gone) if not g)
        want.append((i, len(text), len(text) - len(kept), len(re.findall(rb"\x01+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    got = suffix_dedup.remove_repeats(docs).drop("spans").collect()
    assert multiset(got) == multiset(want)
    assert any(row[2] for row in want)
    assert suffix_dedup.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("same", [2, None])
def test_different_texts_under_one_id_lose_what_an_earlier_one_has(spark, monkeypatch, same):
    passage = "a passage of well over fifty bytes that thirteen different documents share"
    rows = [(1, f"{sentence(1, 300)} {passage} {sentence(2, 300)}")]
    rows += [(same, f"{sentence(n, 300)} {passage} {sentence(n + 50, 300)}") for n in range(3, 9)]
    rows += [(same, f"{sentence(n, 300)} in equal company: {passage}, and so on and on and on {sentence(n + 50, 300)}") for n in range(9, 15)]
    monkeypatch.setattr(suffix_dedup, "LEAST_BLOCK", 6000)
    monkeypatch.setattr(suffix_dedup, "MOST_BLOCK", 6000)
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["n_removed"] >= len(passage) for r in got) == [False] + [True] * 12


def test_repeats_across_blocks(docs, monkeypatch):
    whole = multiset(suffix_dedup.remove_repeats(docs).collect())
    monkeypatch.setattr(suffix_dedup, "LEAST_BLOCK", 9000)
    monkeypatch.setattr(suffix_dedup, "MOST_BLOCK", 9000)
    assert multiset(suffix_dedup.remove_repeats(docs).collect()) == whole


def test_secrets_below_layers_of_encoding():
    # Made-up credentials.
    plain = "password = hunter2hunter2"
    packed = base64.b64encode(gzip.compress(plain.encode())).decode()
    twice = base64.b64encode(("data " + packed).encode()).decode()
    text = f"é {twice} end"
    base, every = secrets.scan(text)
    assert base == []
    assert ("assign", 2, 2 + len(twice)) in every
    base, every = secrets.scan("token%3A%20abcdefgh1 \\u0041KIA0123456789ABCDEF")
    assert not base and [kind for kind, _, _ in every] == ["assign", "access"]
    assert every[0][1:] == (0, 20) and every[1][1:] == (21, 46)
    assert secrets.scan("secret=token = abcdefghij")[0] == []      # the short first match uses up the second
    assert secrets.scan("ſecret=abcdefghij")[0] == []              # only ASCII letters fold


def test_secrets_in_base64_over_several_lines():
    # Made-up credentials.
    plain = sentence(30, 60) + " password = hunter2hunter2 " + sentence(31, 5)
    for data in (gzip.compress(plain.encode()), plain.encode()):
        for width, gap in ((76, "\n"), (64, "\r\n  ")):
            run = base64.b64encode(data).decode()
            block = gap.join(run[i:i + width] for i in range(0, len(run), width))
            assert block.count("\n") > 2
            for before, after in (("", ""), ("see: ", " end"), ("a_long_name_before_it\n", "\n\nend")):
                every = secrets.scan(before + block + after)[1]
                assert any(kind == "assign" and end - start <= len(block) for kind, start, end in every)
    one = base64.b64encode(b"token = abcdefghijk").decode()
    assert secrets.scan(f"{one}\nnext line")[1] == [("assign", 0, len(one))]


def test_odd_characters_hide_no_secrets():
    # Made-up credentials among deliberately odd bytes.
    secret = b"password = hunter2hunter2"
    inner = base64.b64encode(gzip.compress(secret))
    for odd in ("\u00a0", "\ufeff", "\u200b", "\f", "\0" * 600):
        for held in (secret, inner):
            run = base64.b64encode(odd.encode() + b" " + held + b" \n").decode()
            assert ("assign", 0, len(run)) in secrets.scan(run)[1]
    run = base64.b64encode(b"caf\xe9 " + secret).decode()
    assert secrets.scan(run)[1] == [("assign", 0, len(run))]
    assert secrets.scan("%E9%20token%3A%20abcdefgh1")[1] == [("assign", 6, 26)]


def test_every_compressed_layer_is_searched(monkeypatch):
    # Made-up credentials.
    secret, other = b"password = hunter2hunter2", sentence(8, 900).encode()
    found = lambda data: secrets.scan(base64.b64encode(data).decode())[1]
    for pack in (gzip.compress, bz2.compress, lzma.compress, zlib.compress):
        assert len(found(pack(other) + pack(secret))) == 1           # the second file in one run
    damaged = bytearray(gzip.compress(secret))
    damaged[-8] ^= 1
    assert len(found(bytes(damaged))) == 1                           # a wrong checksum
    assert len(found(gzip.compress(gzip.compress(secret)))) == 1
    monkeypatch.setattr(secrets, "WINDOW_BYTES", 5000)
    monkeypatch.setattr(secrets, "OVERLAP_BYTES", 100)
    for before in range(4980, 5010, 7):
        assert len(found(gzip.compress(b"." * before + secret + b"." * 90000))) == 1
        assert len(found(gzip.compress(b" " * (9 * before) + base64.b64encode(secret)))) == 1


def test_secret_counts(docs, empty):
    got = secrets.scan_secrets(docs).collect()
    assert len(got) == len(TEXTS) and all(r["base_sha256"] == hashlib.sha256(b"").hexdigest() for r in got)
    assert secrets.scan_secrets(empty).count() == 0


def test_tool_calls(spark):
    # Made-up chat turns.
    def call(conv, turn, *calls):
        return (conv, turn, "assistant", json.dumps({"content": "", "tool_calls": [
            {"id": i, "name": n, "arguments": json.dumps(a)} for i, n, a in calls]}))

    def result(conv, turn, i):
        return (conv, turn, "tool", json.dumps({"tool_call_id": i, "content": "r"}))

    ref = lambda i: {"q": {"$result": i}}
    rows = [call(1, 1, ("c", "f", ref("b")), ("b", "f", ref("a"))), call(1, 0, ("a", "f", {"q": "x", "n": 1})), result(1, 2, "a"),
            result(1, 3, "b"), result(1, 3, "c"), result(1, 4, "c"), call(2, 0, ("a", "f", ref("b")), ("b", "f", ref("a"))),
            call(None, 0, ("a", "g", {}), ("z", "f", {"n": 1}), ("y", "f", ref("lost")), (None, "f", {"q": "x"})), result(3, 0, "a"),
            (4, 0, "assistant", None), (4, 1, "assistant", "plain text"), (None, None, None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    schemas = spark.createDataFrame([("f", json.dumps({"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}}}))],
                                    "name string, schema string")
    got = {(r["conv_id"], r["id"]): r for r in tool_calls.link_tool_calls(messages, schemas).collect()}
    assert {k: (r["step"], r["status"]) for k, r in got.items()} == {
        (1, "a"): (0, "ok"), (1, "b"): (1, "ok"), (1, "c"): (2, "ok"), (2, "a"): (None, "cycle"), (2, "b"): (None, "cycle"),
        (None, "a"): (0, "unknown_tool"), (None, "z"): (0, "invalid_arguments: $.q: missing"),
        (None, "y"): (0, "unknown_reference"), (None, "#0.3"): (0, "no_result"), (3, "a"): (None, "no_call")}
    assert got[1, "a"]["json"] == '{"arguments":{"n":1,"q":"x"},"id":"a","name":"f","result":"r"}'
    assert got[1, "c"]["n_results"] == 2 and got[1, "c"]["result_turn"] == 3
    assert tool_calls.link_tool_calls(messages.limit(0), schemas).count() == 0


def test_odd_arguments_stop_nothing_and_ids_serve_again(spark):
    # Made-up chat turns, some deliberately broken.
    odd = {"half": '{"q":"\\ud83d"}', "long": '{"n":' + "7" * 400 + "}", "deep": '{"q":' + "[" * 20000 + "]" * 20000 + "}", "text": "{"}
    call = lambda turn, i, name, arguments: (1, turn, "assistant", json.dumps({"tool_calls": [{"id": i, "name": name, "arguments": arguments}]}))
    result = lambda turn, i, text: (1, turn, "tool", json.dumps({"tool_call_id": i, "content": text}))
    rows = [call(0, name, "f", text) for name, text in odd.items()] + [call(0, "s", "broken", "{}"), call(0, "m", "wrong", '{"n":1}')]
    rows += [call(2, "call_0", "f", '{"q":1}'), result(3, "call_0", "one"), call(4, "call_0", "f", '{"q":{"$result":"call_0"}}'),
             result(5, "call_0", "two"), call(6, "x", "f", '{"q":{"$result":"call_0"}}')]
    schemas = [("f", '{"type":"object","properties":{"n":{"type":"integer"}}}'), ("broken", "{"), ("wrong", '{"properties":{"n":{"minimum":"a"}}}')]
    out = tool_calls.link_tool_calls(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"),
                                     spark.createDataFrame(schemas, "name string, schema string")).collect()
    got = {(r["id"], r["call_turn"]): r for r in out}
    assert {k[0]: r["status"] for k, r in got.items() if k[1] == 0} == {
        "half": "no_result", "long": "no_result", "deep": "invalid_arguments: $: nested too deeply", "text": "invalid_arguments: $: not JSON",
        "s": "invalid_schema", "m": "invalid_schema"}
    assert json.loads(got["half", 0]["json"])["arguments"] == {"q": "\ud83d"}
    assert [(got["call_0", t]["step"], json.loads(got["call_0", t]["json"])["result"], got["call_0", t]["status"]) for t in (2, 4)] == [
        (0, "one", "ok"), (1, "two", "ok")]
    assert got["x", 6]["step"] == 2 and len(out) == 9


def test_toxicity_learns_words_and_stems(spark, empty):
    rows = [(i, sentence(i, 60) + (f" vile{i % 7}ness" if i % 3 == 0 else ""), "en") for i in range(1200)]
    docs = spark.createDataFrame([*rows, (5000, None, None), (5001, "", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(1200)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert len(scored) == 1202 and all(0 <= r["score"] <= 1 for r in scored)
    held = [r for r in scored if r["held_out"] and r["doc_id"] < 1200]
    assert held and sum(r["predicted"] == int(r["doc_id"] % 3 == 0) for r in held) > 0.95 * len(held)
    blank = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.limit(0)))
    assert blank.where("score <> 0.5").count() == 0
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels)).count() == 0


def test_toxicity_weighs_each_document_once(spark, tmp_path):
    rows = [(i, sentence(i, 40) + (" vile" if i % 3 == 0 else ""), ["en", "sv", None][i % 2]) for i in range(900)]
    rows += [(None, "vile", "en"), (6, "another w1", "sv"), (6, None, None), (2000, "", "en"), (2001, "vile", None), (2001, "vile", None)]
    labels = [(i, int(i % 3 == 0)) for i in range(900)] + [(3, 1), (4, 1), (None, 1), (7, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    for most in (len(labels), 0):
        folder = f"{tmp_path}/{most}"
        docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
        marked = spark.createDataFrame(labels[:most], "doc_id long, toxic int")
        docs.write.parquet(f"{folder}/documents.parquet")
        marked.write.parquet(f"{folder}/labels.parquet")
        scored = toxicity.toxicity_by_document(spark, folder)
        assert "text#" not in scored._jdf.queryExecution().executedPlan().toString()
        apart = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, marked))
        assert scored.schema == apart.schema and scored.count() == len(rows)
        plain = lambda df: multiset((r["doc_id"], r["held_out"], round(r["score"], 5), r["predicted"], r["flagged"]) for r in df.collect())
        assert plain(scored) == plain(apart)


def test_rare_languages_get_thresholds_from_all_labels(spark):
    rows = [(i, sentence(i, 20) + (" vileness" if i % 3 == 0 else ""), "sv" if i % 8 == 0 else "en") for i in range(3200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(3200)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, most_rows=150)
    assert set(model.thresholds) == {"", "en", "sv"}
    flagged = {r["doc_id"] for r in toxicity.score_toxicity(docs, model).where("flagged").collect()}
    assert len(flagged ^ set(range(0, 3200, 3))) < 160


def test_shards(spark, docs, empty):
    tree = sharding.even_tree(2, 2, 2)
    grown = sharding.with_region(tree, "new", {8: 1.0})
    many = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    rows = sharding.shard_documents(many, tree, grown).collect()
    sizes = collections.Counter(r["shard"] for r in rows)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.15 * min(sizes.values())
    moved = [r for r in rows if r["grown_shard"] != r["shard"]]
    assert {r["grown_shard"] for r in moved} == {8} and abs(len(moved) - 20000 / 9) < 300
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    heavy = {**tree, "region0": {**tree["region0"], "rack0": {0: 3.0, 1: 1.0}}}
    after = {r["doc_id"]: r["shard"] for r in sharding.shard_documents(many, heavy).collect()}
    assert all(after[r["doc_id"]] <= 3 for r in rows if after[r["doc_id"]] != r["shard"])    # only into the heavier region
    assert sharding.shard_documents(docs, tree).count() == len(TEXTS) and sharding.shard_documents(empty, tree).count() == 0


def test_license_phrases_and_suppression(docs, empty):
    text = "CC-BY x. Licensed under the Apache License; GNU Lesser General\nPublic License. All rights reserved"
    n, base, first, last, base_labels, labels, score = licenses.scan(text.encode())
    assert (n, base, first, last, base_labels) == (16, 3, 0, 13, "cc-by,gpl,reserved")
    assert labels == "apache-2.0,cc-by,gpl,lgpl-2.1,reserved" and 0 < score <= 1
    assert len(licenses.RULES) > 200
    assert licenses.scan("accc by".encode())[1] == 0
    assert licenses.scan_licenses(docs).count() == len(TEXTS) and licenses.scan_licenses(empty).count() == 0


def test_license_tags_and_identifiers():
    lines = {
        "SPDX-License-Identifier: BSD-3-Clause OR MIT": "bsd-3-clause,mit", "SPDX-License-Identifier: MPL-1.1": "mpl-1.1",
        "SPDX-License-Identifier: GPL-1.0-only": "gpl-1.0", "// SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0) AND ISC": "gpl-2.0,isc",
        "SPDX-License-Identifier: see below": "", "LGPL-3.0-or-later": "lgpl-3.0", "Copyright © 2020 Ann": "copyright",
        "Creative Commons Attribution-ShareAlike 3.0": "cc-by-sa-3.0", "under Creative Commons Attribution 4.0 International": "cc-by-4.0",
        "Licensed under the Creative Commons Attribution-NonCommercial-NoDerivatives License, version 2.5": "cc-by-nc-nd-2.5",
    }
    assert {line: licenses.scan(line.encode())[5] for line in lines} == lines


def test_license_rules_are_chosen_by_whole_words(spark, monkeypatch):
    chosen = lambda text: {rule.label for rule, _, _ in licenses.rules_for(text, licenses.words_needed(text))}
    assert not chosen(b"permit the vim of mitten, what quality: er geht mit licht, general apache rule")
    assert chosen(b"mit-licensed") == {"mit"}
    # Made-up notices: what the choice leaves out must never match.
    draw = random.Random(8)
    parts = ["mit", "licensed under the", "released under", "license", "licence: ", "Licensee", "gnu", "GPL", "gplv3", "version", "v2", "2.0", "cc-by-sa-4.0", "copyright",
             "copyright2020", "copyright\u00a9 1999", "(c)", "x", "apache", "bsd", "two clause", "0bsd", "spdx-license-identifier:", "\u00e9", "all rights reserved", "cc by",
             "general public", "creative commons attribution", "share alike", "or later", "of the", "mpl-1.1+", "affero", *(n for names in licenses.LICENSES.values() for n in names)]
    texts = ["".join(draw.choice(parts) + draw.choice([" ", " ", "\n", "-", "", ", ", "\t"]) for _ in range(12)).encode() for _ in range(1500)]
    texts += [(b"far, away \n" * draw.randrange(60)).join(draw.sample(texts[:1500], 3)) for _ in range(300)]
    texts += [b"", b" ", b"\x00", b"mit " * 40000 + b"license all rights reserved", b"m" * 70000 + b" cc by"]
    found = [licenses.scan(text) for text in texts]
    words = [len(WORD.findall(text.decode().lower())) for text in texts]
    assert [row[0] for row in found] == words and sum(row[5] != "" for row in found) > 1000
    # Texts without a hint are only counted.
    hinted = lambda *texts: pc.match_substring_regex(pa.array(texts), licenses.HINT, ignore_case=True).to_pylist()
    assert hinted("Permit what you can under the new name, step by step", "", None, "xCOPYRIGHT", "a (Mit) b", "zlib") == [False, False, None, True, True, True]
    table = spark.createDataFrame([*enumerate(text.decode() for text in texts), (-1, None), (None, "one two")], "doc_id long, text string")
    rows = {row[0]: tuple(row[1:]) for row in licenses.scan_licenses(table).collect()}
    assert rows.pop(-1) == (0, 0, None, None, "", "", 0.0) and rows.pop(None) == (2, 0, None, None, "", "", 0.0)
    assert [rows[n] for n in range(len(texts))] == found
    monkeypatch.setattr(licenses, "rules_for", lambda text, present: [(rule, 0, len(text)) for rule in licenses.RULES])
    assert [licenses.scan(text) for text in texts] == found


def test_license_rules_search_only_near_their_words():
    longest = (b"released under the terms of the GNU Library General Public License (LGPL) as published by the Free Software Foundation; "
               b"either version 2.1 of the License, or (at your option) any later versions")
    text = b"one two " * 5000 + longest + b" three four" * 5000
    lower = text.lower()
    chosen = licenses.rules_for(lower, licenses.words_needed(lower))
    assert chosen and all(end - start < 1000 for _, start, end in chosen)
    assert licenses.scan(text)[5:] == licenses.scan(longest)[5:] == ("gpl,lgpl-2.1", 0.95)
    assert max(rule.pattern.pattern.count(licenses.GAP) for rule in licenses.RULES) < licenses.MOST_WORDS


def test_suppression_equals_comparing_all_pairs():
    draw = random.Random(2)
    rules = [licenses.Rule(str(n), b"", None, n % 4, 1.0) for n in range(12)]
    for size in [0, 1, 5, 40] * 50:
        found = [(a, a + draw.randrange(1, 9), draw.choice(rules)) for a in (draw.randrange(30) for _ in range(size))]
        kept = []
        for start, end, rule in sorted(found, key=lambda f: (-f[2].priority, f[0] - f[1], f[0])):
            if not any(s <= start and end <= e for s, e, _ in kept):
                kept.append((start, end, rule))
        key = lambda f: (f[0], f[1], f[2].priority)
        assert sorted(map(key, licenses.surviving(found))) == sorted(map(key, kept))


def test_license_versions_and_short_names():
    lines = {
        "GNU General Public License, version 3": "gpl,gpl-3.0", "under version 2 of the GPL": "gpl-2.0", "GPL v1": "gpl-1.0",
        "the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or "
        "(at your option) any later version": "gpl,gpl-2.0",
        "Licensed under the GNU Lesser General Public License v3 or later": "gpl,lgpl-3.0", "LGPL version 2.1": "lgpl-2.1",
        "GNU Library General Public License, version 2": "gpl,lgpl-2.0", "GNU Affero General Public License version 3": "agpl-3.0,gpl",
        "Affero GPL version 1": "agpl-1.0", "AGPL v1": "agpl-1.0", "AGPL version 3": "agpl-3.0",
        "GNU Free Documentation License, Version 1.1": "gfdl-1.1", "GNU Free Documentation License, Version 1.2": "gfdl-1.2",
        "GNU Free Documentation License, Version 1.3": "gfdl-1.3", "Apache License, Version 2.0": "apache-2.0",
        "Apache Software License, Version 1.1": "apache-1.1", "Apache License 1": "apache-2.0", "Apache License, version 1.0": "apache-1.0",
        "Mozilla Public License Version 1.1": "mpl-1.1", "Mozilla Public License, v. 2.0": "mpl-2.0", "Mozilla Public License v1.0": "mpl-1.0",
        "MPL version 1.0": "mpl-1.0", "MPL v1.1": "mpl-1.1", "MPL v2": "mpl-2.0",
        "Eclipse Public License v1.0": "epl-1.0", "Eclipse Public License v2.0": "epl-2.0",
        "Artistic License version 1.0": "artistic-1.0", "Artistic License version 2.0": "artistic-2.0",
        "GNU GPL": "gpl", "GPL licensed": "gpl", "released under the GPL": "gpl", "BSD license": "bsd", "BSD-style license": "bsd",
        "distributed under BSD": "bsd", "two-clause BSD": "bsd-2-clause", "3-clause BSD": "bsd-3-clause", "four clause BSD": "bsd-4-clause",
        "MIT licensed": "mit", "licensed under MIT": "mit", "licensed under Apache": "apache-2.0", "licensed under ISC": "isc",
        "available under the terms of the MPL": "mpl-2.0", "released under zlib": "zlib",
        "she studied at MIT": "", "BSD is a system": "", "version 3 of the plan": "",
    }
    assert {line: licenses.scan(line.encode())[5] for line in lines} == lines
    assert "lgpl" in licenses.scan(b"provided under the LGPL")[5]


def test_mix_follows_targets(spark, docs, empty):
    rows = [(i, " ".join(["w"] * (i % 50 + 1)), ["a", "b", "c", None][min(i % 10, 3)]) for i in range(4000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    by = {r["source"]: r for r in mixed.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size"),
        F.max("copies").alias("most")).collect()}
    left, total, weight = {k: 2 * r["size"] for k, r in by.items()}, 1.5 * sum(r["size"] for r in by.values()), {"a": 5, "b": 2, "c": 1, None: 5}
    want, open_ = {}, set(by)
    while open_:                                # share out, round by round
        rest = total - sum(want.values())
        share = {k: rest * weight[k] / sum(weight[x] for x in open_) for k in open_}
        full = {k for k in open_ if share[k] >= left[k]}
        want |= {k: float(left[k]) for k in full} if full else share
        open_ = open_ - full if full else set()
    for source, r in by.items():
        assert r["target"] == pytest.approx(want[source]) and r["taken"] == pytest.approx(r["target"], rel=0.03) and r["most"] <= 2
    assert mixing.repeated(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mix(docs).count() == len(TEXTS) and mixing.mix(empty).count() == 0


def test_passages_as_a_scan_of_all_windows_finds_them(spark, docs, empty):
    items = [("a", sentence(2, 30)), ("b", "one TWO"), ("c", None), ("d", ""), ("e", "école"), ("f", sentence(4, 13)), ("a", "b c b")]
    windows = collections.defaultdict(set)
    for name, text in items:
        words = WORD.findall((text or "").translate(FOLD))
        for k in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[k:k + 13])].add(name)
    want = []
    for i, t in TEXTS:
        words, hit, found = WORD.findall((t or "").translate(FOLD)), set(), set()
        for window, names in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= names
        want.append((i, len(words), len(hit), len(found), ",".join(sorted(found)), bool(hit) and 20 * len(hit) >= len(words)))
    table = spark.createDataFrame(items, "item_id string, text string")
    got = decontamination.find_passages(docs, table, ["doc_id"]).withColumn("item_ids", F.array_join("item_ids", ","))
    assert multiset(got.select("doc_id", "n_words", "n_hit", "n_items", "item_ids", "contaminated").collect()) == multiset(want)
    assert decontamination.find_passages(docs, table.limit(0), ["doc_id"]).where("n_hit = 0").count() == len(TEXTS)
    assert decontamination.find_passages(empty, table, ["doc_id"]).count() == 0
    assert decontamination.without_contaminated(docs, table).count() == sum(not r[-1] for r in want)


def test_near_duplicates(docs, empty):
    got = {(r["doc_id"], r["n_copies"]): r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {k[0]: r["class_id"] for k, r in got.items() if k[0] in (1, 2, 3, 4, 5, 8, 9, 10, 11, 13)} == {
        1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 8: 8, 9: 8, 10: 10, 11: 10, 13: 13}
    assert got[1, 3]["n_links"] == 1 and got[3, 1]["n_links"] == 1 and got[10, 2]["n_links"] == 0
    assert near_duplicates.near_duplicates(empty).count() == 0
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (1, 2, 3, 8, 9)").count() == 2
    assert multiset(kept.where("doc_id is null").select("doc_id", "text").collect()) == multiset([(None, sentence(4, 90)), (None, None)])


def test_different_texts_with_null_or_equal_ids_stay(spark):
    rows = [(None, sentence(20, 90)), (None, sentence(21, 90)), (None, None), (None, None), (None, " - "), (7, sentence(22, 90)),
            (7, sentence(23, 90)), (7, ""), (7, ""), (8, "É")]
    copies = [(None, sentence(20, 90)), (9, sentence(22, 90)), (7, sentence(23, 90))]
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows + copies, "doc_id long, text string").repartition(3))
    assert multiset(kept.collect()) == multiset(rows)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rows = [(i, sentence(9, 200) + f" end{i}") for i in range(40)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["class_id"], r["n_links"]) for r in got} == {(0, 39)}


def test_quality_measures(docs, empty):
    want = []
    for i, t in TEXTS:
        words, lines = BLANK_WORD.findall(t or ""), [x for x in (t or "").split("\n") if BLANK_WORD.search(x)]
        grams = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = collections.Counter(grams)
        covered = {k + j for k, g in enumerate(grams) if often[g] > 1 for j in range(3)}
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered)))
    got = quality.features(docs, ["doc_id"]).drop("n_lines", "n_marks").collect()
    assert multiset(got) == multiset(want) and quality.features(empty, ["doc_id"]).count() == 0


def test_hash_collisions_and_copies_change_no_quality_verdict(spark, monkeypatch):
    # With one hash for all windows every neighbour collides.
    words = spark.createDataFrame([([f"w{i}" for i in range(500)] + ["w1", "w2", "w3"],)], "w array<string>")
    assert words.select(quality.repeated_window_words(F.col("w"), F.size("w"))).first()[0] == 6
    with monkeypatch.context() as patched:
        patched.setattr(quality.F, "xxhash64", lambda *parts: F.lit(5).cast("long"))
        assert words.select(quality.repeated_window_words(F.slice("w", 1, 500), F.lit(500))).first()[0] == 0
    rows = spark.createDataFrame([(i, sentence(i, 100), "en") for i in range(60)], "doc_id long, text string, _stratum string")
    labels = spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int")
    measured = quality.features(rows.crossJoin(spark.range(30)), ["doc_id", "_stratum"])
    assert quality.risk_controlled_cutoffs(measured, labels).count() == 0


def test_binomial_tail(spark):
    import math
    cases = [(0, 50), (3, 400), (10, 2000), (90, 10000)]
    table = spark.createDataFrame(cases, "k long, n long")
    for r in table.select("k", "n", quality.binomial_tail(F.col("k"), F.col("n"), 0.01).alias("p")).collect():
        exact = sum(math.comb(r["n"], i) * 0.01 ** i * 0.99 ** (r["n"] - i) for i in range(r["k"] + 1))
        assert r["p"] == (pytest.approx(exact, rel=1e-9) if r["k"] < r["n"] * 0.01 else 1.0)


def test_cutoffs_reject_junk_and_spare_good_documents(spark, docs):
    rows = [(i, sentence(i, 100) if i % 10 else " ".join(w + "###" for w in sentence(i, 100).split()), "en") for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(4000)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.good_documents(table, labels).collect()}
    assert kept == {i for i in range(4000) if i % 10}
    assert quality.good_documents(docs, labels.limit(0)).columns == docs.columns
