"""Merkle manifests, language identification and source audits against plain Python.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import language_id, merkle, source_audit

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, id string, n long, place long, tree string, term string"


def rows_of(spark, rows):
    """Rows (doc_id, source, lang, text) with further columns whose names the operators use themselves."""
    full = [(i, s, lang, None if t is None else len(t), t, "x", 1, 2, "y", "z") for i, s, lang, t in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(2)
    words = ["the", "The", "een", "É", "漢字", "extraordinary", "extraordinarily", "extraordinarilyness", "a", "x1y", "b-c"]
    out = []
    for k in range(700):
        text = " ".join(rnd.choices(words, k=rnd.randint(0, 12)))
        out.append((k * 37 - 900, rnd.choice(["s1", "s1", "s1", "s2", "é", "", None]), rnd.choice(["en", "fr", None]), text))
    out += [(2**60, "s1", "en", None), (-(2**60), "s1", "en", ""), (5, "lone", "de", "Ab " * 40_000)]
    out += [(None, "s1", "en", "no id"), (None, "s1", "fr", "no id"), (7, "s2", "en", "twice"), (7, "s2", "en", "again")]
    return out + [(8, "s2", "en", "copy")] * 3


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][k : k + 16])) for k in range(0, len(out[-1]), 16)])
    return out


def beside(tree, place):
    out = []
    for nodes in tree[:-1]:
        start = place // 16 * 16
        out.append(("".join(nodes[start:place]), "".join(nodes[place + 1 : start + 16])))
        place //= 16
    return out


def plain_manifest(rows):
    sources = defaultdict(list)
    for i, source, lang, text in rows:
        values = (i, source, lang, None if text is None else len(text), text)
        leaf = digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
        sources[source].append(((i is not None, i or 0), leaf, i))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([leaf for _, leaf, _ in sorted(sources[s], key=lambda x: x[:2])]) for s in order}
    top = levels([trees[s][-1][0] for s in order])
    out = []
    for j, source in enumerate(order):
        for k, (_, leaf, i) in enumerate(sorted(sources[source], key=lambda x: x[:2])):
            path = beside(trees[source], k) + beside(top, j)
            out.append((i, leaf, trees[source][-1][0], top[-1][0], digest("".join(a + b for a, b in path))))
    return out


def by_text(rows):
    return sorted(rows, key=repr)


def test_manifest_matches_a_plain_tree(spark, rows):
    leaf = merkle.leaf_hash([F.col(c) for c in merkle.COLUMNS])
    damaged = F.when(F.col("doc_id") % 4 == 0, F.sha2(F.lit("other"), 256)).otherwise(leaf)
    found = merkle.manifest(rows_of(spark, rows), "doc_id", "source", leaf, damaged).collect()
    assert by_text(tuple(r)[:5] for r in found) == by_text(plain_manifest(rows))
    for r in found:
        assert r.verified == (r.doc_id is None or r.doc_id % 4 != 0)
        assert r.verified == (r.folded_root == r.root)


def test_manifest_with_more_than_one_span(spark):
    """A source with more leaves than one array holds, and its neighbours."""
    many = [(k, "big" if k % 50 else "small", "en", str(k)) for k in range(merkle.SPAN * 2 + 100)]
    leaf = merkle.leaf_hash([F.col(c) for c in merkle.COLUMNS])
    found = merkle.manifest(rows_of(spark, many), "doc_id", "source", leaf, leaf).collect()
    assert by_text(tuple(r)[:5] for r in found) == by_text(plain_manifest(many))
    assert all(r.verified for r in found)


def test_manifest_of_nothing_and_of_one_row(spark):
    leaf = merkle.leaf_hash([F.col(c) for c in merkle.COLUMNS])
    assert merkle.manifest(rows_of(spark, []), "doc_id", "source", leaf, leaf).count() == 0
    row = merkle.manifest(rows_of(spark, [(1, "s", "en", "t")]), "doc_id", "source", leaf, leaf).first()
    assert row.leaf == row.subroot == row.root and row.proof_sha256 == digest("") and row.verified


def plain_bits(texts, order):
    """A function that codes a text byte by byte, trying ever shorter contexts."""
    trees = [defaultdict(Counter) for _ in range(order + 1)]
    for text in texts:
        data = b" " * order + text.encode().lower()
        for i in range(order, len(data)):
            for k in range(order + 1):
                trees[k][data[i - k : i]][data[i]] += 1

    def bits(text):
        data, total = b" " * order + text.encode().lower(), 0.0
        for i in range(order, len(data)):
            for k in range(order, -1, -1):
                seen = trees[k].get(data[i - k : i])
                if seen is None:
                    continue
                both = sum(seen.values()) + len(seen)
                if data[i] in seen:
                    total -= np.log2(seen[data[i]] / both)
                    break
                total -= np.log2(len(seen) / both)
            else:
                total += 8
        return total

    return bits


def test_code_lengths_match_a_plain_coder(spark):
    rnd = random.Random(4)
    made = {lang: ["".join(rnd.choices(letters, k=60)) for _ in range(30)] for lang, letters in (("p", "abcd e"), ("q", "abxy é"))}
    docs = rows_of(spark, [(k, None, lang, t) for lang, texts in made.items() for k, t in enumerate(texts)])
    model = language_id.trained(docs, order=3)
    assert model.languages == ["p", "q"]
    for text in ("abcd", "xyz é", "a", "zz zz", made["p"][0]):
        grams = language_id._grams([b"   " + text.encode()], 3)[: len(text.encode())]
        wanted = [plain_bits(made[lang], 3)(text) for lang in model.languages]
        assert model.bits(grams).sum(axis=0) == pytest.approx(wanted, rel=1e-4)


def test_held_out_texts_are_identified(spark, monkeypatch):
    monkeypatch.setattr(language_id, "BLOCK", 5_000)  # texts in several pieces
    rnd = random.Random(6)
    parts = {"en": ["th", "er", "ing", "an", "ou"], "fr": ["eau", "é", "ou", "ch", "an"], "de": ["sch", "ü", "er", "ein", "an"]}
    make = lambda lang, n: " ".join("".join(rnd.choices(parts[lang], k=3)) for _ in range(n))
    train = rows_of(spark, [(k, "s", lang, make(lang, 80)) for k, lang in enumerate(["en", "fr", "de"] * 30)] + [(1, "s", None, "x"), (2, "s", "en", None)])
    model = language_id.trained(train)
    fresh = [(k, None, lang, make(lang, rnd.choice([12, 60, 5000]))) for k, lang in enumerate(["en", "fr", "de"] * 10)]
    odd = [(100, None, None, None), (101, None, None, ""), (102, None, None, "12 !\n" * 50), (103, None, None, "漢字"), (None, None, None, "the")]
    found = {r.doc_id: r for r in language_id.identified(rows_of(spark, fresh + odd), model).collect()}
    assert sum(found[k].lang_pred == lang for k, _, lang, _ in fresh) >= 29
    assert all((found[k].lang_pred, found[k].score) == ("und", 0.0) for k in (100, 101, 102))
    assert found[103].lang_pred in model.languages and None in found
    assert all(0 <= r.score <= 1 for r in found.values())


def test_no_language_known(spark):
    model = language_id.trained(rows_of(spark, []))
    assert [tuple(r) for r in language_id.identified(rows_of(spark, [(1, None, None, "text")]), model).collect()] == [(1, "und", 0.0)]
    assert language_id.identified(rows_of(spark, []), model).count() == 0


def plain_audit(rows, min_docs):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, source, lang, text in rows:
        key = lang or "", source or ""
        groups.add(key)
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[key].update(terms)
        docs[key[0]].update(set(terms))
    out = []
    difference = lambda a, b: (a - b) ** 2 // (a + b)
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = [s for own, s in groups if own == lang]
        total = {t: sum(counts[lang, s][t] for s in sources) for t in kept}
        share = lambda seen: {t: 1 + 10**9 * (seen[t] + 2) // (sum(seen[t] for t in kept) + 2 * len(kept)) for t in kept}
        shares, q = {s: share(counts[lang, s]) for s in sources}, share(total)
        for s in sources:
            pairs = [(-sum(difference(shares[s][t], shares[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-difference(shares[s][t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and shares[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(ranked, 1)]
    return out


@pytest.mark.parametrize("min_docs", [1, 10, 10_000])
def test_audit_matches_a_plain_count(spark, rows, min_docs, monkeypatch):
    monkeypatch.setattr(source_audit, "TERMS", 4)
    found = source_audit.audit(rows_of(spark, rows), min_docs=min_docs)
    assert by_text(map(tuple, found.collect())) == by_text(plain_audit(rows, min_docs))


def test_audit_of_nothing(spark):
    assert source_audit.audit(rows_of(spark, [])).count() == 0


def test_pointers_are_sorted_by_whole_words():
    rnd = random.Random(8)
    words = [bytes(rnd.choices(b"ab", k=rnd.choice([1, 7, 8, 9, 16, 17, 40]))) for _ in range(500)] + [b"a" * 30] * 5
    data = np.frombuffer(b" ".join(words) + bytes(8), np.uint8)
    lengths = np.array([len(w) for w in words])
    starts = np.cumsum(lengths + 1) - lengths - 1
    order, new = source_audit.sorted_pointers(data, starts, lengths)
    assert [words[k] for k in order] == sorted(words)
    assert new.sum() == len(set(words))
    assert [k for k in order if words[k] == b"a" * 30] == sorted(k for k, w in enumerate(words) if w == b"a" * 30)
