"""Corpus operators against brute force, exact round trips and hand-made rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
import json
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from lakeshore.llm import (
    byte_bpe,
    components,
    decontamination,
    hash_tables,
    language_model,
    licenses,
    line_dedup,
    near_duplicates,
    sharding,
    storage,
    token_files,
    warc,
    words,
)

SCHEMA = "doc_id long, text string, id string, n long"


def sentence(rnd: random.Random, n: int) -> str:
    return " ".join("".join(rnd.choice("aeioubcdfg") for _ in range(rnd.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Null, empty, blank, short, long, repeated, copied and edited texts."""
    rnd = random.Random(5)
    base = [sentence(rnd, 120) for _ in range(4)]
    edited = [text.replace(text.split()[60], "changed", 1) for text in base[:2]]
    long = "\n".join(sentence(rnd, 60) for _ in range(80))
    return [None, "", " \n\t ", "one", "two words", *base, *edited, base[0], long, "again and " * 90, "É 漢字\x00 ß\u0085x"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_connected_components(spark):
    edges = [(1, 2), (3, 2), (3, 4), (9, 8), (8, 9), (5, 5), (None, 1)] + [(k, k + 1) for k in range(100, 160)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 1, 8: 8, 9: 8} | {k: 100 for k in range(100, 161)}


def test_near_duplicates_match_all_pairs(spark, empty):
    rnd = random.Random(3)
    centre = sentence(rnd, 150).split()
    rows = ["", None, "a b", "a b", "A  b"]
    for _ in range(60):  # copies of one text with more or fewer edits
        words = list(centre)
        for _ in range(rnd.randint(0, 9)):
            words[rnd.randrange(150)] = sentence(rnd, 1)
        rows.append(" ".join(words))
    sets = []
    for text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    parent = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    frame = spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(rows)], SCHEMA)
    found = by_id(near_duplicates.classes(frame, shingle_words=4))
    assert [found[i].component_id for i in range(len(rows))] == parent
    assert [found[i].n_shingles for i in range(len(rows))] == [len(s) for s in sets]
    assert [found[i].kept for i in range(len(rows))] == [parent[i] == i for i in range(len(rows))]
    assert near_duplicates.classes(empty).count() == 0


def test_line_dedup_keeps_the_first_holder(spark, empty):
    rnd = random.Random(4)
    a, b, c, d = (sentence(rnd, 60) for _ in range(4))
    rows = [(1, f"{a}\n\n{b}\nshort", "x", 1), (2, f"{c}\n{b}\nown\n{a}", "x", 1), (3, f"short\n{d}", "x", 1), (4, None, "x", 1)]
    rows += [(2, f"{c}\n{b}\nown\n{a}", "x", 1), (None, a, "x", 1), (5, c, "x", 1), (6, "", "x", 1)]
    found = line_dedup.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    got = sorted((r.doc_id or 0, r.text, r.deleted_lines, tuple(r.sources)) for r in found if r.text is not None)
    assert got == [
        (0, a, 0, ()), (1, rows[0][1], 0, ()), (2, f"{c}\nown", 2, (1,)), (2, f"{c}\nown", 2, (1,)),
        (3, f"short\n{d}", 0, ()), (5, "", 1, (2,)), (6, "", 0, ()),
    ]
    assert line_dedup.without_repeats(empty).count() == 0


def test_line_dedup_finds_passages_first_seen_in_parts(spark):
    rnd = random.Random(14)
    a, b, c, d = (sentence(rnd, 10)[:45].ljust(45, "x") for _ in range(4))
    passage = "\n".join((a, b, c, d))
    texts = [f"{a}\nown", f"{b}\nmore", f"{c}\nthat", f"{d}\nrest", f"one\n{passage}\ntwo", f"three\n{passage}\n{a}"]
    found = by_id(line_dedup.without_repeats(spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], SCHEMA)))
    assert [found[i].text for i in range(6)] == [*texts[:5], f"three\n{a}"]
    assert found[5].sources == [4]


def test_alignment_finds_every_common_block():
    """Short documents of few different lines, so that passages move, repeat and overlap."""
    rnd = random.Random(1)
    for _ in range(3000):
        kinds = rnd.choice([2, 4, 8, 20])
        later, earlier = ([rnd.randrange(kinds) for _ in range(rnd.randint(1, 14))] for _ in range(2))
        sizes = [10 + line % 7 for line in later]
        wanted, runs = set(), []
        for start in range(len(later)):
            for end in range(start + 1, len(later) + 1):
                own = later[start:end]
                if sum(sizes[start:end]) >= 30 and any(earlier[j : j + len(own)] == own for j in range(len(earlier))):
                    wanted |= set(range(start, end))
                    if sum(sizes[start + 1 : end]) < 30 or sum(sizes[start : end - 1]) < 30:
                        runs.append((start, end))
        blocks = line_dedup.aligned_blocks(later, earlier, sizes, runs, 30)
        assert {i for start, end in blocks for i in range(start, end)} == wanted


def test_repeated_passage_goes_from_the_later_document(spark):
    passage = "\n".join(sentence(random.Random(2), 20) for _ in range(3))
    rows = spark.createDataFrame([(1, passage, "x", 1), (2, f"own\n{passage}", "x", 1)], SCHEMA)
    assert by_id(line_dedup.without_repeats(rows))[2].text == "own"


def test_leaks_copies_and_paraphrases(spark, empty):
    rnd = random.Random(6)
    items = [sentence(rnd, 25) + ". " + sentence(rnd, 4) + "." for _ in range(20)]
    words = items[3].split()
    for k in range(2, 18, 3):
        words[k] = sentence(rnd, 1)
    texts = [sentence(rnd, 90), sentence(rnd, 50) + " " + items[7].upper() + " " + sentence(rnd, 70), " ".join(words), None, "", items[9]]
    rows = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], SCHEMA)
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    found = decontamination.leaks(rows, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (2, 3), (5, 9)]
    assert sorted(r.doc_id for r in decontamination.clean(rows, bench).collect()) == [0, 3, 4]
    assert decontamination.leaks(empty, bench).count() == decontamination.leaks(rows, bench.limit(0)).count() == 0


def test_short_copies_are_found_among_thousands_of_items(spark):
    rnd = random.Random(12)
    vocabulary = sentence(rnd, 6000).split()
    items = [" ".join(rnd.choices(vocabulary, k=rnd.randint(12, 40))) for _ in range(3000)]
    texts = []
    for item in items[:300]:
        words = item.split()
        for k in rnd.sample(range(len(words)), len(words) // 5):  # a fifth of the words is changed
            words[k] = rnd.choice(vocabulary)
        around = [" ".join(rnd.choices(vocabulary, k=50)) for _ in range(4)]
        texts += [f"{around[0]} {item} {around[1]}", f"{around[2]} {' '.join(words)} {around[3]}"]
    rows = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], SCHEMA)
    found = decontamination.leaks(rows, spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i // 2) for i in range(600)]


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_sums_to_one_and_beats_single_words(spark, order):
    rnd = random.Random(8)
    pattern = ["the cat sat", "the dog sat", "a cat ran", "a dog ran fast"]
    train = [(i, " ".join(rnd.choice(pattern) for _ in range(20)), None, 1) for i in range(40)]
    levels = language_model.trained(spark.createDataFrame(train, SCHEMA), order=order)
    known = sorted({w for _, t, _, _ in train for w in t.split()})
    ends = [*known, "unseen"]
    frame = spark.createDataFrame([(k, f"the {w}", None, 1) for k, w in enumerate(ends)] + [(90, "the", None, 1), (91, None, None, 1)], SCHEMA)
    found = by_id(language_model.scored(frame, levels))
    # All words that can follow "the": the score of "the w" less that of its end.
    counts = Counter(w for _, t, _, _ in train for w in [*t.split(), None])
    assert found[0].train_tokens == sum(counts.values())
    expected = sum(math.log10((counts[w] + 1) / (sum(counts.values()) + len(counts) + 1)) for w in ("the", ends[0], None))
    assert found[0].base_score == pytest.approx(expected)
    assert (found[91].n_tokens, found[len(known)].n_known) == (1, 2)
    from contextlib import ExitStack

    hashes = language_model.ShortHashes()
    context = [language_model.BEGIN] * (order - 2) + [b"the"]
    with ExitStack() as files:
        scorer = language_model.Scorer(levels, files)
        last = hashes.of([w.encode() for w in ends] + [language_model.END])
        grams = [np.array([[*hashes.of(context[order - n :]), w] for w in last], np.uint64) for n in range(2, order + 1)]
        chance, _ = scorer(last, grams)
    assert chance.sum() == pytest.approx(1)
    fresh = spark.createDataFrame([(1, "the cat sat a dog ran fast the dog sat", None, 1)], SCHEMA)
    row = language_model.scored(fresh, levels).first()
    assert row.score > row.base_score


def test_language_model_sees_two_words_of_context(spark):
    levels = language_model.trained(spark.createDataFrame([(i, ("a b c", "x b d")[i % 2], None, 1) for i in range(20)], SCHEMA))
    found = by_id(language_model.scored(spark.createDataFrame([(0, "a b c", None, 1), (1, "a b d", None, 1)], SCHEMA), levels))
    assert found[0].score > found[1].score + 0.1


def kneser_ney(train, order):
    """The textbook model over dictionaries: a function from (context, word) to a probability."""
    padded = [["<s>"] * (order - 1) + t.lower().split() + ["</s>"] for t in train]
    counts = {order: Counter(tuple(t[i : i + order]) for t in padded for i in range(len(t) - order + 1))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])

    def discounts(n):
        have = Counter(counts[n].values())
        found = [0.0]
        for k in (1, 2, 3):
            value = k - (k + 1) * have[1] / (have[1] + 2 * have[2]) * have[k + 1] / have[k] if have[k] and have[1] else 0.0
            found.append(value if 0 < value < k else k / 2)
        return found

    cuts = {n: discounts(n) for n in counts}

    def chance(context, word):
        n = len(context) + 1
        after = {g: c for g, c in counts[n].items() if g[:-1] == context}
        lower = chance(context[1:], word) if n > 1 else 1 / (len(counts[1]) + 1)
        if not after:
            return lower
        seen = after.get((*context, word), 0)
        spare = sum(cuts[n][min(c, 3)] for c in after.values())
        return (seen - cuts[n][min(seen, 3)] + spare * lower) / sum(after.values())

    return chance


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_equals_the_textbook_one(spark, order):
    rnd = random.Random(31)
    vocabulary = [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    texts = [" ".join(rnd.choices(vocabulary, weights, k=rnd.randint(0, 60))) for _ in range(80)]
    texts += texts[:5] + ["W0 " * 700, "never seen w1 w2"]  # repeated rows, counts beyond one byte, unknown words
    train = texts[:-1]
    rows = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], SCHEMA)
    levels = language_model.trained(rows.filter(f"doc_id < {len(train)}"), order=order)
    found = by_id(language_model.scored(rows, levels))
    chance = kneser_ney(train, order)
    for i, text in enumerate(texts):
        words = ["<s>"] * (order - 1) + text.lower().split() + ["</s>"]
        expected = sum(math.log10(chance(tuple(words[k - order + 1 : k]), words[k])) for k in range(order - 1, len(words)))
        assert found[i].score == pytest.approx(expected)


def test_language_model_of_an_empty_table_and_ids_that_are_null(spark, empty):
    levels = language_model.trained(empty)
    assert language_model.scored(empty, levels).count() == 0
    row = language_model.scored(spark.createDataFrame([(None, "a b", None, 1)], SCHEMA), levels).first()
    assert (row.doc_id, row.n_tokens, row.n_known, row.train_tokens) == (None, 3, 0, 0)


def test_hash_tables_find_all_of_their_hashes_and_no_others():
    rnd = np.random.default_rng(4)
    for size, width in itertools.product((0, 1, 15, 5000), (3, 4)):
        keys = np.unique(rnd.integers(0, 2**64, size, np.uint64))
        values = rnd.integers(1, 400, (len(keys), 2))
        data = np.frombuffer(hash_tables.joined(hash_tables.HashTable.arrays(keys, values, width)), np.uint8)
        table = hash_tables.HashTable(*hash_tables.split(data))
        assert (table.find(keys) == values).all()
        assert not table.find(rnd.integers(0, 2**64, 1000, np.uint64)).any()


def test_words_of_many_texts_are_those_of_each(monkeypatch):
    rnd = random.Random(12)
    # Made-up texts of short and long words, with all kinds of white space, other control characters and accents.
    some = ["".join(rnd.choices("aB é\t\n\v\f\r\x1c\u00a0\0", k=rnd.randint(0, 30))) for _ in range(300)]
    some += [None, "", "x" * 63, "x" * 64, "x" * 65, f"{'Y' * 500} {'y' * 500}", "same", "same", "12345678", "12345678\0"]
    column = pa.array(["cut off", *some])[1:]
    for block in (1, 40, 10**6):
        monkeypatch.setattr(words, "BLOCK_BYTES", block)
        found = [(h.tolist(), n.tolist()) for h, n in words.words_of(column)]
        counts, hashes = [n for _, own in found for n in own], [h for own, _ in found for h in own]
        split = [(text or "").encode().lower().split() for text in some]
        assert counts == [len(own) for own in split]
        known = dict(zip(itertools.chain(*split), hashes, strict=True))
        assert [known[word] for own in split for word in own] == hashes
        assert len(set(known.values())) == len(known)


def test_ngrams_travel_in_few_bytes():
    grams = np.random.default_rng(3).integers(0, 2**48, (30_000, 3)).astype(np.uint64)
    ones = np.ones(len(grams), np.int64)
    # Each word occurs once: of its six bytes, the leading ones are spared where words ascend.
    assert sum(map(len, language_model._packed(grams, ones, ones).values())) < 17 * len(grams)


def test_packed_ngrams_come_back_whole():
    rnd = np.random.default_rng(6)
    for level, size, vocabulary in ((1, 40, 60), (2, 1, 9), (3, 3000, 5), (3, 3000, 10**12)):
        grams = np.unique(rnd.integers(0, vocabulary, (size, level)).astype(np.uint64), axis=0)
        counts, raw = rnd.integers(1, 70_000, (2, len(grams)))
        packed = language_model._packed(grams, counts, raw)
        back = language_model._unpacked(level, packed["words"], packed["grams"])
        assert sorted(np.c_[back].tolist()) == sorted(np.c_[grams.astype(np.int64), counts, raw].tolist())


def test_shards_are_even_and_positions_gapless(spark, empty):
    rnd = random.Random(2)
    rows = [(i, "x" * rnd.randint(0, 400), None, 1) for i in range(3000)] + [(None, None, None, 1), (7, "é", None, 1)]
    found = sharding.sharded(spark.createDataFrame(rows, SCHEMA), shards=5, slots=512).collect()
    loads, places = Counter(), {}
    for r in found:
        loads[r.shard] += r.size
        places.setdefault(r.shard, []).append(r.slot)
    assert len(found) == len(rows) and max(loads.values()) - min(loads.values()) < 0.01 * sum(loads.values()) / 5
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert {r.text_crc32 for r in found if r.doc_id == 7} >= {zlib.crc32("é".encode())}
    assert sharding.sharded(empty).count() == 0


def test_a_second_run_edits_the_stored_slot_map(spark, tmp_path):
    rnd = random.Random(6)
    rows = [(i, "x" * rnd.randint(0, 400), None, 1) for i in range(2000)]
    store = f"file://{tmp_path}/map"

    def run(part, shards):
        frame = spark.createDataFrame(part, SCHEMA)
        return {r.doc_id: r for r in sharding.sharded(frame, shards=shards, slots=256, store=store).collect()}

    first, again, grown = run(rows[:1500], 4), run(rows, 4), run(rows, 5)
    assert [{r.map_version for r in found.values()} for found in (first, again, grown)] == [{1}, {2}, {3}]
    assert sum(first[i].shard == again[i].shard for i in first) > 0.8 * len(first)
    assert sum(again[i].shard == grown[i].shard for i in again) > 0.6 * len(again)
    loads = Counter()
    for r in grown.values():
        loads[r.shard] += r.size
    assert len(loads) == 5 and max(loads.values()) < 1.05 * min(loads.values())
    with pytest.raises(ValueError, match="128 slots"):
        sharding.sharded(spark.createDataFrame(rows, SCHEMA), slots=128, store=store)


def test_records_without_an_id_are_spread(spark):
    rows = [(None, f"text {i}", None, 1) for i in range(500)]
    found = sharding.sharded(spark.createDataFrame(rows, SCHEMA), shards=4, slots=256).collect()
    sizes = Counter(r.shard for r in found)
    assert len(sizes) == 4 and max(sizes.values()) < 1.1 * min(sizes.values())


def test_archives_round_trip(spark):
    rows = [(1, "http://a/ b\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "x\r\n\r\ny" * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archived(pages, storage.shared_folder(spark, "warc-test")).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)
    }
    for page, _, html in rows:
        payload = (html or "").encode()
        assert found[page].payload_bytes == len(payload)
        assert found[page].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert bytes(found[5].payload) == rows[4][2].encode()
    unnamed = spark.createDataFrame([(None, "u", "same"), (7, "u", "same"), (None, "u", "other")], pages.schema)
    found = warc.archived(unnamed, storage.shared_folder(spark, "warc-test")).collect()
    assert sorted((r.record_type, r.refers_to or 0) for r in found) == [("response", 0), ("response", 0), ("revisit", 7)]
    assert warc.archived(pages.limit(0), storage.shared_folder(spark, "warc-test")).count() == 0


def test_token_files_round_trip(spark, docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    files = token_files.written(docs, path, storage.shared_folder(spark, "ids-test"))
    tokenizer, start = Tokenizer.from_file(path), 0
    found = {r.id: r for r in token_files.read(files).collect()}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (found[i].start, np.frombuffer(found[i].token_ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert token_files.read(token_files.written(empty, path, storage.shared_folder(spark, "ids-test"))).count() == 0
    wide = np.repeat(np.arange(70_000), 2)
    assert (token_files.unpacked(token_files.packed(np.array([1]), np.array([len(wide)]), wide))[2] == wide).all()


def test_a_worker_keeps_its_pieces_for_the_next_task():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    token_files._piece_ids(definition).encode(["the cat"])
    assert {"the", "cat"} <= set(token_files._piece_ids(definition))


def test_each_distinct_piece_is_encoded_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, pieces = Tokenizer.from_str(definition), token_files._PieceIds(definition)
    pieces.encode(["The the, THE."])
    assert set(pieces) == {"the", ",", "."}
    # Made-up texts with contractions, accents, other scripts, control characters and a special token.
    odd = ["it's 'students ''S\tI'LL\r\n42", "Éÿß×", "e\u0301 ΑΣ \x1c\x85x", "a<|endoftext|>b", "中 ²µ\u00a0\xad", " ", ""]
    for text, found in zip(odd, pieces.encode(odd), strict=True):
        assert np.frombuffer(found, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    other = json.loads(definition)
    other["normalizer"]["normalizers"].pop()  # keeps upper case
    other = json.dumps(other)
    expected = Tokenizer.from_str(other).encode("The the, THE.", add_special_tokens=False).ids
    assert np.frombuffer(token_files._PieceIds(other).encode(["The the, THE."])[0], "<u4").tolist() == expected


def test_licenses(docs, spark, empty):
    notice = licenses.NOTICES["bsd"].replace("source and", "source or")
    rows = [(1, "The MIT License, or the mit\nLICENSE", None, 1), (2, None, None, 1), (3, f"Note: {notice}.", None, 1), (4, "license mit", None, 1)]
    found = by_id(licenses.labelled(spark.createDataFrame(rows, SCHEMA)))
    assert tuple(found[1])[1:8] == (7, 2, 1, 5, "mit", "mit", 1.0)
    assert (found[3].n_base, found[3].base_labels, found[3].labels) == (0, "", "bsd") and 0.6 <= found[3].score < 1
    assert (found[2].n_words, found[2].labels, found[4].labels) == (0, "", "")
    assert licenses.labelled(empty).count() == 0 and licenses.labelled(docs).count() == docs.count()


def test_rows_with_one_id_have_their_own_license_places(spark):
    rows = [(1, "the mit license", None, 1), (1, "an apache license", None, 1), (None, "mit license", None, 1), (None, "none", None, 1)]
    found = licenses.labelled(spark.createDataFrame(rows * 2, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_base, r.labels) for r in found) == sorted([(0, 0, ""), (0, 1, "mit"), (1, 1, "apache"), (1, 1, "mit")] * 2)


def test_every_license_paragraph_is_found_alone(spark):
    rows = [(i, f"Intro words here. {text.upper()} and more", None, 1) for i, (_, _, text) in enumerate(licenses.PARAGRAPHS)]
    found = by_id(licenses.labelled(spark.createDataFrame(rows, SCHEMA)))
    assert all(label in found[i].labels.split(",") and found[i].score == 1 for i, (label, _, _) in enumerate(licenses.PARAGRAPHS))


def test_license_notices_are_verified(spark):
    texts = [
        "This work is licensed under a proprietary agreement",
        "This source code is subject to the terms of the MIT license",
        "free of charge " * 8,
        "This work is licensed under a Creative Commons Attribution",
    ]
    found = by_id(licenses.labelled(spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], SCHEMA)))
    assert [found[i].labels for i in range(4)] == ["", "mit", "", "cc"]


def test_byte_bpe_equals_tiktoken(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pattern = byte_bpe.SPLIT.replace(r"\P{White_Space}", r"\S").replace(r"[^\p{White_Space}", r"[^\s").replace(r"\p{White_Space}", r"\s")
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    found = by_id(byte_bpe.decoded(byte_bpe.encoded(docs, path), path))
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i].token_ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(found[i].text_bytes) == (text or "").encode()
    assert byte_bpe.encoded(empty, path).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = storage.stored(stage(spark, docs, root), "stage")
        assert kept.columns == docs.columns and 0.8 * docs.count() < kept.count() <= docs.count()
        docs = kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, root).count() == docs.count()


def test_pipeline_with_odd_rows(spark, tmp_path):
    """Nulls, repeated rows, an edited copy and an empty table; every stage has something to do."""
    rnd = random.Random(21)
    vocabulary = sentence(rnd, 400).split()
    prose = ["\n".join(" ".join(rnd.choices(vocabulary, k=20)) for _ in range(8)) for _ in range(30)]
    copy = prose[3].split(" ")
    copy[70] = "changed"
    leak = " ".join(rnd.choices(vocabulary, k=30))
    texts = [*prose, " ".join(copy), f"{prose[5]}\n{leak}\n{prose[6][:200]} end", None, "", "too short", prose[0]]
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "s", None if t is None else len(t)) for i, t in enumerate(texts)] + [(None, "no id " * 3, None, None, 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    tables = {
        "documents": spark.createDataFrame([*rows, rows[1]], schema),
        "labels": spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("b1", leak), (None, None)], "item_id string, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = storage.stored(stage(spark, docs, str(tmp_path)), "stage")
        seen[name] = {r.doc_id for r in docs.collect()}
    assert not {32, 33, 34, None} & seen["quality rules"] and {30, 31, 35} <= seen["quality rules"]
    assert not {30, 35} & seen["near duplicates"]  # no rest of a copy stays
    assert 31 not in seen["benchmark decontamination"]
    assert set(range(30)) <= seen["benchmark decontamination"]
    tables["documents"].limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    for name in ("labels", "benchmark"):
        tables[name].write.parquet(f"{tmp_path}/empty/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
