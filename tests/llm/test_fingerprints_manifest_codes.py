"""Fingerprint groups, the dataset manifest and vector codes against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from forecourt.llm import dataset_manifest, fingerprint_trees, vector_codes

DOCUMENT = "doc_id long, source string, lang string, n_chars long, text string, hash int, tree int, index int, shard int"


def _documents(spark, rows):
    """Rows of (doc_id, lang, text) with columns whose names clash with those inside the operators."""
    return spark.createDataFrame([(i, None if i == 3 else "s", lang, len(t or ""), t, 1, 1, 1, 1) for i, lang, t in rows], DOCUMENT)


def _made_up_texts(n):
    pick = random.Random(5)
    words = ["Amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heath", "Ärger", "inlet"]
    base = [pick.choice(words) + pick.choice(words) for _ in range(60)]
    rows = []
    for i in range(n):
        text = list(base) if i % 2 else [pick.choice(words) + pick.choice(words) for _ in range(pick.randrange(1, 80))]
        for _ in range(pick.randrange(4)):
            text[pick.randrange(len(text))] = pick.choice(words)
        rows.append((i * 7 % 1000, ["en", "de", None, ""][min(i % 9, 3)], pick.choice([" ", "\n\t"]).join(text)))
    return rows + [(2001, "en", None), (2002, "en", ""), (2003, None, " \n"), (2004, "x", "one two"), (2004, "x", "one two")]


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_groups(prints, far=3):
    """The least index that each fingerprint reaches, comparing all pairs."""
    label = np.arange(len(prints))
    for p in prints:
        found = np.unique(label[np.bitwise_count(prints ^ p) <= far])
        label[np.isin(label, found)] = found[0]
    return label


@pytest.mark.parametrize("shard_size", [fingerprint_trees.SHARD_SIZE, 4])
def test_fingerprint_groups_equal_all_pairs(spark, monkeypatch, shard_size):
    """Also with shards so small that most of them split at vantage points."""
    monkeypatch.setattr(fingerprint_trees, "SHARD_SIZE", shard_size)
    rows = sorted(_made_up_texts(300), key=lambda r: r[0])
    prints = np.array([_plain_fingerprint(t) for _, _, t in rows], np.uint64)
    label = _plain_groups(prints)
    got = fingerprint_trees.group_by_fingerprint(_documents(spark, rows)).collect()
    want = [(i, f"{p:016x}", rows[k][0]) for (i, _, _), p, k in zip(rows, prints, label)]
    assert sorted(tuple(r) for r in got) == sorted(want)
    assert 1 < len(set(label)) < len(set(prints.tolist()))


def test_split_shards_keep_every_near_pair(spark, monkeypatch):
    """A dense tree: fingerprints around one centre, which all agree in one slice."""
    monkeypatch.setattr(fingerprint_trees, "SHARD_SIZE", 16)
    pick = random.Random(1)
    prints = sorted({sum(1 << pick.randrange(48) for _ in range(pick.randrange(9))) for _ in range(400)})
    members = spark.createDataFrame([(7, p, True) for p in prints], "shard long, fingerprint long, own boolean")
    shards = {}
    for shard, p, own in fingerprint_trees._small_shards(members).collect():
        shards.setdefault(shard, []).append((p, own))
    homes = sorted(p for found in shards.values() for p, own in found if own)
    assert homes == prints and max(sum(own for _, own in found) for found in shards.values()) <= 16
    met = {frozenset((p, q)) for found in shards.values() for p, own in found if own for q, _ in found}
    assert all(frozenset((p, q)) in met for p in prints for q in prints if (p ^ q).bit_count() <= 3)


def test_fingerprints_of_odd_rows(spark):
    rows = [(None, "en", "a b c d"), (4, "en", "a b c d"), (5, None, None), (6, "en", "word " * 30_000)]
    got = {r["doc_id"]: r for r in fingerprint_trees.group_by_fingerprint(_documents(spark, rows)).collect()}
    assert got[None]["component_id"] is None and got[None]["fingerprint"] == got[4]["fingerprint"]
    assert got[5]["fingerprint"] == "0" * 16 and got[4]["component_id"] == 4
    assert fingerprint_trees.group_by_fingerprint(_documents(spark, rows).limit(0)).count() == 0


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _plain_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][k : k + 8]) for k in range(0, len(levels[-1]), 8)])
    return levels


def _plain_path(levels, k):
    for level in levels[:-1]:
        start = k - k % 8
        yield level[start:k], level[k + 1 : start + 8]
        k //= 8


def _plain_leaf(doc_id, source, lang, text):
    fields = [doc_id, source, lang, len(text or ""), text]
    return _hash(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def _plain_manifest(rows, change):
    trees = {}
    for i, lang, text in rows:
        source = None if i == 3 else "s"
        leaves = _plain_leaf(i, source, lang, text), _plain_leaf(i, source, lang, change(text))
        trees.setdefault(lang, []).append((i, *leaves))
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    levels = {}
    for lang in langs:
        trees[lang].sort(key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        levels[lang] = _plain_levels([leaf for _, leaf, _ in trees[lang]])
    top = _plain_levels([levels[lang][-1][0] for lang in langs])
    for n, lang in enumerate(langs):
        for k, (i, leaf, copied) in enumerate(trees[lang]):
            path = [*_plain_path(levels[lang], k), *_plain_path(top, n)]
            folded = copied
            for before, after in path:
                folded = _hash(*before, folded, *after)
            proof = _hash(*[s for before, after in path for s in before + after])
            yield i, leaf, levels[lang][-1][0], top[-1][0], proof, folded, folded == top[-1][0]


@pytest.mark.parametrize("local_levels", [dataset_manifest.LOCAL_LEVELS, 1])
def test_manifest_equals_a_plain_tree(spark, local_levels):
    """Also with superblocks so small that the trees take several passes."""
    rows = _made_up_texts(300) + [(None, "en", "x"), (3, "fr", "no source")]
    docs = _documents(spark, rows).withColumn("received", F.translate("text", "A", "a"))
    got = sorted((tuple(r) for r in dataset_manifest.verify_copy(docs, {"text": "received"}, local_levels).collect()), key=repr)
    want = sorted(_plain_manifest(rows, lambda t: t and t.replace("A", "a")), key=repr)
    assert got == want and {r[-1] for r in got} == {True, False}


def test_manifest_of_an_equal_copy_and_of_no_rows(spark):
    docs = _documents(spark, [(1, "en", "one"), (2, "en", None), (5, "de", "")])
    assert all(r["verified"] for r in dataset_manifest.verify_copy(docs).collect())
    alone = dataset_manifest.verify_copy(docs.where("doc_id = 1")).first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] and alone["proof_sha256"] == _hash("")
    assert dataset_manifest.verify_copy(docs.limit(0)).count() == 0


VECTOR = "vec_id long, embedding array<float>, label int, code int, error int, part int"


def _vectors(n, width=8):
    pick = np.random.default_rng(3)
    found = pick.normal(size=(n, width)).astype(np.float32)
    rows = [(int(i) * 3 % 1009, v.tolist(), int(i) % 5 or None, 1, 1, 1) for i, v in enumerate(found)]
    odd = [None, [None] * width, [math.nan] * width, [math.inf] * width, []]
    return rows + [(2000 + k, v, 1, 1, 1, 1) for k, v in enumerate(odd)] + rows[:5]


def _plain_codes(rows):
    kept = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = np.array([[math.floor(1024 * x) for x in r[1]] for r in kept])
    first = sorted(range(len(kept)), key=lambda k: (kept[k][0], whole[k].tolist()))[:256]
    codes, errors, books = [], np.zeros(len(kept), np.int64), []
    for part in np.split(whole, 4, axis=1):
        book = part[first]
        for _ in range(5):
            distance = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            index = distance.argmin(axis=1)
            last = book
            book = np.array([part[index == e].sum(axis=0) // max(1, (index == e).sum()) if (index == e).any() else book[e] for e in range(len(book))])
        codes.append(index)
        errors += distance.min(axis=1)
        books.append(last)
    by_label = {}
    for r, e in zip(kept, errors):
        by_label[r[2]] = by_label.get(r[2], 0) + int(e)
    digest = _hash(",".join(str(x) for b in books for x in b.ravel()))
    return [(r[0], "".join(f"{c[k]:02x}" for c in codes), int(errors[k]), by_label[r[2]], digest) for k, r in enumerate(kept)]


@pytest.mark.parametrize("n", [600, 20])
def test_vector_codes_equal_brute_force(spark, n):
    rows = _vectors(n)
    got = vector_codes.compress(spark.createDataFrame(rows, VECTOR)).collect()
    assert sorted(tuple(r) for r in got) == sorted(_plain_codes(rows))


def test_box_search_finds_the_first_of_equally_near_entries():
    pick = np.random.default_rng(4)
    entries = pick.integers(-3, 4, (200, 3))
    vectors = np.concatenate([pick.integers(-4, 5, (500, 3)), [[10**6, -(10**6), 0]]])
    distance = ((vectors[:, None] - entries[None]) ** 2).sum(axis=2)
    index, error = vector_codes.Codebook(entries).nearest(vectors)
    assert index.tolist() == distance.argmin(axis=1).tolist() and error.tolist() == distance.min(axis=1).tolist()


def test_vector_codes_of_no_rows(spark):
    assert vector_codes.compress(spark.createDataFrame([(1, None, 1, 1, 1, 1)], VECTOR)).count() == 0
