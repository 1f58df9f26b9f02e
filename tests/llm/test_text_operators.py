"""Text operators against brute force, other libraries and exact round trips.

All texts, numbers, keys and pages here are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from forecourt.llm import (
    byte_bpe,
    jobs,
    language_model,
    near_duplicates,
    packing,
    page_text,
    personal_data,
    quality_rules,
    secret_scan,
    vector_search,
    web_archive,
)
from forecourt.llm.tables import release, temporary
from forecourt.plans.workspace import new_workspace

WORDS = ["amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heath", "inlet", "juniper", "kelp", "larch"]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(WORDS) for _ in range(n))


def documents(spark, rows):
    """Rows of (doc_id, text), with columns whose names clash with those inside the operators."""
    rows = [(i, t, "en" if i is None or i % 2 else None, "a" if i is None or i % 3 else None, 1, 2) for i, t in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long, token long")


def odd_documents(spark):
    return documents(spark, [(1, None), (2, ""), (3, " \n "), (4, prose(1, 9000)), (4, prose(1, 9000)), (None, "no id"), (7, "x")])


def test_near_duplicates_equal_all_pairs(spark):
    rows = []
    for group in range(6):
        base = prose(group, 120).split()
        for copy in range(8):
            words = list(base)
            for k in range(copy):
                words[(k * 17 + copy * 5) % 120] = f"edit{group}x{k % 3}"
            rows.append((100 - len(rows), " ".join(words)))
    rows += [(200, "One two"), (201, "one TWO"), (202, None), (203, "")]
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    label = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    got = near_duplicates.near_duplicates(documents(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in sets
    }


def test_near_duplicates_of_odd_rows(spark):
    got = near_duplicates.near_duplicates(odd_documents(spark)).collect()
    assert len(got) == 7
    assert all(r["kept"] for r in got)
    assert near_duplicates.near_duplicates(odd_documents(spark).limit(0)).count() == 0


@pytest.mark.parametrize(("shares", "full_windows"), [(None, 20), ({"a": 3, "b": 1}, 18), ({"c": 1}, 1)])
def test_layout_places_every_token_once_and_keeps_the_mix(shares, full_windows):
    tokens, window = {"a": 900, "b": 333, "c": 70, "d": 1}, 64
    layout = packing.Layout(tokens, shares, window)
    owner = {}
    for queue, n in tokens.items():
        for start in range(0, n, 37):
            for place, length in layout.runs(queue, start, min(37, n - start)):
                owner |= {p: queue for p in range(place, place + length)}
    assert sorted(owner) == list(range(sum(tokens.values())))
    want = {q: n / 1304 for q, n in tokens.items()} if shares is None else {q: w / sum(shares.values()) for q, w in shares.items()}
    for w in range(full_windows):
        for queue, share in want.items():
            assert abs(sum(owner[p] == queue for p in range(w * window, (w + 1) * window)) - share * window) <= 1


def test_words_put_together_from_parts_equal_the_tokenizer():
    from tokenizers import Tokenizer

    settings = jobs.tokenizer_file("word_bpe_49k.json").decode()
    tokenizer, ours = Tokenizer.from_str(settings), packing.WordTokenizer(settings)
    pick = random.Random(8)
    # Made-up strings of letters, marks and signs that the tokenizer treats in different ways.
    texts = ["".join(pick.choice("aabeeltsshoiABETS'''.,-12½²µßÀ×ÿªº¡“é́Σİ<|>\x00\x1c\xa0  ") for _ in range(200)) for _ in range(1500)]
    texts += ["", "x<|endoftext|>y <|ENDOFTEXT|> Don'T", "ha" * 3000, prose(1, 300).title()]
    for text, ids in zip(texts, ours.encode(texts), strict=True):
        assert ids == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packed_pieces_rebuild_each_document(spark):
    from tokenizers import Tokenizer

    text = jobs.tokenizer_file("word_bpe_49k.json").decode()
    tokenizer = Tokenizer.from_str(text)
    docs = odd_documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = packing.pack(docs, text, 2, sequence_tokens=128, window_sequences=2).collect()
    for r in docs.collect():
        mine = sorted((p for p in pieces if p["doc_id"] == r["doc_id"]), key=lambda p: p["start"])
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2]
        assert b"".join(p["ids"] for p in mine) == np.array(ids, "<u4").tobytes()
    spans = sorted((p["sequence_id"], p["offset"], p["length"]) for p in pieces)
    at = 0
    for sequence, offset, length in spans:
        assert (sequence, offset) == divmod(at, 128)
        at += length
    full = packing.sequences(packing.pack(docs, text, 2, sequence_tokens=128), sequence_tokens=128)
    assert {len(r["ids"]) for r in full.collect()} == {128}
    assert packing.pack(docs.limit(0), text, 2).count() == 0


def test_byte_bpe_equals_tiktoken_and_survives_edits():
    import tiktoken

    ranks = byte_bpe.read_ranks(jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    split = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    other = tiktoken.Encoding("test", pat_str=split, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(5)
    texts = ["", " ", "a  b\n\n c", "don't 'S 1234", "=" * 300, "\x1c\x1f x", "é日本語 🙂", prose(3, 200)]
    texts += ["".join(pick.choice("ab \n\x1c.'sé\xa0the") for _ in range(50)) for _ in range(500)]
    encoder = byte_bpe.TextEncoder(ranks)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids == np.array(other.encode_ordinary(text), "<u4").tobytes()
        assert encoder.decode(ids) == text.encode()
    vocabulary = byte_bpe.Vocabulary(ranks)
    data = prose(4, 60).replace(" ", "").encode()
    encoding = byte_bpe.PrefixEncoding(vocabulary, data)
    encoding.replace(100, 110, b"hello")
    encoding.append(b"world")
    assert encoding.tokens() == byte_bpe.PrefixEncoding(vocabulary, data[:100] + b"hello" + data[110:] + b"world").tokens()


def spans_of(row):
    return row["spans"].split(",") if row["spans"] else []


def test_secrets_and_their_owners(spark):
    key, token = "AKIA" + "ABCDEFGH12345678", "ghp_" + "a1B2c3D4" * 4
    rows = [
        (1, f'password = "{"hunter22" * 2}" é {key}', "x", "r1"),
        (2, f"{key} {token}", "y", "r2"),
        (3, f"token: short {'0f' * 20}", "x", "r3"),
        (4, None, None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, owner string, repository string")
    got = {r["doc_id"]: r for r in secret_scan.scan_secrets(docs).collect()}
    assert spans_of(got[1]) == ["assign:0:28", "access:32:52"]
    assert spans_of(got[2]) == ["access:0:20", "provider:21:57"]
    assert spans_of(got[3]) == ["hex:13:53"]
    assert spans_of(got[4]) == []
    assert [(got[k]["n_live"], got[k]["n_copied"]) for k in (1, 2, 3, 4)] == [(1, 1), (1, 1), (1, 0), (0, 0)]
    assert secret_scan.scan_secrets(docs.limit(0)).count() == 0


def test_private_keys_are_told_apart_by_their_bodies(spark):
    """The keys are random letters made up for the test."""
    def key(seed, line="\n", head=""):
        pick = random.Random(seed)
        body = ["".join(pick.choices("ABCDefgh0123+/", k=n)) for n in (64, 64, 10)]
        return line.join(["-----BEGIN RSA PRIVATE KEY-----", *([head] if head else []), *body, "-----END RSA PRIVATE KEY-----"])

    texts = [
        f"é {key(1)} end", f"{key(2)}\n{key(3)}", key(4), f'k = "{key(4, chr(92) + "n")}"', key(5, "\r\n  ", "DEK-Info: AES-128-CBC,00FF\r\n"),
        "A key begins with -----BEGIN RSA PRIVATE KEY----- and", "Search for -----BEGIN RSA PRIVATE KEY-----, then",
    ]
    rows = [(i, text, f"owner {i}", "r") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, owner string, repository string")
    got = {r["doc_id"]: [s for s in spans_of(r) if s.startswith("private")] for r in secret_scan.scan_secrets(docs).collect()}
    size = len(key(1))
    assert got[0] == [f"private:2:{2 + size}"]
    assert got[1] == [f"private:0:{size}", f"private:{size + 1}:{2 * size + 1}"]
    assert got[4] == [f"private:0:{len(texts[4])}"]
    assert got[2] == got[3] == got[5] == got[6] == []  # copied by two owners, or no key at all


def test_personal_data_and_redaction(spark):
    text = "é mail ann.lee@post.example.org, card 4539 1488 0343 6467, ip 10.0.0.255 not 1.2.3.256, call +1 (017) 555-7713."
    found = personal_data.find_personal_data(documents(spark, [(1, text), (2, None), (3, "plain words only"), (4, "")]))
    got = {r["doc_id"]: r for r in personal_data.summarise(found).collect()}
    strict = [s for s in spans_of(got[1]) if s.split(":")[0] in personal_data.KINDS]
    assert [text[int(a) : int(b)] for _, a, b in (s.split(":") for s in strict)] == [
        "ann.lee@post.example.org", "4539 1488 0343 6467", "10.0.0.255", "+1 (017) 555-7713",
    ]
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(found).collect()}
    assert clean[1].startswith("é mail <email>, card <card>, ip <ip> not ")
    assert clean[3] == "plain words only"
    assert personal_data.find_personal_data(documents(spark, []).limit(0)).count() == 0


def test_personal_data_of_other_forms(spark):
    """National numbers and rewritten addresses, made up for the test, among strict ones, dates and order numbers."""
    pick = random.Random(4)
    digits = lambda n: "".join(pick.choices("123456789", k=n))
    planted = {1000: f"({digits(3)}) {digits(3)}-{digits(4)}", 1001: f"{digits(3)}-{digits(3)}-{digits(4)}", 1002: "ann.lee(at)post.example.org"}
    others = {2000: "2023-11-05", 2001: "order 417-555-7713", 2002: "1996-2004", 2003: "31415926", 2004: "f(at)x", 2005: "9807915762804490"}
    rows = [(i, f"amber +1 ({digits(3)}) {digits(3)}-{digits(4)} birch {WORDS[i % 12]}{i}@mail.example.com on 2024-0{i % 9 + 1}-11 cedar") for i in range(300)]
    rows += [(i, f"amber {text} birch") for i, text in (planted | others).items()]
    got = {r["doc_id"]: spans_of(r) for r in personal_data.summarise(personal_data.find_personal_data(documents(spark, rows))).collect()}
    for i, text in planted.items():
        assert got[i] == [f"{'address' if 'at' in text else 'number'}:6:{6 + len(text)}"], text
    assert all(got[i] == [] for i in others)
    assert all(len(got[i]) == 2 for i in range(300))


def test_personal_data_is_learned_from_millions_of_equal_candidates(spark):
    digits = F.when(F.col("id") % 2 == 0, 10.0).otherwise(7.0)
    features = F.struct(*[(digits if name == "digits" else F.lit(3.0)).alias(name) for name in personal_data.FEATURES])
    wide = spark.range(3_000_000).select((F.col("id") % 2 == 0).alias("answer"), features.alias("features"), (F.col("id") % 5 == 0).alias("held_out"))
    model, least = personal_data.train(wide)
    scores = wide.limit(1000).select("answer", (F.round(personal_data.score(model, F.col("features")), 2) >= least).alias("taken")).distinct().collect()
    assert sorted(map(tuple, scores)) == [(False, False), (True, True)]


def test_thousands_of_spans_in_one_text(spark):
    """Matches by the ten thousand in a made-up text: positions equal Python's, and time does not grow with their square."""
    text = "é1.2.3.4 a@b.co +1 (017) 555-7713 x" * 2000 + "1.2." * 5000
    want = [(m.start(), m.end()) for m in re.finditer(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", text)]
    found = personal_data.find_personal_data(documents(spark, [(1, text)]))
    got = found.select("text", "found").first()["found"]
    assert [(s["start"], s["end"]) for s in got if s["kind"] == "ip"] == want
    assert sum(s["kind"] == "email" for s in got) == 2000
    clean = personal_data.redact(found).first()["text"]
    assert clean.startswith("é<ip> <email> <phone> xé<ip> ")
    assert clean.count("<email>") == 2000


def test_quality_rules_count_and_decide(spark):
    assert quality_rules.measures("a b c\na b c\n\n é# d") == (8, 9, 1, 3, 1, 6)
    rows = [(i, prose(i, 200)) for i in range(10, 40)] + [(1, "few words"), (2, "again and " * 100), (3, "### ".join(prose(3, 200).split()))]
    got = {r["doc_id"]: r for r in quality_rules.apply_rules(documents(spark, rows)).collect()}
    assert {i for i, r in got.items() if not r["kept"]} == {1, 2, 3}
    assert [got[i]["base_failed"] for i in (1, 2, 3)] == [True, True, False]
    assert quality_rules.apply_rules(odd_documents(spark)).count() == 7


def test_quality_limits_follow_the_spread_of_each_source(spark):
    """The same text of long words is an outlier in one source and ordinary in another."""

    def text(k, length):
        return " ".join(f"{k}x{n}".ljust(length, "a") for n in range(60))

    lengths = {"even": [5] * 40, "mixed": [4, 6, 8, 10] * 10}
    rows = [(k, text(k, n), source) for source, each in lengths.items() for k, n in enumerate(each, len(source) * 1000)]
    rows += [(1, text(1, 9), "even"), (2, text(2, 9), "mixed")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("lang", F.lit("en"))
    got = quality_rules.apply_rules(docs).where("not kept").collect()
    assert [(r["doc_id"], r["failed_rules"]) for r in got] == [(1, ["word_length"])]


def test_language_model_rejects_noise_and_keeps_held_out_prose(spark):
    noise = random.Random(1)
    rows = [(i, prose(i, 150)) for i in range(60)]
    rows += [(100 + i, "".join(noise.choice("qxzj;%[}7 ") for _ in range(900))) for i in range(5)]
    docs = documents(spark, rows)
    trusted = spark.range(30).withColumnRenamed("id", "doc_id")
    got = {r["doc_id"]: r["kept"] for r in language_model.classify(docs, trusted).collect()}
    assert {i for i, kept in got.items() if not kept} == set(range(100, 105))
    assert language_model.classify(odd_documents(spark), trusted.limit(0)).where("kept").count() == 5


def plain_kneser_ney(trusted):
    """p(word, previous word) of an interpolated modified Kneser-Ney model, from dictionaries; None is the edge of a text."""

    def discounts(counts):
        n1, n2, n3, n4 = (max(1, sum(n == k for n in counts.values())) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        found = [min(max(k - (k + 1) * y * b / a, 0.1), k - 0.1) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        return {gram: found[min(n, 3) - 1] for gram, n in counts.items()}

    pairs = Counter(pair for text in trusted for pair in zip([None, *text.split()], [*text.split(), None]))
    ends = Counter(second for _, second in pairs)
    less, less_ends = discounts(pairs), discounts(ends)
    totals, spared = Counter(), Counter()
    for pair, n in pairs.items():
        totals[pair[0]] += n
        spared[pair[0]] += less[pair]
    unknown = sum(less_ends.values()) / len(pairs) / (len(ends) + 1)

    def p(word, before):
        share = unknown + (ends[word] - less_ends[word]) / len(pairs) if word in ends else unknown
        if before not in totals:
            return share
        return (pairs[before, word] - less.get((before, word), 0) + spared[before] * share) / totals[before]

    return p, list(ends)


def test_language_model_of_word_pairs_equals_a_plain_one(spark):
    """Also for texts with unknown words, and for one that repeats a word."""
    pick = random.Random(5)
    trusted = [" ".join(pick.choices(WORDS, range(1, 13), k=pick.randrange(1, 80))) for _ in range(40)]
    p, words = plain_kneser_ney(trusted)
    for before in [*words, "unheard"]:
        assert math.isclose(sum(p(word, before) for word in [*words, "unheard"]), 1, rel_tol=1e-9)
    rows = list(enumerate([*trusted[:3], "amber unheard of birch", "kelp " * 70, "larch", " \n "]))
    model = language_model.train(documents(spark, list(enumerate(trusted))))
    got = {r["doc_id"]: r["perplexity"] for r in language_model.perplexities(documents(spark, rows), model).collect()}
    for i, text in rows:
        steps = list(zip([*text.split(), None], [None, *text.split()]))
        assert math.isclose(got[i], math.exp(-sum(math.log(p(*step)) for step in steps) / len(steps)), rel_tol=1e-4), text


def test_language_model_rejects_a_repeated_word(spark):
    """Each word is common in trusted text, but never follows itself there."""
    pick = random.Random(3)
    rows = [(i, " ".join(w for _ in range(20) for w in pick.sample(WORDS[:6], 3) + pick.sample(WORDS[6:], 3))) for i in range(80)]
    rows += [(100 + i, f"{word} " * 100) for i, word in enumerate(WORDS)]
    trusted = spark.range(60).withColumnRenamed("id", "doc_id")
    got = language_model.classify(documents(spark, rows), trusted).where("not kept").collect()
    assert {r["doc_id"] for r in got} == set(range(100, 112))


def test_release_frees_the_disk_of_the_last_job(spark):
    """Its shuffle files go without another job of the caller, and so do temporary tables after their block."""
    blocks = [Path(p) for p in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()]

    def shuffled():
        return {f: f.stat().st_size for folder in blocks for f in folder.rglob("shuffle_*.data") if f.stat().st_size > 50_000}

    held = shuffled()
    with temporary(spark.range(400_000).repartition(4), "release-test") as table:
        [path] = {Path(f.removeprefix("file://")).parent for f in table.inputFiles()}
        assert table.count() == 400_000
    assert not path.exists()
    with temporary(spark.range(400_000).repartition(4), "release-test"):
        release(spark)
        end = time.monotonic() + 10
        while shuffled().keys() - held.keys() and time.monotonic() < end:
            time.sleep(0.2)
        assert not shuffled().keys() - held.keys()


def test_corpus_pipeline_drops_texts_that_repeat_a_word(spark, tmp_path):
    """Its first stage alone, without the rules on repetition; rows that share a doc_id and rows without one stay."""
    pick = random.Random(3)
    rows = [(i, " ".join(w for _ in range(20) for w in pick.sample(WORDS[:6], 3) + pick.sample(WORDS[6:], 3))) for i in range(80)]
    rows += [rows[70], (None, rows[71][1])]
    repeated = [(100 + i, f"{word} " * 100) for i, word in enumerate(WORDS)]
    spark.range(60).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_fluent(spark, documents(spark, rows + repeated), str(tmp_path)).select("doc_id", "text").collect()
    assert Counter(map(tuple, kept)) == Counter(rows)


def test_reading_archives_back_reads_only_indexed_ranges(spark, tmp_path):
    """Bytes behind the last capture, as of an archive that is still being written, are never looked at."""
    pages = spark.createDataFrame([(i, f"http://a.example.org/{i}", f"<p>{i}</p>" * 50) for i in range(5)], "page_id long, url string, html string")
    web_archive.write_archives(pages, f"{tmp_path}/a")
    web_archive.write_index(spark, f"{tmp_path}/a", f"{tmp_path}/i")
    for archive in (tmp_path / "a").rglob("part-*"):
        archive.with_name(f".{archive.name}.crc").unlink()
        archive.write_bytes(archive.read_bytes() + b"WARC/1.1 begun")
    got = web_archive.read_all(spark, f"{tmp_path}/a", f"{tmp_path}/i").collect()
    assert sorted((r["page_id"], r["payload_bytes"], r["intact"]) for r in got) == [(i, 400, True) for i in range(5)]


def test_archives_give_back_every_page(spark):
    body = "<p>" + "é\r\n\r\nWARC/1.1 " * 20
    rows = [(5, "http://b.example.org/x?q=1", body), (3, "http://b.example.org/y", body), (4, "http://a.example.org/", "small"), (6, None, "small"), (7, "bad url", None)]
    folder = new_workspace(spark, "archive-test")
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{folder}/a")
    web_archive.write_index(spark, f"{folder}/a", f"{folder}/i")
    got = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in web_archive.read_all(spark, f"{folder}/a", f"{folder}/i").collect()}
    n = len(body.encode())
    assert got == {3: (n, "response", None), 5: (n, "revisit", 3), 4: (5, "response", None), 6: (5, "response", None), 7: (0, "response", None)}
    assert [(r["page_id"], r["payload"].decode()) for r in web_archive.look_up(spark, f"{folder}/i", "https://b.example.org/y")] == [(3, body)]
    assert web_archive.look_up(spark, f"{folder}/i", "http://c.example.org/") == []


def test_damaged_and_large_payloads(spark, tmp_path):
    """One changed byte shows in the page itself and in the page that refers to it."""
    body, large = "<p>word</p>" * 20, "<p>large</p>" * 9_000
    rows = [(1, "http://a/1", body), (1, "http://a/1", body), (2, "http://a/2", body), (3, "http://a/3", large), (None, None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("size", F.lit(1)).withColumn("file", F.lit("x"))
    web_archive.write_archives(pages, f"{tmp_path}/a")
    web_archive.write_index(spark, f"{tmp_path}/a", f"{tmp_path}/i")
    got = web_archive.read_all(spark, f"{tmp_path}/a", f"{tmp_path}/i").collect()
    assert len(got) == 5 and all(r["intact"] for r in got)
    for file in tmp_path.glob("a/small/part-*"):
        file.write_bytes(file.read_bytes().replace(b"<p>word</p>", b"<p>ward</p>", 1))
        (file.parent / f".{file.name}.crc").unlink(missing_ok=True)
    got = web_archive.read_all(spark, f"{tmp_path}/a", f"{tmp_path}/i").collect()
    assert {r["page_id"] for r in got if r["intact"]} >= {3, None} and not any(r["intact"] for r in got if r["page_id"] == 2)


def test_archives_of_no_pages(spark):
    folder = new_workspace(spark, "archive-empty")
    web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{folder}/a")
    web_archive.write_index(spark, f"{folder}/a", f"{folder}/i")
    assert web_archive.read_all(spark, f"{folder}/a", f"{folder}/i").count() == 0


def test_page_text_is_the_article(spark):
    page = '<html><head><title>T</title></head><body><nav>Menu</nav><article><h1>A &amp; B</h1><p>one\n <b>two</b><br>three<p>four{}</article><div class="comments"><p>no</p></div><footer>f</footer>'
    rows = [(1, "http://h/1", page.format("")), (2, "http://h/2", page.format("<ul><li>x</li><li>y</li></ul><script>z</script>")), (3, None, None), (4, "http://k/", "")]
    got = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B\none two three\nfour", 2: "A & B\none two three\nfour\nx\ny", 3: "", 4: ""}


def test_pages_without_an_article_element_keep_their_text(spark):
    rows = [
        (i, url, page)
        for i, url in enumerate(["http://a.example/1", None])
        for page in ("<nav>menu</nav><main><p>first</p></main><p>more</p>", "<nav>menu</nav><div><p>second</p></div>")
    ]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["text"]) for r in got) == [(0, "first"), (0, "second"), (1, "first"), (1, "second")]


def test_vector_search_recall_and_ties(spark):
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(20, 32))
    vectors = [(centres[i % 20] + 0.5 * pick.normal(size=32)).tolist() for i in range(3000)]
    for i in (7, 50, 90, 100, 120, 130, 140, 150):
        vectors[i] = vectors[0]
    rows = [*enumerate(vectors), (3000, None), (3050, [0.0] * 32), (3100, [float("nan")] * 32), (None, vectors[1])]
    got = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = {(r["query_id"], r["vec_id"]) for r in got}
    want = set()
    for q in range(0, 3000, 50):
        scores = np.round(unit @ unit[q], 12)
        want |= {(q, int(i)) for i in [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:5]}
    assert len(found & want) >= 0.9 * len(want)
    assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == 50] == [0, 7, 90, 100, 120]


def test_vector_search_recall_in_a_full_block():
    """A block of the greatest size, in loose clusters, misses no more neighbours than a small one."""
    pick = np.random.default_rng(3)
    vectors = pick.normal(size=(10, 64))[np.arange(vector_search.BLOCK_VECTORS) % 10] * 0.5 + pick.normal(size=(vector_search.BLOCK_VECTORS, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    block = vector_search.Block(vectors)
    found = [len(set(block.nearest(v, 6)[0]) & set(np.argsort(-(vectors @ v))[:6])) for v in vectors[:100]]
    assert sum(found) >= 0.98 * 600
