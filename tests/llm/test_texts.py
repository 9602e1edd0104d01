"""Text operators on small invented documents, against plain Python."""

from __future__ import annotations

import re
import struct
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gyrescope.llm import common, mixing, perplexity, personal, pieces, repeats, secrets, severity, simhash, wording
from gyrescope.llm.spans import span_list

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id int, spans int, copy int"
PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree at night"


def table(spark, texts, lang="en", source="a"):
    """Documents with columns whose names clash with those the operators add."""
    return spark.createDataFrame([(k, t, lang, source, len(t or ""), 1, 1, 1) for k, t in enumerate(texts)], SCHEMA)


def texts():
    changed = PROSE.replace("owls", "cats")
    return [PROSE, PROSE, changed, None, "", " \n", "Ünï çode 日本 " + PROSE * 3, "a", "short one", PROSE.upper(), "word " * 3000, None]


def same_groups(link, n):
    label = list(range(n))
    while True:
        new = [min(label[j] for j in range(n) if link(i, j)) for i in range(n)]
        if new == label:
            return label
        label = new


def test_simhash_groups_match_brute_force(spark):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        values = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))

    rows = texts()
    prints = [fingerprint(t) for t in rows]
    groups = same_groups(lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4, len(rows))
    found = {r["doc_id"]: r for r in simhash.simhash_groups(table(spark, rows)).collect()}
    assert [found[k]["fingerprint"] % 2**64 for k in range(len(rows))] == prints
    assert [found[k]["component_id"] for k in range(len(rows))] == groups
    kept = simhash.drop_near_duplicates(table(spark, rows))
    assert kept.columns == table(spark, []).columns
    assert {r["doc_id"] for r in kept.collect()} == set(groups)


def test_fingerprints_link_up_to_the_distance_and_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 20)
    random = np.random.default_rng(1)
    base = random.integers(0, 2**63, 40)
    values = {int(b) for b in base}
    for b in base:
        for bits in (3, 4, 5, 8):
            values.add(int(b) ^ sum(1 << int(k) for k in random.choice(63, bits, replace=False)))
    values |= {int(base[0]) ^ (1 << k) for k in range(60)}  # one crowded neighbourhood
    values = sorted(values)
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    at = {v: k for k, v in enumerate(values)}
    joined = {(at[a], at[b]) for a, b in links} | {(at[b], at[a]) for a, b in links}
    want = same_groups(lambda i, j: (values[i] ^ values[j]).bit_count() <= 4, len(values))
    assert same_groups(lambda i, j: i == j or (i, j) in joined, len(values)) == want


def test_repeated_passages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(repeats, "CONTEXTS", 50)
    random = np.random.default_rng(2)
    word = lambda: "".join(random.choice(list("abcdeéß"), 6))
    passage = " ".join(word() for _ in range(12))
    rows = [*texts(), passage, *(" ".join(word() for _ in range(20)) + passage[k : k + 49 + k] for k in range(12)), passage + passage, "x" * 500, "x" * 700]
    seen, want = {}, []
    for doc, text in enumerate(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if seen.setdefault(data[k : k + 50], doc) < doc:
                gone[k : k + 50] = b"\1" * 50
        runs = len(re.findall(b"\1+", bytes(gone)))
        want.append((doc, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    found = sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.remove_repeats(table(spark, rows)).collect())
    assert found == want


def spans_of(found, kinds):
    return {r["doc_id"]: r["s"] for r in found.select("doc_id", span_list(F.col("spans"), kinds).alias("s")).collect()}


def test_secrets(spark):
    # All credentials here are made up for the test.
    rows = [
        "é token = 'abcdefgh1' x",
        "PASSWORD: short, api_key=token:abcdefghij",
        "AKIA" + "B" * 12 + " and AKIA123",
        "f" * 31 + " " + "0123456789abcdef" * 2,
        "key Zk3qP9vX7mT2wB8nR5yL1cD6 ends",
        "see 2024-01-02-and-some-more-words-in-a-slug",
        *texts(),
    ]
    found = secrets.with_secrets(table(spark, rows))
    spans = spans_of(found, secrets.KINDS)
    assert spans[0] == "assign:2:20"
    assert spans[1] == ""  # the value after the first name is too short, and the search goes on behind it
    assert spans[2].startswith("access:0:16") and spans[3].startswith("hex:32:64")
    assert spans[4] == "random:4:28"
    assert all(spans[k] == "" for k in range(5, len(rows)))
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(table(spark, rows)).collect()}
    assert clean[0] == "é " + "*" * 18 + "' x" and clean[4] == "key " + "*" * 24 + " ends"
    assert all(clean[k] == rows[k] for k in range(5, len(rows)))


def test_secrets_joined_to_a_name_are_found_like_bare_ones(spark):
    # The hexadecimal keys are drawn at random for the test.
    random = np.random.default_rng(7)
    keys = ["".join(random.choice(list("0123456789abcdef"), 24)) for _ in range(20)]
    rows = [f"{name}{key}" for name in ("", "id=", "k/", "my-key_") for key in keys]
    found = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"]] for r in secrets.with_secrets(table(spark, [*rows, "order=20240102030405060718"])).collect()}
    assert sum(bool(found[k]) for k in range(20)) >= 18
    for k in range(20, 80):
        shift = len(rows[k]) - 24
        covered = {c - shift for start, end in found[k] for c in range(start, end)}
        assert covered >= {c for start, end in found[k % 20] for c in range(start, end)}
    assert found[80] == []


def card(start):
    """A number of 16 digits that passes the check of payment cards."""
    twice = sum(int(c) if k % 2 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(start))
    return start + str(-twice % 10)


def test_personal_data(spark):
    # All addresses and numbers here are made up for the test.
    rows = [
        "mail a.b@c.example.org, or x@y",
        "from 10.0.0.255 not 10.0.0.256",
        "card 4111 1111 1111 1111 not 4111 1111 1111 1112",
        "call +1 (555) 010-9999.",
        *(f"charged to account {card(f'40000000000000{k}')}" for k in range(9)),
        "charged to account 12345678 again",
        "é" * 3 + " 1" * 3000,
        *texts(),
    ]
    found = spans_of(personal.find_personal_data(table(spark, rows)), personal.KINDS)
    assert [found[k] for k in range(4)] == ["email:5:22", "ip:5:15", "card:5:24", "phone:5:22"]
    assert [found[k] for k in range(4, 13)] == ["card:19:35"] * 9
    assert found[13] == "context:19:27"
    assert found[14] == "" and all(found[k] == "" for k in range(15, len(rows)))


def test_identifiers_in_records_are_found_by_one_word(spark):
    # All numbers here are made up for the test.
    rows = [*(f"account {card(f'4000000000{k:05d}')}" for k in range(20)), "account 12345678 account 23456789", "x1234567 99887766"]
    found = spans_of(personal.find_personal_data(table(spark, rows)), personal.KINDS)
    assert found[20] == "context:8:16,context:25:33"
    assert found[21] == ""


def test_mixing_reaches_equal_shares_and_repeats(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.when(F.col("id") % 4 == 0, "b").when(F.col("id") % 40 == 1, None).otherwise("a").alias("source")
    )
    mixed = mixing.mix_sources(docs)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n - 4000 / 3) < 200 for n in counts.values()) and len(counts) == 3
    assert mixed.exceptAll(mixing.mix_sources(docs)).count() == 0
    assert {r["source"] for r in mixing.mix_sources(docs, {"a": 1.0}).select("source").distinct().collect()} == {"a"}
    assert mixing.mix_sources(table(spark, [])).count() == 0
    assert mixing.mix_sources(table(spark, [None, ""])).count() == 0


@pytest.mark.parametrize("mean", [0.3, 4.0, 2000.0])
def test_poisson_counts(spark, mean):
    drawn = spark.range(3000).select(mixing.poisson_count(mixing.hash_uniform(F.col("id")), F.lit(mean)).alias("k"))
    row = drawn.agg(F.avg("k").alias("mean"), F.var_samp("k").alias("spread")).first()
    assert abs(row["mean"] - mean) < 5 * (mean / 3000) ** 0.5 and abs(row["spread"] / mean - 1) < 0.2


def test_language_model_sums_to_one_and_rejects_junk(spark):
    random = np.random.default_rng(3)
    words = PROSE.split()
    good = [" ".join(random.choice(words, 60)) for _ in range(80)]
    junk = ["QX!! ZZKW!! VV## " * 20, "|||| $$$$ %%%% " * 20]
    docs = table(spark, [*good, *junk, None, ""])
    model = perplexity.fit_model(docs.where("doc_id < 60").select("text"))
    assert np.allclose(np.exp(model.astype(float)).reshape(-1, perplexity.SYMBOLS).sum(axis=1), 1, atol=1e-4)
    trusted = docs.where("doc_id < 60").select("doc_id")
    verdict = {r["doc_id"]: r for r in perplexity.classify_quality(docs, trusted).collect()}
    assert [k for k, r in sorted(verdict.items()) if not r["keep"]] == [80, 81]
    assert verdict[82]["perplexity"] is None
    score = sum(model[g] for g in perplexity._grams(perplexity.START + good[70], perplexity._symbol_table()))
    assert verdict[70]["perplexity"] == pytest.approx(np.exp(-score / len(good[70])), rel=1e-4)
    assert perplexity.keep_quality(docs, trusted).columns == docs.columns
    assert perplexity.classify_quality(docs, docs.limit(0)).where("keep").count() == 84


def test_ordinary_words_in_disorder_are_rejected(spark, monkeypatch):
    monkeypatch.setattr(wording, "COMMON", 300)
    random = np.random.default_rng(5)
    names = ["fox", "dog", "owl", "cat", "hen", "cow"]
    line = lambda: f"the quick {random.choice(names)} jumps over the lazy {random.choice(names)} while seven wise {random.choice(names)}s watch from an old oak tree at night"
    good = [" ".join(line() for _ in range(6)) for _ in range(120)]
    mixed = [" ".join(random.permutation(text.split())) for text in good[100:]]
    docs = table(spark, [*good, *mixed, "", None])
    found = perplexity.classify_quality(docs, docs.where("doc_id < 80").select("doc_id")).collect()
    assert sorted(r["doc_id"] for r in found if not r["keep"]) == list(range(120, 140))
    assert len(found) == 142 and {r["word_perplexity"] for r in found if r["doc_id"] >= 140} == {None}


def test_word_pairs_match_plain_kneser_ney(spark, monkeypatch):
    monkeypatch.setattr(wording, "COMMON", 20)
    random = np.random.default_rng(6)
    rows = [" ".join(random.choice(PROSE.split()[:9], 7)) for _ in range(30)]
    asked = ["the quick zebra jumps", "fox fox", *rows[:1]]
    pairs = Counter(p for t in rows for p in zip(["<", *t.split()], [*t.split(), ">"]))
    after = Counter(c for _, c in pairs)

    def smoothed(counts):
        one, two, more = wording.discounts(spark.createDataFrame([(n,) for n in counts.values()], "n long"))
        return lambda n: {0: 0, 1: one, 2: two}.get(n, more)

    cut, less = smoothed(pairs), smoothed(after)

    def chance(b, c):
        single = (after[c] - less(after[c]) + sum(map(less, after.values())) / (len(after) + 1)) / sum(after.values())
        own = {p: n for p, n in pairs.items() if p[0] == b}
        return (pairs[b, c] - cut(pairs[b, c]) + sum(map(cut, own.values())) * single) / sum(own.values()) if own else single

    want = [np.exp(-np.mean([np.log(chance(b, c)) for b, c in zip(["<", *t.split()], [*t.split(), ">"])])) for t in asked]
    keyed = lambda texts, start: spark.createDataFrame([(start + k, t) for k, t in enumerate(texts)], "key long, text string")
    found = {r["key"]: r["word_perplexity"] for r in wording.word_perplexities(keyed(asked, 1000), keyed(rows, 0)).collect()}
    assert [found[1000 + k] for k in range(3)] == pytest.approx(want)


def test_severity_on_held_out_texts(spark):
    # The insults are made up for the test.
    random = np.random.default_rng(4)
    words = PROSE.split()
    rows = []
    for k in range(600):
        grade = int(random.choice([0, 0, 0, 1, 2]))
        bad = {0: [], 1: ["blorgish"], 2: ["blorgish", "vrakkel" + "aeiou"[k % 5]]}[grade]
        rows.append((k, " ".join(random.permutation([*random.choice(words, 30), *bad])), grade))
    data = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = severity.train_severity(data.where("doc_id < 450"))
    assert (np.diff(model.thresholds) > 0).all()
    rated = severity.rate_severity(data.where("doc_id >= 450").drop("grade"), model).withColumnRenamed("grade", "found")
    assert rated.join(data, "doc_id").where("grade = found").count() >= 147
    odd = severity.rate_severity(table(spark, [None, "", "blorgish"]), model).orderBy("doc_id").collect()
    assert [r["toxic"] for r in odd] == [False, False, True]
    assert severity.train_severity(data.where("grade = 0")).words == []


def model_file(kind):
    """A tiny SentencePiece model written by hand, with byte fallback."""
    field = lambda n, data: bytes([n << 3 | 2]) + (bytes([len(data)]) if len(data) < 128 else bytes([len(data) & 127 | 128, len(data) >> 7])) + data
    piece = lambda text, score, kind: field(1, field(1, text.encode()) + b"\x15" + struct.pack("<f", score) + bytes([3 << 3, kind]))
    plain = ["▁the", "▁th", "▁t", "th", "he", "▁", "t", "h", "e", "o", "x"]
    data = piece("<unk>", 0, 2) + b"".join(piece(f"<0x{b:02X}>", 0, 6) for b in range(256))
    data += b"".join(piece(p, -float(k + 1), 1) for k, p in enumerate(plain))
    return data + field(2, bytes([3 << 3, kind]) + b"\x98\x02\x01") + field(3, b"\x18\x01\x20\x00\x28\x01")


@pytest.mark.parametrize("kind", [pieces.UNIGRAM, pieces.BPE])
def test_pieces_match_sentencepiece_and_decode(spark, kind):
    import sentencepiece

    model = model_file(kind)
    rows = [*texts()[:9], "  the  tooth ", "the\nhex é▁"]
    found = pieces.encode_texts(table(spark, rows), model).orderBy("doc_id").collect()
    known = sentencepiece.SentencePieceProcessor(model_proto=model).encode([t or "" for t in rows])
    assert [list(r["token_ids"]) for r in found] == known
    assert [r["round_trip"] for r in found] == [True] * (len(rows) - 1) + [False]
    back = pieces.decode_tokens(spark.createDataFrame(found), model).orderBy("doc_id").collect()
    assert [r["text"] for r in back][:-1] == [t or "" for t in rows][:-1]


def test_parity_check_covers_the_encoding_of_documents(monkeypatch):
    model = model_file(pieces.BPE)
    pieces.verify_parity(model, pieces._samples(model))
    words = pieces._Coder._encode_words
    monkeypatch.setattr(pieces._Coder, "_encode_words", lambda self, texts: words(self, [t.replace("x", "o") for t in texts]))
    with pytest.raises(ValueError, match="unlike SentencePiece"):
        pieces.verify_parity(model, ["the  tooth x"])


def test_empty_tables(spark):
    none = table(spark, [])
    assert simhash.simhash_groups(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert personal.find_personal_data(none).count() == 0
    assert perplexity.classify_quality(none, none.select("doc_id")).count() == 0
    assert severity.train_severity(none.withColumn("grade", F.lit(1))).words == []
    assert secrets.redact(none).count() == 0


@pytest.mark.parametrize("bits", [1 << 26, 64, 1])
def test_rows_are_split_by_ids_whatever_the_filter_holds(spark, monkeypatch, bits):
    monkeypatch.setattr(common, "FILTER_BITS", bits)
    docs = table(spark, texts() * 20).withColumn("doc_id", F.expr("CASE WHEN doc_id % 50 < 49 THEN doc_id DIV 2 END"))
    ids = docs.where("doc_id % 7 = 0").select("doc_id").distinct()
    all_ids = [r["doc_id"] for r in docs.collect()]
    found, rest = common.with_ids(docs, ids), common.without_ids(docs, ids)
    assert found.columns == rest.columns == docs.columns
    assert sorted(r["doc_id"] for r in found.collect()) == sorted(k for k in all_ids if k is not None and k % 7 == 0)
    assert sorted(str(r["doc_id"]) for r in rest.collect()) == sorted(str(k) for k in all_ids if k is None or k % 7)
