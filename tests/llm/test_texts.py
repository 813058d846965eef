"""Operators that judge, change or place each document."""

import random
import re
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
from corpus import ODD, documents, prose
from keyshift.llm import language, licenses, packing, personal, quality, sharding, toxicity
from tokenizers import Tokenizer


def test_packing_is_a_round_trip(spark):
    texts = ODD + [prose(n, 40 * n) for n in range(1, 40)]
    tokenizer = packing.tokenizer_text()
    pieces = packing.pack(documents(spark, texts), tokenizer).collect()
    encode = Tokenizer.from_str(tokenizer).encode
    placed, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        placed[p.doc_id][p.piece] = (p.start, p.length, p.ids_crc32)
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts, 1):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert placed[i] == {k // 4096: (k, len(ids[k:k + 4096]),
                                         zlib.crc32(ids[k:k + 4096].tobytes()))
                             for k in range(0, len(ids), 4096)}
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 4096


def test_plain_texts_need_no_tokenizer():
    text = packing.tokenizer_text()
    encoder = packing.TextEncoder(text, packing.word_ranks(text))
    assert encoder("Plain words, as most texts have.")
    assert "tokenizer" not in vars(encoder)


def test_fast_ids_are_the_tokenizers_own():
    draw = random.Random(1)
    pools = ["'stredvml", "abcXYZÀéß", "ΣσςΑα", "İıIi", "0123²½٣", "\u3000\xa0\x85\x0b\x1c\u200b",
             "e\u0301c\u0327", "★■!?._-", "漢字かなが", "\U0001F600\u200d\x00", " \n\t", "\u0558\u1c89"]
    odd = ["".join(draw.choice(draw.choice(pools)) for _ in range(draw.randint(0, 40)))
           for _ in range(5000)]
    odd += [chr(c) + "a" + chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    odd += ["it'sure 'll", "a<|endoftext|>b", "x" * 5000, *filter(None, ODD)]
    text = packing.tokenizer_text()
    fast = packing.TextEncoder(text, packing.word_ranks(text))
    own = Tokenizer.from_str(text).encode_batch_fast(odd, add_special_tokens=False)
    assert [t for t, e in zip(odd, own) if fast(t) != np.array(e.ids, "<u4").tobytes()] == []


def test_tokenizers_that_keep_white_space(spark):
    text = packing.tokenizer_text(file="byte_bpe_50k.json")
    assert packing.word_ranks(text) is None
    row = packing.pack(documents(spark, ["two  words\n"]), text).first()
    ids = Tokenizer.from_str(text).encode("two  words\n", add_special_tokens=False).ids
    assert row.ids_crc32 == zlib.crc32(np.array([*ids, 1], "<u4").tobytes())


def test_plan_equals_best_fit_decreasing():
    draw = random.Random(3)
    for _ in range(30):
        lengths = [draw.randint(1, 60) for _ in range(draw.randint(1, 200))]
        rooms = []
        for length in sorted(lengths, reverse=True):
            fit = min((r, i) for i, r in enumerate(rooms + [60]) if r >= length)[1] \
                if any(r >= length for r in rooms) else len(rooms)
            rooms[fit:fit + 1] = [(rooms[fit] if fit < len(rooms) else 60) - length]
        counts = {n: lengths.count(n) for n in set(lengths)}
        assert packing.best_fit_plan(counts, 60).sequences == len(rooms)


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = ODD + [prose(n % 500, 20 + n % 90) for n in range(1500)]
    rows = sharding.shard(documents(spark, texts), 5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1, len(texts) + 1))
    slots, sizes, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        text = texts[r.doc_id - 1]
        assert r.size == len((text or "").encode()) + 1
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        homes[text].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(len(t or "") for t in texts)
    assert len(sizes) == 5 and max(sizes.values()) - min(sizes.values()) <= largest
    assert all(len(h) == 1 for h in homes.values())


def test_a_huge_group_of_equal_texts_is_dealt_out(spark):
    rows = sharding.shard(documents(spark, ["copy of a text"] * 900 + [prose(n, 3) for n in
                                                                       range(600)]), 4)
    sizes = [r[1] for r in rows.groupBy("shard").sum("size").collect()]
    assert max(sizes) < 1.15 * min(sizes)


def test_shards_are_even_beside_large_groups_of_copies(spark):
    # three groups with 5 % of all bytes each, and short texts
    copies = [f"copy {n} " + "of a text " * 4 for n in range(3)]
    texts = [c for c in copies for _ in range(200)] + [prose(n, 12) for n in range(3400)]
    rows = sharding.shard(documents(spark, texts), 8).collect()
    sizes, homes = defaultdict(int), defaultdict(set)
    for r in rows:
        sizes[r.shard] += r.size
        homes[texts[r.doc_id - 1]].add(r.shard)
    assert len(sizes) == 8 and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(len(homes[c]) == 1 for c in copies)


def test_personal_data_in_texts(spark):
    # all made up for the test
    texts = [None, "", "a.b@c.de_d@e.fg, x@y", "1.2.3.4.5.6.7.8 and 256.1.1.1",
             "4111 1111 1111 1111 or 4111 1111 1111 1112", "+49 (30) 123-4567. +1 2",
             "é\U0001F600 me@home.org", "9" * 3000, "a" * 20000 + "@", "1 " * 3000]
    rows = {r.doc_id: r for r in personal.span_digest(documents(spark, texts)).collect()}
    assert [rows[i].base for i in range(1, 11)] == [
        "", "", "email:0:8,email:8:15",
        "ip:0:7,ip:8:15", "card:0:19", "phone:0:17", "email:3:14", "", "", ""]
    clean = personal.redact(documents(spark, texts))
    assert clean.columns == documents(spark, texts).columns
    assert {r.doc_id: r.text for r in clean.collect()} == {
        **dict(enumerate(texts, 1)), 3: "[EMAIL][EMAIL], x@y", 4: "[IP].[IP] and 256.1.1.1",
        5: "[CARD] or 4111 1111 1111 1112", 6: "[PHONE]. +1 2", 7: "é\U0001F600 [EMAIL]"}


def test_trees_find_phone_numbers_without_plus(spark):
    # made-up numbers: nearly all of this form are phone numbers, a few lack the plus sign
    texts = [f"call {'+' if n % 100 else ''}1 (555) 555-{1000 + n} now" for n in range(1, 800)]
    texts += [f"order {10**9 + 7919 * n} sent" for n in range(400)]
    found = personal.personal_spans(documents(spark, texts)).where("not base").collect()
    assert {(r.doc_id, r.kind) for r in found} == {(n, "phone") for n in range(100, 800, 100)}


def luhn(number):
    digits = [int(d) for d in str(number)][::-1]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def test_numbers_next_to_others_are_found(spark):
    # made-up numbers; the last two texts hold two cards side by side, and a phone before an address
    cards = [n for n in range(4111111111110000, 4111111111119999) if luhn(n)]
    texts = [f"paid with {n} today" for n in cards[:500]]
    texts += [f"dial +1 (555) 555-{1000 + n} now" for n in range(500)]
    texts += [f"order {10**8 + 7919 * n} sent" for n in range(300)]
    texts += [f"x {cards[500]} {cards[501]} y", "x +1 (555) 555-4081 10.137.223.204 y"]
    found = personal.personal_spans(documents(spark, texts)).where("not base").collect()
    assert {(r.doc_id, r.kind, r.start, r.end) for r in found} == {
        (1301, "card", 2, 18), (1301, "card", 19, 35), (1302, "phone", 2, 19)}


def test_secrets_and_a_selector_for_small_tables(spark):
    # made-up access tokens, named and not, beside long words and paths that are none
    draw = random.Random(5)
    tokens = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(402)]
    texts = [f'set token = "{t}" here' for t in tokens[:400]]
    texts += [f"dial +1 (555) 555-{1000 + n} or see docs/chapter-{n}/some-longer-title" for n in
              range(400)]
    selector = personal.learn_selector(documents(spark, texts))
    selector = selector._replace(number=0.0)  # takes any number that stands for itself
    tokens[400] = "ab4111111111111112cd" + tokens[400][20:]
    small = documents(spark, [f'API_KEY: "{tokens[400]}"', f"x {tokens[401]} y", None,
                              "docs/chapter-7/some-longer-title"]).withColumnRenamed("source", "a.b")
    found = personal.personal_spans(small, selector).collect()
    assert {(r.doc_id, r.kind, r.start, r.end, r.base) for r in found} == {
        (1, "secret", 10, 50, False), (2, "secret", 2, 42, False)}
    clean = personal.redact(small, personal.personal_spans(small, selector))
    assert clean.columns == small.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {
        1: 'API_KEY: "[SECRET]"', 2: "x [SECRET] y", 3: None, 4: "docs/chapter-7/some-longer-title"}


def test_toxicity_learns_sentences_from_document_labels(spark):
    def text(n):
        parts = [prose(f"{n}-{k}", 8) for k in range(5)]
        if n % 4 == 0:
            parts[n % 5] += " " + ("grumblish", "grumblic", "snarkle")[n % 3]
        return ". ".join(parts) + "."

    model = toxicity.fit_noisy_or([(text(n), int(n % 4 == 0)) for n in range(600)])
    rows = toxicity.score_toxicity(documents(spark, [text(n) for n in range(600, 800)] + ODD, 600),
                                   model).collect()
    for r in rows:
        toxic = r.doc_id < 800 and r.doc_id % 4 == 0
        assert r.predicted == int(toxic) and 0 <= r.score <= 1
        assert len(r.offending) == int(toxic)
        if toxic:
            assert re.search("grum|snark", text(r.doc_id)[r.offending[0].start:r.offending[0].end])
    kept = toxicity.without_toxic(documents(spark, [text(4), text(5), None]), model)
    assert {r.doc_id for r in kept.collect()} == {2, 3}


def test_language_by_compression(spark):
    stems = {"aa": "ka lo mi tu re", "bb": "schu tze fro wei gna"}

    def text(lang, n):
        draw = random.Random(f"{lang}{n}")
        return " ".join("".join(draw.choices(stems[lang].split(), k=3)) for _ in range(30)) + "."

    known = documents(spark, [text("aa", n) for n in range(80)]).selectExpr(
        "doc_id", "text", "'aa' lang").union(documents(
            spark, [text("bb", n) for n in range(80)], 100).selectExpr("doc_id", "text", "'bb'"))
    found = language.language_dictionaries(known)
    tests = [text("aa", 900), text("bb", 900), None, "", "12 !", text("aa", 901) * 40]
    rows = language.identify(documents(spark, tests), found).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["aa", "bb", "und", "und", "und", "aa"]
    assert {r.lang_pred for r in language.identify(documents(spark, ODD), {}).collect()} == {"und"}


def test_quality_rules_and_divergence(spark):
    clean = [prose(n, 200, 40) for n in range(60)]
    odd_one = " ".join(f"#{n}$%" for n in range(300))
    texts = clean + [odd_one, "a b\nc\na b\n\nc d", None, " ".join(["x y z"] * 50)]
    table = documents(spark, texts)
    rows = {r.doc_id: r for r in quality.judge(table, quality.language_references(table)).collect()}
    assert all(rows[i].kept for i in range(1, 61))
    assert not rows[61].base_failed and not rows[61].kept and rows[61].n_symbols == 900
    assert (rows[62].n_words, rows[62].word_chars, rows[62].n_dup_lines) == (7, 7, 1)
    assert rows[63].base_failed and rows[64].n_repeat_words == 150
    assert len(quality.judge(documents(spark, ODD), {}).collect()) == len(ODD)


def test_symbols_beyond_ascii_are_no_letters(spark):
    clean = [prose(n, 200, 40) for n in range(60)]
    signs = " ".join("★" * (3 + n % 7) + "■" * (n % 5) for n in range(21))
    table = documents(spark, [*clean, signs])
    rows = {r.doc_id: r for r in quality.judge(table, quality.language_references(table)).collect()}
    assert not rows[61].base_failed and not rows[61].kept
    assert quality.class_histogram("Éé٣ «★".encode()).tolist() == [1, 1, 1, 1, 1, 1, 0]


def test_license_notices(spark):
    texts = ODD + [f"{prose(1)} This work was licensed under GNU General Public License version 3 "
                   f"{prose(2)}", "released under the mit license", "a license to drive"]
    rows = licenses.scan_notices(documents(spark, texts)).orderBy("doc_id").collect()
    found = [[(n.license, n.start, n.end) for n in r.notices] for r in rows]
    assert found == [[]] * len(ODD) + [[("GPL-3.0", 120, 131)], [("MIT", 0, 5)], []]


def licenses_in(text):
    scanner = licenses.NoticeScanner(licenses.NOTICES, licenses.LEAST_COVERAGE)
    return [n[0] for n in scanner.scan(text.encode())]


def test_notices_that_differ_in_the_name_only():
    assert licenses_in("Released under the BSD License. Released under the Apache License.") == []
    assert licenses_in("Licensed under CC BY 4.0. Then: licensed under CC BY-SA 4.0.") == [
        "CC-BY-4.0", "CC-BY-SA-4.0"]
    assert licenses_in("This work is licensed under the GNU General Public License, version 2.") == [
        "GPL-2.0"]
    assert licenses_in("Licensed under the Apache License, Version 1.1.") == []
    assert licenses_in("Licensed under the Apache License 2.0") == ["Apache-2.0"]


def test_whole_license_texts():
    folder = Path(licenses.__file__).with_name("license_texts")
    whole = {f.stem: f.read_text() for f in folder.iterdir()}
    for name, text in whole.items():
        assert name in licenses_in(f"{prose(1)} {text} {prose(2)}")
    assert licenses_in(whole["BSD-2-Clause"]) == ["BSD-2-Clause"]
    assert licenses_in(whole["BSD-3-Clause"]) == ["BSD-3-Clause"]
    # the opening words alone grant nothing
    assert licenses_in(whole["MIT"][:250]) == []
