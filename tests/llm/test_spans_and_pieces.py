"""Secrets, personal data and tokens: patterns against Python's, masks and exact round trips."""

from __future__ import annotations

import hashlib
import random
import re
import string
import time

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from kestrel.llm import personal_data, pieces, secret_scan
from tests.llm.rows import documents, odd_texts, prose

# All credentials and personal data below are made up for the tests.
_RANDOM = random.Random(5)
KEY = "AKIA" + "".join(_RANDOM.choices(string.ascii_uppercase + string.digits, k=16))
HEX = "".join(_RANDOM.choices("0123456789abcdef", k=40))
MIXED = "".join(_RANDOM.choices(string.ascii_letters + string.digits, k=36))

SECRET_TEXTS = {
    20: f"é 😀 token = \"{HEX}\" and {KEY}, then", 21: "Password: hunter22 pass", 22: "secret=abc; API-KEY:abcdefg api_key:abcdefg",
    23: f"value {MIXED} here", 24: "averyveryverylongordinaryword and some_long_snake_case_identifier", 25: f"{HEX}{KEY}",
    26: "toKen toſen=abcdefgh tokenſ", 27: "0" * 50}


def _secrets(text):
    assign = r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text or "", re.I | re.A) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return ",".join(f"{secret_scan.KINDS[k]}:{s}:{e}" for s, k, e in sorted(found))


def test_secrets_match_the_plain_patterns(spark):
    texts = {i: t for i, t in odd_texts() if i is not None} | SECRET_TEXTS
    found = {r.doc_id: r for r in secret_scan.find_secrets(documents(spark, texts)).collect()}
    for i, text in texts.items():
        assert found[i].base_sha256 == hashlib.sha256(_secrets(text).encode()).hexdigest()
    assert found[23].spans == "random:6:42"
    assert found[24].spans == found[1].spans == found[2].spans == ""


def test_masks_replace_secrets_and_leave_other_texts_alone(spark):
    texts = odd_texts() + list(SECRET_TEXTS.items())
    masked = secret_scan.mask_secrets(documents(spark, texts)).collect()
    assert [r.text for r in masked[:len(odd_texts())]] == [t for _, t in odd_texts()]
    by_id = {r.doc_id: r.text for r in masked}
    assert by_id[20] == "é 😀 [SECRET]\" and [SECRET], then" and by_id[23] == "value [SECRET] here"


def test_many_secrets_in_one_text_take_time_in_proportion():
    def seconds(n):
        # Made-up keys: plain hexadecimal ones and random strings in turn.
        chosen = random.Random(n)
        words = ["".join(chosen.choices("0123456789abcdef" if i % 2 else string.ascii_letters + string.digits, k=40)) for i in range(n)]
        text, started = pa.array([" ".join(words)]), time.perf_counter()
        assert len(secret_scan.scan(text)[0]) > 0.9 * n
        return time.perf_counter() - started

    seconds(100)
    assert seconds(16_000) < 3 * 4 * seconds(4_000)


def test_random_strings_are_found_behind_names_and_in_paths(spark):
    chosen = random.Random(11)  # made-up tokens, not real ones
    url_safe, plain = ("".join(chosen.choices(string.ascii_letters + string.digits + signs, k=44)) for signs in ("-_", "+/"))
    lower, upper = ("".join(chosen.choices(letters + string.digits, k=100)) for letters in (string.ascii_lowercase, string.ascii_uppercase))
    texts = {1: (f"client_id={MIXED} x", "client_id=[SECRET] x"), 2: (f"https://a.example/b?sig={MIXED}&v=1", "https://a.example/b?sig=[SECRET]&v=1"),
             3: (f"https://a.example/reset/{url_safe}?v=1", "https://a.example/reset/[SECRET]?v=1"), 4: (f"sig={plain}== x", "sig=[SECRET] x"),
             5: (f"see {lower} x", "see [SECRET] x"), 6: (f"see {upper} x", "see [SECRET] x"), 7: (f"id={MIXED}={HEX}", "id=[SECRET]=[SECRET]")}
    masked = secret_scan.mask_secrets(documents(spark, {i: t for i, (t, _) in texts.items()})).collect()
    assert {r.doc_id: r.text for r in masked} == {i: want for i, (_, want) in texts.items()}


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_uppercase])
def test_uniform_strings_of_one_case_pass_the_battery(letters):
    chosen = random.Random(7)
    assert sum(secret_scan.looks_uniform("".join(chosen.choices(letters + string.digits, k=64)).encode()) for _ in range(200)) >= 190


def _card(text):
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def _personal(text):
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    checks = (lambda m: True, lambda m: all(int(x) <= 255 for x in m.split(".")), _card,
              lambda m: 9 <= sum(c.isdigit() for c in m) <= 15)
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern, check in zip(personal_data.KINDS, patterns, checks)
            for m in re.finditer(pattern, text or "") if check(m[0])]


def test_personal_data_matches_the_plain_patterns(spark):
    texts = {i: t for i, t in odd_texts() if i is not None} | {
        20: "a@b.c_d@e.f mail", 21: "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4", 22: "4111 1111 1111 1111, 4111-1111-1111-1112",
        23: "+1 (886) 555-9674 +44 20 7946 0958 é +12", 24: "é\x01😀 x@y.zz", 25: "+1" + "2" * 30, 26: "(" * 5000, 27: "x@" * 3000}
    for row in personal_data.find_personal_data(documents(spark, texts)).collect():
        want = _personal(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), row.doc_id
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(x.startswith(k) for x in want) for k in ("email", "ip", "card", "phone")]


def test_numbers_like_confirmed_ones_are_added_and_rejected_cards_are_not(spark):
    rnd = random.Random(6)

    def number(groups):
        return " ".join("".join(rnd.choices("123456789", k=n)) for n in groups)

    texts = {}
    for i in range(0, 1200, 3):
        texts[i] = f"{prose(i, 6)} phone +{number((2, 4, 6))} or so"
        texts[i + 1] = f"{prose(i, 6)} order {number((3, 3))}, from {rnd.randint(1, 9)}:{rnd.randint(10, 59)}:{rnd.randint(10, 59)} on"
        texts[i + 2] = f"{prose(i, 6)} card 4111 1111 1111 111{i % 10} to pay"  # one last digit in ten is right
    missed = {5000 + i: f"{prose(i, 6)} phone {number((2, 4, 6))} or so" for i in range(20)}  # without the plus
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts | missed)).collect()}
    assert sum("number" in found[i].spans for i in missed) >= 18
    assert not any("number" in found[i].spans for i in texts if i % 3)


def test_personal_data_of_repeated_rows_and_empty_tables(spark):
    rows = personal_data.find_personal_data(documents(spark, [(8, "x@y.zz"), (8, "x@y.zz"), (None, "x@y.zz")])).collect()
    assert [r.spans for r in rows] == ["email:0:6"] * 3
    assert personal_data.find_personal_data(documents(spark, [])).count() == 0


def test_tokens_equal_the_reference_library_and_decode_to_the_text(spark):
    path = pieces.default_model()
    texts = odd_texts() + [(20, "  two  spaces \n\n end  "), (21, "<s> </s> <0x41> \x00"), (22, "a▁b ▁ c"), (23, prose(5, 500))]
    encoded = pieces.encode_texts(documents(spark, texts), path)
    original = SentencePieceProcessor(model_file=path)
    rows = encoded.collect()
    assert [r.ids for r in rows] == [original.encode(t or "") for _, t in texts]
    assert [r.n_tokens for r in rows] == [len(r.ids) for r in rows]
    decoded = [r.text for r in pieces.decode_ids(encoded, path).collect()]
    # A written space marker comes back as a space.
    assert decoded == [(t or "").replace("▁", " ") for _, t in texts]
    assert [r.doc_id for r in rows if not r.restored] == [22]


def test_every_text_is_compared_with_the_reference_library():
    with open(pieces.default_model(), "rb") as file:
        model = pieces.load_model(file.read())
    texts = pa.array([prose(1, 20), "", prose(2, 20)])
    ids, offsets = model.encode(texts)
    assert not model.verified(texts, ids, offsets)[2].any()
    wrong = np.append(ids, ids[-1])  # one id too many in the last text
    corrected = model.verified(texts, wrong, np.append(offsets[:-1], len(wrong)))
    assert corrected[0].tolist() == ids.tolist() and corrected[1].tolist() == offsets.tolist() and corrected[2].tolist() == [False, False, True]


@pytest.mark.parametrize("length", [24, 40, 200])
def test_uniform_strings_pass_the_battery_and_patterns_fail(length):
    chosen = random.Random(length)
    passed = sum(secret_scan.looks_uniform("".join(chosen.choices(string.ascii_letters + string.digits, k=length)).encode())
                 for _ in range(200))
    assert passed >= 190
    assert not secret_scan.looks_uniform(b"ab" * (length // 2)) and not secret_scan.looks_uniform(b"0" * length)
