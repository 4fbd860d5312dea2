"""All addresses, numbers and accounts here are made up for the tests."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shopgrid.llm.personal_data import KINDS, find_personal_data, luhn, personal_spans, written


def scanned(text):
    """The plain finds by one scan of each pattern."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, good) in enumerate(checks) for m in re.finditer(pattern, text) if good(m[0]))


def wider(text):
    return {(KINDS[kind], text[start:end]) for start, kind, end in personal_spans(text)[1]}


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["a", "é", "@", ".", "-", " ", "_", "+", "(", "1", "0", "79", "255", "256", "b.c", "x@y.z", "1.2.3.4", "4111111111111111", "4111 1111-1111 1111", "+49 (30) 1234567", "://", "\n"]), max_size=14).map("".join))
def test_plain_finds_equal_a_scan_of_each_pattern(text):
    assert personal_spans(text)[0] == scanned(text)


def test_check_digits():
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_wider_finds():
    assert wider("Schreib an jürgen.groß@müller.de!") == {("email", "jürgen.groß@müller.de")}
    assert wider("请写信给wang@example.cn谢谢") == set()
    assert wider("Pay to DE89 3704 0044 0532 0130 00 NOW, not to DE88 3704 0044 0532 0130 00.") == {("account", "DE89 3704 0044 0532 0130 00")}
    assert wider("Account no.: 1234 567890; on account of 1234567890") == {("account", "1234 567890")}
    assert wider("http://[2001:db8::1]/ and ftp://eve:secret@host/") == {("ip", "2001:db8::1"), ("login", "eve:secret")}
    assert wider("tel:030-1234567, phone 0301") == {("phone", "030-1234567")}


def test_very_long_runs_take_linear_time():
    for text in ("1" * 400_000, "1." * 200_000, "a" * 400_000 + "@", "a@" * 200_000, "+1" * 200_000, "://a:" * 80_000):
        assert personal_spans(text)[1] == []


def test_odd_rows(odd_docs, no_docs):
    found = find_personal_data(odd_docs).collect()
    nothing = hashlib.sha256(b"").hexdigest()
    assert len(found) == 12 and {(r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256, r.spans) for r in found} == {(0, 0, 0, 0, nothing, "")}
    assert find_personal_data(no_docs).count() == 0


def test_columns(spark):
    text = "é 10.0.0.1, joe@example.com, +1 (201) 555-0123, 4111111111111111, zoë@example.com"
    row = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    assert row.base_sha256 == hashlib.sha256(written(scanned(text)).encode()).hexdigest()
    assert row.spans == written(scanned(text)) + ",email:66:81"
