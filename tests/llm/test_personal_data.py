"""Anchored search against plain regular expressions over the whole text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from seqlake.llm.personal_data import BASE_KINDS, find_personal_data, find_spans, luhn, mask

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def digits(text):
    return re.sub("[^0-9]", "", text)


def brute_force(text):
    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(found)


def base(text):
    return [span for span in find_spans(text) if span[1] < BASE_KINDS]


# Made-up fragments that meet at kind boundaries.
PARTS = ["a@b.co", "@", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1111", "+1 (555) 010-9999", "+", "-", " ", "x", "0", "é", "25", "token = ", "(", ")", "\n", "+44 20 7946 0958"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_base_spans_equal_regular_expressions(text):
    assert base(text) == brute_force(text)


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="01.@+- (a", max_size=40))
def test_base_spans_of_dense_text(text):
    assert base(text) == brute_force(text)


def test_cues_and_logins_add_spans():
    text = 'see ftp://bob:pw1@host/ and token = "ab12cd34ef" or password: nodigits'  # made up for the test
    assert [text[a:b] for a, kind, b in find_spans(text) if kind >= BASE_KINDS] == ["bob:pw1", "ab12cd34ef"]
    assert mask("mail a@b.co now", find_spans("mail a@b.co now")) == "mail <email> now"


def test_long_runs_take_one_pass():
    assert base("7" * 300_000) == [] and base("a" * 300_000 + "@") == []
    assert len(base("1.2.3.4." * 20_000)) == 20_000


def test_documents_with_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a@b.co", "x"), (3, "a@b.co", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, found string")
    got = sorted((r.doc_id, r.n_email, r.spans) for r in find_personal_data(table).collect())
    assert got == [(1, 0, ""), (2, 0, ""), (3, 1, "email:0:6"), (3, 1, "email:0:6")]
    assert find_personal_data(table.limit(0)).count() == 0
