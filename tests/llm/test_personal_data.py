"""Personal data by form against regular expressions, and terms that disclose it; all rows are made up."""

from __future__ import annotations

import re

import numpy as np
import pytest

from rillet.llm import personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def accepted(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [int(d) if n % 2 == 0 else sum(divmod(2 * int(d), 10)) for n, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def by_form(text: str | None) -> list[tuple]:
    return [(n, m.start(), m.end()) for n, (kind, pattern) in enumerate(FORMS.items())
            for m in re.finditer(pattern, text or "") if accepted(kind, m[0])]


def test_data_by_form(spark):
    rng = np.random.default_rng(5)
    parts = ["a", "é", "😀", "@", ".", "x@y.zz", "_", "+", "+1 (743) 555-0100", " ", "-", "1", "25", "5", "255.1.2.3", "\n",
             "4111 1111 1111 1111", "0000000000000000000000001.2.3.4", "79927398713", "(", ")", "4465758382889437"]
    texts = ["".join(rng.choice(parts, rng.integers(1, 25))) for _ in range(600)]
    texts += [None, "", "x@a.b_y@c.d", "1.2.3.4.5.6.7.8", "256.1.1.1", "a@b@c.d", "a@" + "b." * 30_000 + "c",
              "9" * 50_000, "x" * 50_000, "me@here.example +44 20 7946 0958 " * 3_000]
    docs = spark.createDataFrame([(n, t, "kept") for n, t in enumerate(texts)], "doc_id long, text string, found_ string")
    got = personal_data.find_personal_data(docs).collect()
    assert len(got) == len(texts) and {r.found_ for r in got} == {"kept"}
    for row in got:
        assert [tuple(s) for s in row.personal_spans if s.kind < 4] == by_form(row.text), row.text


@pytest.fixture(scope="module")
def letters(spark):
    """Five letters name the owner of an address; one text of another kind names them as well."""
    rng = np.random.default_rng(8)

    def word() -> str:
        return "".join(rng.choice(list("bdfgklmnprst")) + rng.choice(list("aeiou")) for _ in range(4))

    def filler(n: int) -> str:
        return " ".join(word() for _ in range(n))

    rows = [(n, f"{filler(8)} with Quillona Verradew at qv@post.example {filler(8)}") for n in range(5)]
    rows += [(10, f"Here QUILLONA stays alone. {filler(5)}"), (11, f"the clean text with no one {filler(9)}"), (12, None)]
    copied = filler(20).split()
    for n in range(20, 60):  # near copies of one text with an address: no word of it discloses anything
        copied[n % 20] = word()
        rows.append((n, " ".join(copied[:10]) + " one@copied.example " + " ".join(copied[10:])))
    rows += [(n, f"{filler(3)} Verradew {filler(3)}") for n in range(70, 77)]
    rows += [(n, f"met with one {filler(3)}") for n in range(80, 120)]
    return spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, personal_spans int")


def test_terms_that_disclose_an_address(letters):
    found = {r.doc_id: [(personal_data.NAMES[s.kind], r.text[s.start:s.end]) for s in r.personal_spans]
             for r in personal_data.find_personal_data(letters).collect()}
    assert found[0] == [("email", "qv@post.example"), ("revealing", "Quillona"), ("hinting", "Verradew")]
    assert found[10] == [("revealing", "QUILLONA")]
    assert found[70] == [("hinting", "Verradew")] and found[11] == found[12] == found[80] == []
    assert all(found[n] == [("email", "one@copied.example")] for n in range(20, 60))


def test_sanitised_texts(letters):
    before = {r.doc_id: r for r in letters.collect()}
    after = {r.doc_id: r for r in personal_data.sanitise(letters).collect()}
    assert set(after) == set(before) and all(r.personal_spans == 1 for r in after.values())
    assert " with [removed] V. at [email] " in after[0].text and after[10].text.startswith("Here [removed] stays")
    assert after[11] == before[11] and after[12].text is None
    assert personal_data.sanitise(letters.limit(0)).count() == 0
