"""Pseudonyms of numbers and addresses that are made up for the test."""

import datetime as dt

from textlake.llm import pseudonyms as p

KEY = b"a key for tests only"


def test_permutation_is_one_to_one():
    for size in (1, 2, 7, 100, 1000):
        assert sorted(p.permute(i, size, KEY, "x") for i in range(size)) == list(range(size))


def test_values_keep_format_and_stay_linked(spark):
    text = ("Call +1 (269) 555-3296, card 4532 0151 1283 0366 not 4532015112830367, mail jo.do42@mail.example.com, "
            "born 1971-02-28 not 2021-02-29, from 70.123.182.155 not 300.1.1.1, version 4.0.")
    rows = [(1, text, "x"), (2, "again 4532015112830366 and 28.02.1971", None), (3, None, None), (4, "", ""), (1, text, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pseudonyms string")
    got = {r.doc_id: r for r in p.replace_personal_data(docs, KEY).collect()}
    found = {x.kind: x.pseudonym for x in got[1].pseudonyms}
    assert set(found) == {"phone", "card", "email", "date", "address"}
    assert all(got[1].text[x.start:].startswith(x.pseudonym) for x in got[1].pseudonyms)
    for old in ("555-3296", "0151 1283", "jo.do42", "1971-02-28", "70.123"):
        assert old not in got[1].text
    for kept in ("4532015112830367", "2021-02-29", "300.1.1.1", "version 4.0."):
        assert kept in got[1].text
    card = found["card"].replace(" ", "")
    assert p.check_digit(card[:-1]) == card[-1] and card in got[2].text
    assert dt.date.fromisoformat(found["date"]).strftime("%d.%m.%Y") in got[2].text
    assert got[3].text is None and got[4].text == "" and got[3].pseudonyms == []
    assert p.replace_personal_data(docs.where("false"), KEY).count() == 0


def test_different_dates_and_numbers_stay_different():
    days = [dt.date(1999, 1, 1) + dt.timedelta(i) for i in range(800)]
    texts = {d.strftime(form) for d in days for form in ("%Y-%m-%d", "%d.%m.%Y", "%m.%d.%Y", "%m/%d/%Y", "%d/%m/%Y")}
    new = {t: p.pseudonymise(t, KEY)[0] for t in texts}
    assert len(set(new.values())) == len(texts)
    assert all(p.pseudonymise(t, KEY)[1] for t in new.values())  # each is a valid date again
    numbers = {f"{i % 899 + 1:03d}-{i % 99 + 1:02d}-{i + 1:04d}" for i in range(3000) if i % 899 != 665}
    new = {p.pseudonymise(n, KEY)[0] for n in numbers}
    assert len(new) == len(numbers) and all(p.pseudonymise(n, KEY)[1] for n in new)
