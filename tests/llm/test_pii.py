"""Surrogates for personal data. All persons, numbers and tokens here are made up for the tests."""

from __future__ import annotations

import re

from cartlens.llm import pii

TEXT = (
    "Mr. John Smith (john.smith@mail.example.com, +1 (017) 555-7713) wrote. Smith uses 10.0.200.7; "
    'JOHN.SMITH@MAIL.EXAMPLE.COM paid with 4111 1111 1111 1111. token = "269b1cea0846965f2d3ecb5cdb87c0edc7a7a587"'
)


def test_entities_and_their_values():
    found = {(k, v) for _, _, k, v in pii.find_entities(TEXT)}
    assert found == {
        ("given_m", "John"), ("surname", "Smith"), ("email", "john.smith@mail.example.com"), ("phone", "0175557713"),
        ("ip", "10.0.200.7"), ("card", "4111111111111111"), ("secret", "269b1cea0846965f2d3ecb5cdb87c0edc7a7a587"),
    }
    assert not pii.find_entities("Version 2.0, 4.0. In 1999 he said 12 345 words of 3.5 %. Frau und Mann")


def test_replacements_keep_type_and_reference(spark):
    long = "word " * 50_000
    texts = [TEXT, TEXT, f"Mrs Smith: 017-555-7713 {long}", "г-жа", "Г-жа Иванова", None, "", "nothing here", "a 4.0 licence"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, surrogates string, text_hash int")
    out = pii.replace_personal_data(table, "key")
    assert out.columns == [*table.columns, "n_replaced"]
    got = {r.doc_id: r for r in out.collect()}
    assert len(got) == len(texts)
    assert [got[i].n_replaced for i in range(9)] == [9, 9, 2, 0, 1, 0, 0, 0, 0]
    assert [got[i].text for i in (3, 5, 6, 7, 8)] == [texts[i] for i in (3, 5, 6, 7, 8)]
    new = got[0].text
    assert new == got[1].text
    assert not re.search(r"Smith|John|555-7713|10\.0\.200\.7|1111|269b1c", new, re.I)
    m = re.fullmatch(
        r"Mr\. (\w+) (\w+) \((\w+\.\w+@\w+\.\w+\.com), \+1 \((\d{3})\) (\d{3})-(\d{4})\) wrote\. (\w+) uses [\d.]+; "
        r'(\S+) paid with (\d{4} \d{4} \d{4} \d{4})\. token = "([0-9a-f]{40})"', new
    )
    assert m and m[2] == m[7] and m[3].upper() == m[8]
    assert pii._luhn(map(int, m[9].replace(" ", ""))) == 0
    assert f"{m[4]}-{m[5]}-{m[6]}" in got[2].text and got[2].text.endswith(long)
    assert re.fullmatch(r"Г-жа [а-я]+(ова|ина|ева)", got[4].text, re.I)
    assert pii.replace_personal_data(table.limit(0), "key").count() == 0


def test_surrogates_are_distinct_and_not_real(spark, monkeypatch):
    draw = pii.surrogate

    def narrow(key, kind, value, attempt=0):
        return str(int(draw(key, kind, value, attempt)[:2]) % 60)

    monkeypatch.setattr(pii, "surrogate", narrow)
    entities = spark.createDataFrame([("phone", f"{i:07d}") for i in range(30)] + [("phone", "7")], "kind string, value string")
    rows = pii.assign_surrogates(entities, "key").collect()
    assert len(rows) == 31 and len({r.surrogate for r in rows}) == 31 and "7" not in {r.surrogate for r in rows}


def test_usual_phone_formats_and_titles():
    same = ["030 12345678", "030/12345678", "(030) 12345678", "+49 30 12345678", "+49 (0)30 12345678", "0049 30 12345678"]
    others = [
        "01 23 45 67 89", "01.23.45.67.89", "0123456789", "+33 1 23 45 67 89", "0170 1234567", "+49 170 1234567", "0171 123 45 67",
        "5551234567", "555-123-4567", "(555) 123-4567", "+1 555 123 4567", "612 34 56 78", "612345678", "+34 91 123 45 67", "07700 900123",
    ]
    for number in [*same, *others]:
        text = f"call {number}, or write 12 times"
        ((start, end, kind, value),) = pii.find_entities(text)
        assert kind == "phone" and text[end:] == ", or write 12 times"
        assert (value == "3012345678") == (number in same)
    assert not pii.find_entities("On 2024-01-15 10:30, 12.05.2023 and 1999-2004, at 5 P.M. Today: 1,234,567,890 or 3.14159265358")
    for text in ("Dr. Weber", "Dr Weber", "Prof. Dr. Weber", "Professor Weber", "Frau Dr. Weber", "M. Weber"):
        assert [x[3] for x in pii.find_entities(text)] == ["Weber"]


def test_names_of_all_kinds_have_distinct_surrogates(spark):
    names = [(kind, f"{kind[-1]}name{i}") for kind in ("surname", "given_m", "given_f") for i in range(700)]
    names += [("surname", pii.surrogate("key", "given_f", "fname0")), ("given_f", "MNAME0")]
    rows = pii.assign_surrogates(spark.createDataFrame(names, "kind string, value string"), "key").collect()
    assert {(r.kind, r.value) for r in rows} == set(names) and len(rows) == len(names)
    surrogates = {r.surrogate.lower() for r in rows}
    assert len(surrogates) == len(names) and not surrogates & {value.lower() for _, value in names}


def test_ordinary_numbers_stay():
    texts = [
        "12.345.678 Einwohner", "12 345 678 habitants", "123 456 789 euros", "size 612345678 bytes", "from 2020-2021-2022", "ISBN 978-3-16-148410-0",
        "ISBN 9783161484100", "pi 3.14159", "1.234.567,89 EUR", "order 5551234567", "en 2019 vivían 46.937.060 personas", "call it 1, 2 or 3",
        "id 1234 5678 9012 3456", "population 1 234 567 890", "10 000 000 de pesetas", "Bestellung 20240115-0012",
    ]
    for text in texts:
        assert not pii.find_entities(text), text
    assert [x[2] for x in pii.find_entities("card no. 1234 5678 9012 3456, Tel.: 12 345 678")] == ["card", "phone"]


def test_one_person_has_one_surrogate_under_any_title(spark):
    texts = ["Dr. Weber", "Herr Weber", "Frau Weber", "Dr. Anna Weber", "Frau Anna Weber", "Prof. Kim Park"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in pii.replace_personal_data(table, "key").collect()}
    assert len({got[i].split(" ")[-1] for i in range(5)}) == 1
    assert got[3].split(" ")[1] == got[4].split(" ")[1] != "Anna"


def test_full_formats_still_end(spark):
    entities = [("phone", f"{i:02d}") for i in range(100)] + [("card", f"{i}") for i in range(10)]
    rows = pii.assign_surrogates(spark.createDataFrame(entities, "kind string, value string"), "key").collect()
    assert len({(r.kind, r.surrogate) for r in rows}) == 110
    assert pii.surrogate("key", "ip", "10.0.0.1", 8).startswith("2001:db8:")
    assert pii.replace_entities("Tel. 030 123456", {"phone:30123456": "987654321"}) == ("Tel. 098 7654321", 1)
