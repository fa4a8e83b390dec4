"""Leaks, languages, licences, chat and personal data, on rows made up for the tests."""

import random
import re
from importlib import resources

import pytest

from tablekit.llm import benchmark_leaks, chat, language, licences, personal_data

ITEM = "The quick brown fox jumps over the lazy dog while seven wizards mix potions at midnight near the old mill."


def test_passage_distance():
    def table(item, text):
        before = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            row = [i]
            for j, b in enumerate(text, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
            before = row
        return min(before)

    rng = random.Random(1)
    for _ in range(2000):
        item, text = "".join(rng.choices("abc", k=rng.randint(1, 9))), "".join(rng.choices("abcd", k=rng.randint(0, 14)))
        assert benchmark_leaks.passage_distance(item, text) == table(item, text)


@pytest.mark.parametrize("block", [10_000, 1])
def test_leaks(spark, monkeypatch, block):
    monkeypatch.setattr(benchmark_leaks, "BLOCK", block)
    edited = ITEM.replace("seven", "sevn").replace("potions", "potion")
    rows = [
        (1, f"Before. {ITEM.upper()} After."), (2, f"x {edited} y"), (3, "Short item"), (4, "a short item here"),
        (5, None), (6, ""), (7, ITEM[:60]), (7, ITEM), (8, "word " * 50_000 + ITEM),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM), (2, "short  item!"), (3, None), (4, "")], "item_id long, text string")
    found = {tuple(row) for row in benchmark_leaks.benchmark_leaks(documents, items).collect()}
    assert found == {(1, 1, 0), (2, 1, 2), (3, 2, 0), (4, 2, 0), (7, 1, 0), (8, 1, 0)}
    kept = benchmark_leaks.without_leaks(documents, items)
    assert sorted(row.doc_id for row in kept.collect()) == [5, 6, 7]
    assert benchmark_leaks.benchmark_leaks(documents, items.limit(0)).count() == 0


def test_short_items_inside_documents(spark):
    rows = [(1, "Quiz: what is the capital of France? Paris."), (2, "somewhat is the capital of France"), (3, "请问法国的首都是哪里？谢谢")]
    rows += [(10 + i, f"number {i} says yes to all") for i in range(20)] + [(40, "Yes!")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "法国的首都是哪里"), (3, "yes")], "item_id long, text string")
    found = {tuple(row) for row in benchmark_leaks.benchmark_leaks(documents, items).collect()}
    assert found == {(1, 1, 0), (3, 2, 0), (40, 3, 0)} | {(10 + i, 3, 0) for i in range(20)}
    assert [row.doc_id for row in benchmark_leaks.without_leaks(documents, items).collect()] == [2]
    # The caller may take "yes" for a common word, which then only counts if it is the whole text.
    found = {tuple(row) for row in benchmark_leaks.benchmark_leaks(documents, items, most_holders=20).collect()}
    assert found == {(1, 1, 0), (3, 2, 0), (40, 3, 0)}
    assert benchmark_leaks.without_leaks(documents, items, most_holders=20).count() == 21


def test_languages(spark):
    rng = random.Random(2)
    words = {"aa": "kato mira solu tane".split(), "bb": "schwer brecht knopf pfund".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=40)), lang) for i, lang in enumerate(["aa", "bb"] * 150)]
    rows += [(900, None, "aa"), (901, "12 34 !?", "aa"), (902, "", None), (903, "kato " * 5000, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {row.doc_id: row for row in language.predict_languages(table).collect()}
    held_out = [row for row in rows[:300] if found[row[0]].held_out]
    assert len(held_out) > 30
    assert sum(found[i].lang_pred == lang for i, _, lang in held_out) >= 0.95 * len(held_out)
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert all(0 <= row.score <= 1 for row in found.values())
    assert language.in_known_language(table).where("doc_id IN (900, 901, 902)").count() == 0
    assert language.predict_languages(table.limit(0)).count() == 0


def test_texts_without_any_language_label_stay(spark):
    rows = [(1, "some words", None), (2, "12 34 !?", None), (3, None, None), (4, "слово", None), (5, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(row.doc_id for row in language.in_known_language(table).collect()) == [1, 4]


def test_languages_of_few_texts_with_many_copies(spark):
    # Every language has one text in thousands of copies, and is still learned.
    words = ["kato mira solu tane", "schwer brecht knopf pfund", "ouvrir chaque fenetre", "zxq wvy qqx"]
    texts = spark.createDataFrame([(f"l{i}", f"{text} " * 9) for i, text in enumerate(words)], "lang string, text string")
    copies = texts.crossJoin(spark.range(5000).withColumnRenamed("id", "doc_id"))
    found = copies.select("lang", language.language_of(copies["text"], language.fit_language_model(copies))["lang_pred"].alias("found"))
    assert sorted(map(tuple, found.distinct().collect())) == [(f"l{i}", f"l{i}") for i in range(4)]
    assert language.predict_languages(copies.where("lang = 'l0'")).where("lang_pred = 'l0'").count() == 5000


def test_licences(spark):
    mit, bsd = (text for _, text in licences.KNOWN_LICENCES[:2])
    rows = [
        (1, f"MIT License\n\nCopyright (c) 2020 Someone\n\n{mit.replace(chr(10), ' ')}"),
        (2, f"(c) 2019 Someone\n{bsd.lower().replace('copyright holder', 'copyright\nowner')}"),
        (3, "words\nreleased under the MIT Licence\nmore"), (4, mit + " more"), (5, None), (6, ""), (6, "..."),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, r.licence, tuple(r.notices)) for r in licences.document_licences(table).collect())
    assert found == [
        (1, "MIT", ("MIT",)), (2, "BSD-2-Clause", ()), (3, None, ("MIT",)), (4, None, ()), (5, None, ()), (6, None, ()), (6, None, ()),
    ]


def test_whole_licences_and_their_notices(spark):
    folder = resources.files("tablekit.llm.licence_texts")
    texts = {file.name[:-4]: file.read_text() for file in folder.iterdir() if file.name.endswith(".txt")}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= set(texts)
    rows = [(name.split("_")[0], text) for name, text in texts.items()]
    gpl, apache = texts["GPL-2.0-only"], texts["Apache-2.0"]
    notice = """This program is free software; you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation; {} of the License{}.
        This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
        the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public
        License for more details. You should have received a copy of the GNU General Public License along with
        this program; if not, write to the Free Software Foundation, Inc., 59 Temple Place, Suite 330, Boston,
        MA 02111-1307 USA"""
    rows += [
        ("GPL-2.0-only", gpl[: gpl.index("How to Apply")]),
        ("GPL-2.0-only", gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307")),
        ("Apache-2.0", apache[: apache.index("APPENDIX: How")]),
        ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 Someone")),
        ("GPL-2.0-or-later", notice.format("either version 2", ", or (at your option) any later version")),
        ("GPL-2.0-only", notice.format("version 2", "")),
        ("GPL-2.0-only", "This work is licensed under the GNU General Public License v2."),
        (None, gpl.replace("Preamble", "Preamble and more")),
    ]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {row.doc_id: row.licence for row in licences.document_licences(table).collect()}
    assert [found[i] for i in range(len(rows))] == [licence for licence, _ in rows]


def test_chat_round_trip(spark):
    rng = random.Random(0)
    parts = ["<", "<|im_end|>", "|im_start|>", "\\", "\n", "a", "|im_end|>", "user", ">", "|im_break|>", "<|im_break|>"]
    for _ in range(5000):
        turns = [
            ("".join(rng.choices(parts, k=rng.randint(0, 4))), "".join(rng.choices(parts, k=rng.randint(0, 7))))
            for _ in range(2)
        ]
        assert chat.read_turns("".join(chat.format_turn(*turn) for turn in turns)) == turns
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, 0, "assistant", None), (None, None, None, "x"), (1, 1, "assistant", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.conversation_digests(chat.format_conversations(table)).collect()}
    assert found == {1: (3, 2), 2: (1, 0), None: (1, 0)}


def test_base_spans_equal_the_plain_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def fits(kind, text):
        digits = [int(c) for c in text if c.isdigit()]
        luhn = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return {
            "email": True,
            "ip": all(int(part) <= 255 for part in text.split(".")) if kind == "ip" else True,
            "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    rng = random.Random(3)
    bits = ["1", "0", "25", ".", ".", "@", "a", "_", "-", " ", "+", "(", ")", "4111111111111111", "é", "b.c"]
    for _ in range(10_000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 16)))
        expected = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if fits(k, m[0])]
        assert personal_data.base_spans(text) == sorted(expected, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


def test_personal_data_in_forms_that_no_pattern_finds(spark):
    # Addresses and numbers are invented.
    rng = random.Random(4)
    rows = []
    for i in range(400):
        name, number = rng.choice("ann bob eve joe".split()), rng.randint(1000, 9999)
        own = (f"{name}.{number}@mail{i % 9}.example.com", f"+1 (555) 555-{number}", f"10.0.{i % 250}.7", f"item {number}")[i % 4]
        rows.append((i, f"some words before it {own} and some words after it"))
    rows += [(900, "some words before it ann.1234 (at) mail3.example.com and some words after it"), (901, None), (902, ""), (902, "no data " * 20_000)]
    found = {r.doc_id: r for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(len(found[i].base) == (i % 4 < 3) for i in range(400))
    assert [tuple(span) for span in found[900].spans] == [("email", 21, 52)]
    assert not found[901].spans and not found[902].spans


def test_frequent_forms_that_no_pattern_finds(spark):
    """However often such a form occurs, the network doesn't learn to overlook it. All data is invented."""
    rng = random.Random(6)
    words = "the order of a new house was made by them and sent to our office in town last week".split()

    def row(own):
        return " ".join([*rng.choices(words, k=20), own, *rng.choices(words, k=20)])

    def digits(count):
        return "".join(rng.choices("0123456789", k=count))

    known = [
        (f"mr.{digits(3)}@mail.example.com", f"+{digits(2)} {digits(3)} {digits(3)} {digits(4)}", f"2019-0{i % 9 + 1}-1{i % 10}", f"{digits(3)}.{digits(2)}")[i % 4]
        for i in range(400)
    ]
    other = [(f"bob{digits(2)} (at) host.example.org", f"({digits(3)}) {digits(3)}-{digits(4)}")[i % 2] for i in range(400)]
    rows = [(i, row(own), own) for i, own in enumerate(known + other)]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    added = {r.doc_id: [rows[r.doc_id][1][s.start : s.end] for s in r.spans if s not in r.base] for r in found}
    assert not any(added[i] for i in range(400))
    for part in (0, 1):
        assert sum(added[i] == [rows[i][2]] for i in range(400 + part, 800, 2)) >= 180


def test_national_phone_numbers_of_nine_digits(spark):
    # Numbers are invented.
    rng = random.Random(5)

    def number():
        return f"6{rng.randint(10, 99)} {rng.randint(100, 999)} {rng.randint(100, 999)}"

    rows = [(i, f"some words before it {f'+34 {number()}' if i % 2 else 'item 12'} and some words after it") for i in range(400)]
    rows += [(900 + i, f"some words before it {number()} and some words after it") for i in range(20)]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 900").collect()
    assert sum([tuple(span) for span in row.spans] == [("phone", 21, 32)] for row in found) >= 18
