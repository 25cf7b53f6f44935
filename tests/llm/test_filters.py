"""Quality rules, personal data and licence scans against plain Python on small texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from made_up import prose

from aisle.llm import licenses, personal, quality

ODD = [None, "", " \n\t ", "one", "a b c d e " * 30, "\n".join(["same line here"] * 5), "# $$ <b>|&%*", "x" * 50_000, "é　ü \x1c ö"]


def _measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures(spark, docs):
    texts = [*ODD, *(prose(i, 20 * i) for i in range(8)), prose(1, 40) + " " + prose(1, 40)]
    got = {r["doc_id"]: r for r in quality.judge(docs(texts)).collect()}
    for i, text in enumerate(texts):
        row = got[i]
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == _measures(text)
        assert row["base_failed"] == (row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"])


def test_hosts_are_judged_by_shrunk_rates(spark, docs):
    good = docs([prose(i, 30) for i in range(60)], range(60), "good.test")
    bad = docs(["too short"] * 80 + [prose(99, 30)], range(100, 181), "bad.test")
    new = docs(["too short", prose(98, 30)], [200, 201], "new.test")
    unknown = docs([prose(97, 30)], [300], None)
    kept = {r["doc_id"] for r in quality.keep_good(good.union(bad).union(new).union(unknown)).collect()}
    assert kept == {*range(60), 201, 300}


def test_symbols_and_repeated_lines_reject_a_text(spark, docs):
    lines = [prose(i, 3) for i in range(8)]
    texts = [prose(1, 30), prose(2, 30) + " #$%" * 12, "\n".join(["ka lo", *lines[:2], "ka lo", "ka lo", "ka lo", "ka lo"])]
    rows = {r["doc_id"]: r for r in quality.judge(docs(texts), quality.QualityRules(max_repeated_percent=100)).collect()}
    assert not any(r["base_failed"] for r in rows.values())
    assert [rows[i]["kept"] for i in range(3)] == [True, False, False]


def test_a_host_unlike_all_others_is_rejected(spark, docs):
    def host(number, failing, size=50):
        texts = ["too short"] * failing + [prose(size * number + i, 20) for i in range(size - failing)]
        return docs(texts, range(size * number, size * (number + 1)), f"h{number}.test")

    table = host(0, 30)
    for number in range(1, 10):
        table = table.union(host(number, 2 + number % 4))
    kept = {r["doc_id"] // 50 for r in quality.keep_good(table).collect()}
    assert kept == set(range(1, 10))


def test_kept_rows_keep_their_columns(spark, docs):
    table = docs([prose(1, 30), None, prose(1, 30)], [1, 2, 1])
    out = quality.keep_good(table)
    assert out.columns == table.columns and [r["doc_id"] for r in out.collect()] == [1, 1]
    assert quality.keep_good(table.limit(0)).collect() == []


# Made-up addresses and numbers; the card and account numbers have right check digits.
PRIVATE = [
    ("write to a.b@c.test or x@y", ["email:9:19"]),
    ("é 10.0.0.1 and 10.0.0.256", ["ip:2:10"]),
    ("4111 1111 1111 1111 and 4111 1111 1111 1112", ["card:0:19"]),
    ("+1 (988) 555-2485.", ["phone:0:17"]),
    ("DE89 3704 0044 0532 0130 00", ["iban:0:27"]),
    ("DE88 3704 0044 0532 0130 00", []),
    ("call 555-123-4567", ["local_phone:5:17"]),
    ("part 555-123-4567", []),
    (None, []),
    ("", []),
    ("a@b.c_d@e.f", ["email:0:5", "email:5:11"]),
    ("ES91 2100 0418 4502 0005 1332 BIC CAIXESBB", ["iban:0:29"]),
    ("AT61 1904 3002 3457 3201 100 EUR", ["iban:0:24"]),
    ("BE68539007547034 DE89370400440532013000 OK", ["iban:0:16", "iban:17:39"]),
]


def test_personal_data_is_found_and_masked(spark, docs):
    table = docs([t for t, _ in PRIVATE])
    for row in personal.find(table).collect():
        assert [f"{s['kind']}:{s['start']}:{s['end']}" for s in row["spans"]] == PRIVATE[row["doc_id"]][1]
    masked = {r["doc_id"]: r["text"] for r in personal.mask(table).collect()}
    assert masked[0] == "write to [EMAIL] or x@y" and masked[8] is None and masked[5] == PRIVATE[5][0]
    assert masked[11] == "[IBAN] BIC CAIXESBB"
    assert personal.mask(table).columns == table.columns
    assert all(not r["spans"] for r in personal.find(personal.mask(table)).collect())


def test_long_runs_take_linear_time(spark, docs):
    texts = ["a" * 300_000 + "@", "1" * 300_000, "+1" + " " * 300_000, "1." * 100_000]
    assert [len(r["spans"]) for r in personal.find(docs(texts)).collect()][:3] == [0, 0, 0]


def _plain_scan(text):
    """Licences of a text by comparing every template with every run of its length and a half more."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    matches = []
    for name, texts in licenses.TEMPLATES.items():
        for template in texts:
            sought = re.findall(r"[^\W_]+", template.lower())
            n = min(len(sought), 5)
            shingles = {tuple(sought[i : i + n]) for i in range(len(sought) - n + 1)}
            for first in range(max(len(words) - len(sought), 0) + 1):
                held = [i for i in range(first, min(first + len(sought), len(words)) - n + 1) if tuple(words[i : i + n]) in shingles]
                share = len({tuple(words[i : i + n]) for i in held}) / len(shingles)
                if share >= 0.8:
                    matches.append((share, len(sought), name, {i + k for i in held for k in range(n)}))
    best = {}
    for share, size, name, covered in matches:
        for word in covered:
            best[word] = max(best.get(word, (0,)), (share, size, name))
    return {name for _, _, name, covered in matches if 2 * sum(best[w][2] == name for w in covered) >= len(covered)}


def _found(table):
    found = {}
    for row in licenses.scan(table).collect():
        found.setdefault(row["doc_id"], set()).add(row["license"])
    return found


def test_every_template_gives_its_licence_alone(spark, docs):
    sought = [(name, text) for name, texts in licenses.TEMPLATES.items() for text in texts]
    texts = [f"{prose(i, i % 40)} {text.upper() if i % 2 else text} {prose(i + 50, 9)}" for i, (_, text) in enumerate(sought)]
    found = _found(docs(texts))
    assert {i: {name} for i, (name, _) in enumerate(sought)} == found


def test_licences_equal_a_comparison_with_every_template(spark, docs):
    rng = random.Random(5)
    templates = [text for texts in licenses.TEMPLATES.values() for text in texts]
    texts = []
    for i in range(60):
        parts = [rng.choice([prose(i, 12), rng.choice(templates), rng.choice(templates[:12])]) for _ in range(4)]
        words = " ".join(parts).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    found = _found(docs([*texts, None, "", "license"]))
    assert {i: found.get(i, set()) for i in range(len(texts))} == {i: _plain_scan(t) for i, t in enumerate(texts)}
    assert not {60, 61, 62} & set(found)


def test_notices_with_changes(spark, docs):
    words = licenses.TEMPLATES["MIT"][0].split()
    few, many = [*words], [*words]
    few[30] = "changed"
    many[5::6] = ["changed"] * len(many[5::6])
    notice = licenses.TEMPLATES["GPL-2.0"][0]
    library = notice.replace("program", "library")
    got = licenses.scan(docs([" ".join(few), " ".join(many), library, f"{notice} {licenses.TEMPLATES['AGPL-3.0'][0]}"])).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(0, "MIT"), (2, "GPL-2.0"), (3, "AGPL-3.0"), (3, "GPL-2.0")]
    assert all(0.8 <= r["containment"] < 1 for r in got if r["doc_id"] == 0)


# Made-up texts that name a licence, as their authors might.
NAMED = {
    "Licensed under the MIT License": {"MIT"},
    "Text: CC BY 4.0": {"CC-BY-4.0"},
    "shared as CC BY-SA 4.0, see there": {"CC-BY-SA-4.0"},
    "(c) A. Nobody. All rights reserved.": {"All rights reserved"},
    "GNU AFFERO GENERAL PUBLIC LICENSE\n Version 3, 19 November 2007": {"AGPL-3.0"},
    "under the GNU Lesser General Public License v2.1": {"LGPL-2.1"},
    "subject to the terms of the Mozilla Public License, v. 2.0.": {"MPL-2.0"},
    "CC0 1.0 Universal": {"CC0-1.0"},
    "ISC License": {"ISC"},
    "BSD 3-Clause": {"BSD-3-Clause"},
    "CC BY-SA 3.0": {"CC-BY-SA-3.0"},
    "New BSD License, not the BSD License": {"BSD", "BSD-3-Clause"},
    "all rights are reserved by the MIT": set(),
}


def test_licences_are_found_by_name(spark, docs):
    texts = list(NAMED)
    found = {text: set() for text in texts}
    for row in licenses.scan(docs([f"ka lo {text}" for text in texts])).collect():
        found[texts[row["doc_id"]]].add(row["license"])
    assert found == NAMED


def test_spans_and_masks_of_long_texts(spark, docs):
    rng = random.Random(4)
    # Made up for the test.
    parts = ["a.b@c.test", "10.0.0.1", "+420 123 456 789", "call 555 123 4567", "4111 1111 1111 1111", "é😀", "ka lo", "1.2.3.4@x.test"]
    texts = [" ".join(rng.choices(parts, k=rng.choice([1, 5, 40, 900]))) for _ in range(30)]
    texts += [" ".join(["10.0.0.1"] * 40_000), "9" * 5000 + " a@b.test"]
    table = docs(texts)
    masked = {r["doc_id"]: r["text"] for r in personal.mask(table).collect()}
    for row in personal.find(table).collect():
        text, out, at = texts[row["doc_id"]], [], 0
        for span in row["spans"]:
            found = text[span["start"] : span["end"]]
            assert ("@" in found) == (span["kind"] == "email") and found.strip() == found and found
            if span["start"] >= at:
                out += [text[at : span["start"]], f"[{span['kind'].upper()}]"]
            at = max(at, span["end"])
        assert masked[row["doc_id"]] == "".join(out) + text[at:]
        ips = [m for m in re.finditer(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", text) if all(int(x) < 256 for x in m[0].split("."))]
        assert [(m.start(), m.end()) for m in ips] == [(s["start"], s["end"]) for s in row["spans"] if s["kind"] == "ip"]
