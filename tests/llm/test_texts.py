"""Language identification, archives, segmentations and packing: held-out accuracy and exact round trips."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from made_up import prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aisle.llm import language, packing, pieces, warc


def test_automaton_holds_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 3, 1, 2, 1]
    table = language.suffix_automaton(text, 4)
    held = {tuple(text[a:b]) for a in range(len(text)) for b in range(a, len(text) + 1)}
    rng = random.Random(1)
    for _ in range(2000):
        word = tuple(rng.choices([1, 2, 3], k=rng.randint(0, 6)))
        state = 0
        for letter in word:
            state = table[state, letter] if state >= 0 else -1
        assert (state >= 0) == (word in held)


def test_languages_of_held_out_texts(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    held_out = F.col("doc_id") % 3 == 0
    found = language.detect(docs.filter(held_out), language.labelled_samples(docs.filter(~held_out)))
    right = found.join(docs, "doc_id").filter("lang is not null and text is not null").select((F.col("lang") == F.col("lang_pred")).cast("int").alias("r"))
    assert right.agg(F.avg("r")).first()[0] > 0.98


def test_copies_do_not_fill_the_labelled_sample(spark, docs):
    texts = [prose(i, 8) for i in range(80)]
    samples = language.labelled_samples(docs(texts * language.SAMPLE_TEXTS))
    learned = samples["en"].split("\n")
    assert len(learned) == len(set(learned)) == language.SAMPLE_TEXTS


def test_texts_without_letters_have_no_language(spark, docs):
    texts = [None, "", "12 !? ½ ² ① Ⅷ", "ka lo mi", "x" * 5000]
    rows = {r["doc_id"]: r for r in language.detect(docs(texts), {"aa": "ka lo mi ter", "bb": "zzz qqq"}).collect()}
    assert [rows[i]["lang_pred"] for i in range(4)] == ["und", "und", "und", "aa"]
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert {r["lang_pred"] for r in language.detect(docs(texts), {}).collect()} == {"und"}


def test_archives_give_back_every_page(spark, tmp_path):
    rows = [(i, f"https://a.test/{i}?q=é\n", prose(i % 40, 200).encode()) for i in range(300)]
    rows += [(900, None, None), (901, "", b""), (902, "x", bytes(range(256)) * 9), (903, "x", prose(0, 200).encode())]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, payload binary").repartition(3), str(tmp_path / "w"))
    got = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(got) == len(rows)
    first = {}
    for page, _, payload in rows:
        payload = payload or b""
        original = first.setdefault(payload, page)
        row = got[page]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), warc.digest(payload))
        assert row["refers_to"] == (None if original == page else original)
        assert (row["record_type"], row["payload"]) == (("response", payload) if original == page else ("revisit", None))


def test_archives_are_bounded(spark, tmp_path):
    rng = random.Random(3)
    sizes = [10, 3000, 90_000] * 40 + [400_000, 0, 400_000]
    rows = [(i, "u", rng.randbytes(size)) for i, size in enumerate(sizes)]
    path = tmp_path / "w"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, payload binary").coalesce(1), str(path), archive_bytes=1 << 20)
    archives = [f.stat().st_size for f in path.glob("part-*")]
    assert len(archives) >= 4 and max(archives) < (1 << 20) + 450_000
    got = {r["page_id"]: r["payload"] for r in warc.read_archives(spark, str(path)).collect()}
    assert got == {i: payload for i, _, payload in rows}


def test_archives_end_at_their_last_line():
    rng = random.Random(4)
    items = [warc.record(i, "u", rng.randbytes(rng.choice([5, 900, 6000])), None, False, "2026-01-01T00:00:00Z") for i in range(300)]
    for archive_bytes in (1, 20_000, 100_000, 1 << 30):
        lines = list(warc.archive_lines(items, archive_bytes, lines=8))
        read = []
        for k in range(0, len(lines), 8):
            read += [row[0] for row in warc.records(warc.SEPARATOR.encode("latin-1").join(lines[k : k + 8]))]
        assert read == list(range(300))
    assert len(list(warc.archive_lines([]))) == 1


def test_damaged_records_are_refused():
    whole = warc.record(1, "u", b"payload", None, False, "2026-01-01T00:00:00Z")
    assert warc.parse(whole)[4] == 7
    # Deliberately damaged.
    for data in (whole[:-1], whole.replace(b"payload\r", b"qayload\r"), whole.replace(b"WARC/1.1", b"WORC/1.1")):
        with pytest.raises(ValueError):
            warc.parse(data)


def test_segmentations_are_drawn_by_weight(tokenizer_dir):
    model = pieces.Pieces(f"{tokenizer_dir}/{pieces.MODEL_FILE}", 1.0)
    runs = 4000
    first, estimated, odds = Counter(), defaultdict(float), {}
    for seed in range(runs):
        drawn = pieces.sampled("the ab", model, 2, seed)
        first[tuple(drawn[0][0])] += 1
        assert drawn[0][0] != drawn[1][0]
        for ids, log_probability, inclusion in drawn:
            odds[tuple(ids)] = math.exp(log_probability)
            estimated[tuple(ids)] += math.exp(log_probability) / inclusion / runs
    for ids, n in first.most_common(2):
        assert abs(n / runs - odds[ids]) < 0.04 and abs(estimated[ids] - odds[ids]) < 0.04


def test_long_runs_are_one_lattice(tokenizer_dir):
    model = pieces.Pieces(f"{tokenizer_dir}/{pieces.MODEL_FILE}", 1.0)
    run = "thequickbrownfoxandtheothers" * 6
    own = model.processor.encode(run, out_type=str)
    assert "".join(own) == pieces.SPACE + run
    at = 0
    for piece in own:
        word, start = next((w, at - first) for w, first in _placed(pieces._words(run)) if first <= at < first + len(w))
        assert start + len(piece) in [end for end, _, _ in model.places(word)[start][0]]
        at += len(piece)


def _placed(words):
    """Each word with its first place in the text."""
    return [(word, sum(map(len, words[:i]))) for i, word in enumerate(words)]


def test_segmentations_decode_to_their_text(spark, docs, tokenizer_dir):
    path = f"{tokenizer_dir}/{pieces.MODEL_FILE}"
    texts = [None, "", "a", "  two  spaces ", "line\n\ttab é 😀", prose(1, 80), "x" * 500]
    rows = pieces.sample(docs(texts), path, ["doc_id"], k=3).withColumn("back", pieces.decode(F.col("ids"), path)).collect()
    by_doc = defaultdict(list)
    for r in rows:
        assert r["back"] == (texts[r["doc_id"]] or "")
        by_doc[r["doc_id"]].append(tuple(r["ids"]))
    assert {i: len(set(s)) for i, s in by_doc.items()} == {i: len(s) for i, s in by_doc.items()}
    assert len(by_doc[0]) == len(by_doc[1]) == 1 and len(by_doc[5]) == 3
    plain = docs(texts).select("text", pieces.decode(pieces.encode(F.col("text"), path), path).alias("back"))
    assert all(r["back"] == r["text"] for r in plain.collect())


def test_every_document_is_segmented(spark, docs, tmp_path, tokenizer_dir):
    docs([prose(1, 60), None, prose(2, 400)]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = pieces.sampled_documents(spark, str(tmp_path)).collect()
    assert Counter(r["doc_id"] for r in rows) == {0: 3, 1: 1, 2: 3} and all(r["decodes"] for r in rows)


def test_word_tokens_equal_those_of_whole_texts(tokenizer_dir):
    path = f"{tokenizer_dir}/{packing.TOKENIZER_FILE}"
    mine, whole = packing.WordTokenizer(path), Tokenizer.from_file(path)
    rng = random.Random(3)
    signs = "aB.,!é É'st́̌JKΣσςİıK가각 12\n\x1c ǅ😀-_<|>"
    for _ in range(4000):
        text = "".join(rng.choices(signs, k=rng.randint(0, 14)))
        assert np.frombuffer(mine.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    for text in ("ka <|endoftext|> lo", "lo<|startoftext|>ka <|ENDOFTEXT|>", "<|endoftext", "ka<|endoftext|>"):
        assert np.frombuffer(mine.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_every_token_is_packed_once(spark, docs, tokenizer_dir):
    path = f"{tokenizer_dir}/{packing.TOKENIZER_FILE}"
    texts = [None, "", *(prose(i, random.Random(i).randrange(300)) for i in range(80)), prose(9, 3000)]
    rows = packing.pack(docs(texts).repartition(3), path, end_id=2, length=256, most_open=4).collect()
    tokenizer = packing.WordTokenizer(path)
    sequences = defaultdict(dict)
    documents = defaultdict(dict)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        sequences[r["sequence_id"]][r["offset"]] = len(ids)
        documents[r["doc_id"]][r["start"]] = ids
    for i, text in enumerate(texts):
        found = [x for _, ids in sorted(documents[i].items()) for x in ids]
        assert found == np.frombuffer(tokenizer.encode(text or ""), "<u4").tolist() + [2]
    for parts in sequences.values():
        place = 0
        for offset, size in sorted(parts.items()):
            assert offset == place
            place += size
        assert place <= 256 and place & (place - 1) == 0
    assert packing.pack(docs(["a"]).limit(0), path, end_id=2).collect() == []


def test_probabilities_equal_a_full_listing(tokenizer_dir):
    model = pieces.Pieces(f"{tokenizer_dir}/{pieces.MODEL_FILE}", 1.0)
    (word,) = pieces._words("theme")
    places = model.places(word)

    def listed(at):
        if at == len(word):
            return [((), 0.0)]
        return [((*ids, *rest), own + weight) for end, ids, own in places[at][0] for rest, weight in listed(end)]

    every = dict(listed(0))
    total = math.log(sum(map(math.exp, every.values())))
    drawn = pieces.sampled("theme", model, len(every) + 5, seed=1)
    assert {tuple(ids): round(p, 9) for ids, p, _ in drawn} == {ids: round(w - total, 9) for ids, w in every.items()}
    assert all(inclusion == 1 for _, _, inclusion in drawn)


def test_texts_searched_together_share_words_and_are_drawn_as_alone(tokenizer_dir):
    model = pieces.Pieces(f"{tokenizer_dir}/{pieces.MODEL_FILE}", 0.5)
    texts = ["", prose(1, 80), "the ab", prose(1, 80), " é\n😀  a ", "x" * 90, "the ab"]
    seeds = [0, 1, 2, 1, 4, 5, 6]
    lattice, _ = pieces._searched(pa.array(texts), seeds, model, 3)
    words = {word for text in texts for word in pieces._words(text)}
    assert sorted(lattice.lengths) == sorted(map(len, words))
    together = pieces._drawn(pa.array(texts), seeds, model, 3).to_pylist()
    assert all(one["decodes"] for one in together)
    for row, (text, seed) in enumerate(zip(texts, seeds)):
        found = [(r["ids"], r["log_probability"], r["inclusion"]) for r in together if r["row"] == row]
        alone = pieces.sampled(text, model, 3, seed)
        assert [ids for ids, _, _ in found] == [ids for ids, _, _ in alone]
        assert [x for _, *two in found for x in two] == pytest.approx([x for _, *two in alone for x in two])
        assert all(model.processor.decode(ids) == text for ids, _, _ in found)


def test_samples_are_drawn_one_after_the_other_without_putting_back(tokenizer_dir):
    model = pieces.Pieces(f"{tokenizer_dir}/{pieces.MODEL_FILE}", 0.3)
    odds = {tuple(ids): math.exp(log) for ids, log, _ in pieces.sampled("the", model, 99, 1)}
    runs = 20_000
    drawn = pieces._drawn(pa.array(["the"] * runs), list(range(runs)), model, 2).to_pylist()
    pairs = Counter((tuple(a["ids"]), tuple(b["ids"])) for a, b in zip(drawn[::2], drawn[1::2]))
    assert len(odds) > 3 and sum(odds.values()) == pytest.approx(1)
    for a, b in itertools.permutations(odds, 2):
        assert abs(pairs[a, b] / runs - odds[a] * odds[b] / (1 - odds[a])) < 0.015
