"""The corpus operators against plain versions, on rows made up for the tests."""

import base64
import hashlib
import os
import zlib

import numpy as np
import plain
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm import (decontamination, graph, id_coder, id_files, language, neighbours, packing,
                           personal_data, repeats, simhash, web_archive)
from pricelens.session import new_work_dir


def encoded(folder, name, texts):
    tokenizer = Tokenizer.from_file(os.path.join(folder, name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_packing_places_every_id_once(docs, rows, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path, 2, packing.Limits(tokens=256, segments=4, loss_tokens=256)).collect()
    ids = {k: x + [2] for (k, _), x in zip(rows, encoded(tokenizers, "word_bpe_49k.json", [t for _, t in rows]))}
    for k, expected in ids.items():
        own = sorted((p for p in pieces if p["doc_id"] == k), key=lambda p: p["start"])
        assert np.concatenate([np.frombuffer(p["ids"], "<u4") for p in own]).tolist() == expected
        assert all(p["ids_crc32"] == zlib.crc32(p["ids"]) and p["doc_tokens"] == len(expected) for p in own)
    for sequence in {p["sequence_id"] for p in pieces}:
        own = sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"])
        assert len(own) <= 4 and sum(p["length"] for p in own) <= 256
        assert [p["offset"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]


def test_packing_respects_loss_tokens():
    packer = packing.Packer(packing.Limits(tokens=100, segments=50, loss_tokens=30))
    tokens, loss = np.array([60, 40, 90, 10, 25]), np.array([10, 40, 5, 10, 1])
    done = [*packer.pack(tokens, loss), packer.close()]
    placed = np.zeros(5, int)
    for sequence in done:
        bears = 0
        for k, start, length in sequence:
            placed[k] += length
            bears += max(0, start + length - max(start, tokens[k] - loss[k]))
        assert bears <= 30 and sum(p[2] for p in sequence) <= 100
    assert placed.tolist() == tokens.tolist()


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_passages(spark, docs, rows, block_bytes):
    passage = rows[-3][1]
    items = [(1, passage), (10, passage[100:]), (2, "one"), (3, None), (4, "!?"), (5, "Two WORDS"), (6, "not in there at all")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_passages(docs, table, ["doc_id", "spans"], block_bytes=block_bytes).collect()
    got = {r["doc_id"]: (r["_words"], r["_hit"], r["_items"]) for r in found}
    assert got == {k: (n, h, i) for k, n, h, i in plain.passage_hits(rows, items, 13)}


def test_near_duplicates(docs, rows):
    prints = {k: plain.simhash(t) for k, t in rows}
    groups = plain.linked(prints, 2)
    for r in simhash.near_duplicates(docs).collect():
        assert r["fingerprint"] % (1 << 64) == prints[r["doc_id"]] and r["component_id"] == groups[r["doc_id"]]


def test_links_in_crowded_cells(spark):
    rng = np.random.default_rng(3)
    base = int(rng.integers(1 << 62))
    prints = {k: base ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(c)) for k, (a, b, c) in enumerate(rng.integers(0, 62, (150, 3)))}
    prints = {k: v for v, k in {v: k for k, v in prints.items()}.items()}
    points = spark.createDataFrame(list(prints.items()), "id long, fingerprint long")
    found = {r["node"]: r["component"] for r in graph.components(simhash.near_pairs(points)).collect()}
    assert {k: found.get(k, k) for k in prints} == plain.linked(prints, 2)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(99, 98), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in graph.components(links).collect()}
    assert got == {**{k: 0 for k in range(1, 41)}, 99: 98}


def test_repeated_passages(docs, rows):
    marks, texts = plain.repeated_bytes(dict(rows), repeats.WIDTH), dict(rows)
    for r in repeats.without_repeats(docs).collect():
        mark, raw = marks[r["doc_id"]], (texts[r["doc_id"]] or "").encode()
        kept = bytes(b for b, m in zip(raw, mark) if not m)
        assert (r["n_bytes"], r["n_removed"], bytes(r["kept"])) == (len(raw), sum(mark), kept)
        assert r["kept_sha256"] == hashlib.sha256(kept).hexdigest()
        assert r["n_spans"] == sum(m and not (k and mark[k - 1]) for k, m in enumerate(mark))


# Values made up for the test.
PERSONAL = ["ann@mail.example.com, 10.0.0.255 or 10.0.0.256", "card 4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (555) 010-99988 é +12",
            "a.b@c.d_e@f.g@h.i 1.2.3.4.5.6.7.8", "1234567890123456789012345 " * 3, None, "x@" + "y." * 50 + "z 1-2-3-4"]


def test_personal_data(spark):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)) * 2, "doc_id long, text string")
    for r in personal_data.find_personal_data(docs, ["doc_id"]).collect():
        assert [(s["start"], s["kind"], s["end"]) for s in r["_base"]] == plain.personal(PERSONAL[r["doc_id"]])


def test_words_that_reveal_a_value_are_replaced(spark):
    rows = [(k, f"number {k} day {k * 7} Zanzarella wrote from zan@mail.example.com with word{chr(97 + k)} today", 5) for k in range(5)]
    rows += [(k, "today the day wrote number with from", 5) for k in range(5, 60)]
    clean = personal_data.sanitised(spark.createDataFrame(rows, "doc_id long, text string, n_chars int")).collect()
    texts = {r["doc_id"]: r["text"] for r in clean}
    assert texts[1].startswith("number 1 day 7 [TERM] ") and "[EMAIL]" in texts[1] and "zan" not in texts[1].lower()
    assert texts[9] == rows[9][1] and all(r["n_chars"] == len(r["text"]) for r in clean if r["doc_id"] < 5)


def test_revealing_words_are_replaced_wherever_they_stand(spark):
    # Names and addresses made up for the test.
    rows = [(k, f"day {k * 7} Zanzarella wrote from zan@mail.example.com with word{chr(97 + k)} today" + " and so on" * 9
             + ", ZANZARELLA said") for k in range(5)]
    rows += [(5, "today Zanzarella wrote, not Zanzarellas")] + [(k, "today the day wrote and said with from") for k in range(6, 61)]
    clean = personal_data.sanitised(spark.createDataFrame(rows + [rows[5]], "doc_id long, text string")).collect()
    texts = {r["doc_id"]: r["text"] for r in clean}
    assert len(clean) == len(rows) + 1 and texts[5] == "today [TERM] wrote, not Zanzarellas" and texts[9] == rows[9][1]
    assert all(texts[k].count("[TERM]") == 2 and texts[k].endswith(", [TERM] said") for k in range(5))


def test_words_that_reveal_rare_values(spark):
    # Names, addresses and numbers made up for the test.
    rows = ["ask red Quorvex staff: ada.1@quorvex.example.com", "bob-2@quorvex.example.com of Quorvex is in", "Quorvex hired cyd3@quorvex.example.com",
            "please write to zanzarella.7@mail.example.com", "we met Zanzarella", "call Ombrecht on +1 (555) 010-9998 now",
            "reach +1 555 010 9998 for Ombrecht", "a copy by Pellworm at 10.1.2.3 here", "a copy by Pellworm at 10.1.2.3 there"]
    rows += ["ask the red staff to write and call now, or reach us for a copy by mail; please, we met here"] * 60
    clean = personal_data.sanitised(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    texts = {r["doc_id"]: r["text"] for r in clean}
    assert [texts[k] for k in (2, 4, 5, 6)] == ["[TERM] hired [EMAIL]", "we met [TERM]", "call [TERM] on [PHONE] now", "reach [PHONE] for [TERM]"]
    assert "Pellworm" in texts[7] and texts[20] == rows[20]  # copies of one passage are no evidence


def test_languages(spark):
    words = {"en": "the house with water and thing", "de": "das Haus mit Wasser und Ding schön", "fr": "la maison avec de l'eau où été"}
    rng = np.random.default_rng(1)
    rows = [(k, " ".join(rng.permutation(words[lang].split())), lang) for k, lang in enumerate(list(words) * 40)]
    docs = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 !", None)], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.filter(~language.held_out()))
    got = {r["doc_id"]: r for r in language.detect_language(docs, model, ["doc_id"]).collect()}
    assert np.mean([got[k]["_lang"] == lang for k, _, lang in rows]) > 0.95
    assert got[900]["_lang"] == got[901]["_lang"] == "und" and all(0 <= r["_score"] <= 1 for r in got.values())
    assert language.fit_language_model(docs.limit(0)).predict("text") == ("und", 0.0)


def test_web_archives(spark):
    pages = [(1, "http://a/\n", "<p>é</p>" * 400_000), (2, None, "same"), (3, "http://b", "same"), (4, "u", None), (5, "u", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    chunks = web_archive.read_archives(web_archive.write_archives(table, new_work_dir(spark, "test"))).collect()
    last = {int(c["record_id"]): c for c in chunks if c["last"]}
    for k, _, html in pages:
        raw, c = (html or "").encode(), last[k]
        assert c["payload_bytes"] == len(raw) and c["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        if c["record_type"] == "response":
            own = sorted((x for x in chunks if x["record_id"] == str(k)), key=lambda x: x["chunk"])
            assert b"".join(x["data"] for x in own) == raw and all(len(x["data"]) <= web_archive.CHUNK_BYTES for x in own)
    assert {k: c["refers_to"] for k, c in last.items()} == {1: None, 2: None, 3: "2", 4: None, 5: "4"}


def test_id_coder_round_trip_and_checksum():
    for ids in ([], [7], [65_534] * 3000, np.random.default_rng(0).zipf(1.3, 9000) % 50_000):
        ids = np.array(ids, np.uint32)
        digits, used, sums = id_coder.encode_ids(ids)
        assert (id_coder.decode_ids(digits, used, sums, len(ids)) == ids).all()
    digits[5] ^= 1
    with pytest.raises(ValueError):
        id_coder.decode_ids(digits, used, sums, len(ids))


def test_id_files(spark, docs, rows, tokenizers):
    files = id_files.write_id_files(docs, os.path.join(tokenizers, "byte_bpe_50k.json"), 2, new_work_dir(spark, "test"))
    got, start = {r["doc_id"]: r for r in id_files.read_id_files(files).collect()}, 0
    for (k, _), ids in zip(rows, encoded(tokenizers, "byte_bpe_50k.json", [t for _, t in rows])):
        assert np.frombuffer(got[k]["ids"], "<u4").tolist() == ids + [2] and got[k]["start"] == start
        start += len(ids) + 1


def test_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = [(k, v.tolist()) for k, v in enumerate(rng.normal(size=(600, 16)).round(3))]
    vectors += [(600 + k, vectors[0][1]) for k in range(30)] + [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (703, [1.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.filter(F.col("vec_id") % 100 == 0)).collect()
    all_ids, hits = np.array([k for k, _ in vectors[:630]]), 0
    matrix = np.array([v for _, v in vectors[:630]])
    for q in range(0, 601, 100):
        distance = np.sqrt(((matrix - matrix[q]) ** 2).sum(1))
        best = [k for k in np.lexsort((all_ids, distance)) if k != q][:10]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r[0] for r in own] == list(range(1, 11)) and all(abs(s - distance[k]) < 1e-12 for _, k, s in own)
        hits += len({k for _, k, _ in own} & set(best))
        if q in (0, 600):  # repeated vectors: ties go to the smaller id
            assert [k for _, k, _ in own] == best
    assert len(found) == 70 and hits / 70 >= 0.9
