"""Corpus operators against plain computations, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shoplens.llm import jobs, main_text, similar_texts, storage, token_counts, web_archive
from shoplens.llm.page_blocks import page_blocks
from shoplens.llm.shingles import shingle_sets

WORDS = [f"w{i}" for i in range(60)]
LONG = " ".join(f"x{i}" for i in range(3000))
TEXTS = [
    None, "", "  \n ", "one", "One", " ".join(WORDS), " ".join(WORDS), " ".join([*WORDS[:-1], "new"]),
    " ".join(WORDS[:30]), LONG, LONG + " end", "a  b   c\n \n d", "same line\nsame line\nother", "a b c d e f a b c d e f g h i j k",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


@pytest.fixture(scope="module", params=["rows", "empty"])
def folder(spark, request, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None if i % 5 == 0 else "en", [None, "a", "b"][i % 3], None, "clash") for i, t in enumerate(TEXTS)]
    rows = rows if request.param == "rows" else []
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path, [r[1] or "" for r in rows]


def by_id(df):
    return sorted(df.collect(), key=lambda r: r.doc_id)


def encoded(name, texts, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return [np.array([*e.ids, end], "<u4") for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_token_files_give_back_all_ids(spark, folder):
    ids = encoded("byte_bpe_50k.json", folder[1], 2)
    rows, start = by_id(jobs.token_id_files(spark, folder[0])), 0
    assert len(rows) == len(ids)
    for row, expected in zip(rows, ids):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(expected), zlib.crc32(expected.tobytes()))
        start += len(expected)


def test_packed_pieces_hold_each_id_once(spark, folder):
    ids = encoded("word_bpe_49k.json", folder[1], 1)
    pieces = jobs.packed_sequences(spark, folder[0]).collect()
    seen = Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == seen[p.doc_id]
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
        seen[p.doc_id] += p.length
    assert seen == Counter({i: len(x) for i, x in enumerate(ids)})


def test_exact_copies(spark, folder):
    texts = folder[1]
    for row in by_id(jobs.exact_copies(spark, folder[0])):
        group = [i for i, t in enumerate(texts) if t == texts[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), row.doc_id == max(group))
        assert row.text_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_one_copy_stays_of_rows_with_repeated_or_missing_ids(spark):
    text, near, other = " ".join(WORDS), " ".join([*WORDS[:-1], "new"]), LONG
    rows = [(1, text), (1, text), (None, text), (None, "x"), (None, "x"), (None, near), (7, near + " more"), (7, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    once = jobs.keep_one_copy(spark, docs, "")
    assert Counter(map(tuple, once.collect())) == Counter({rows[0], rows[3], *rows[5:]})
    for given in (docs.where("text <> 'x'"), once.where("text <> 'x'")):
        assert Counter(map(tuple, jobs.keep_one_of_similar(spark, given, "").collect())) == Counter({rows[0], rows[7]})


def test_stored_tables_are_numbered_in_place(spark, scratch):
    rows = [(i % 3, " ".join(WORDS[i % 4 :]), "own", i) for i in range(12)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string, `a.b` int")
    docs.repartition(5).write.parquet(f"{scratch}/a b")
    table = spark.read.parquet(f"{scratch}/a b")
    assert storage.is_plain_read(table) and not storage.is_plain_read(table.where("doc_id > 0")) and not storage.is_plain_read(docs)
    numbers = {r[0] for r in storage.numbered_in_place(table.drop("_row")).select("_row").collect()}
    assert len(numbers) == len(rows)
    once = jobs.keep_one_copy(spark, table, "")
    assert once.inputFiles() and set(once.inputFiles()) <= set(table.inputFiles())
    kept = once.collect()
    assert once.columns == docs.columns and set(map(tuple, kept)) <= set(rows)
    assert sorted((r.doc_id, r.text) for r in kept) == sorted((2, " ".join(WORDS[k:])) for k in range(4))


@pytest.mark.parametrize("part", [similar_texts.PART_MEMBERS, 50])
def test_similar_documents(spark, folder, part, monkeypatch):
    monkeypatch.setattr(similar_texts, "PART_MEMBERS", part)
    sets = []
    for text in folder[1]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    rows = by_id(jobs.similar_documents(spark, folder[0]))
    assert [(r.n_shingles, r.component_id) for r in rows] == [(len(s), r) for s, r in zip(sets, root)]


def test_mixture_and_shards_keep_their_laws(spark, folder):
    mix = jobs.source_mixture(spark, folder[0]).collect()
    assert all(0 <= r.taken <= 3 * r["size"] for r in mix) and len(mix) == len(folder[1])
    targets = {r.source: r.target for r in mix}
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in mix))
    shards = jobs.document_shards(spark, folder[0]).collect()
    slots = {}
    for r in shards:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(shards) == len(folder[1]) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mixture_passes_over_documents_that_do_not_fit(spark, scratch):
    lengths = [10 + i % 40 for i in range(60)] + [2000, 3000, 4000]
    rows = [(100 * s + i, "w " * n, f"s{s}") for s in range(9) for i, n in enumerate(lengths)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    sources = {}
    for r in jobs.source_mixture(spark, scratch).collect():
        sources.setdefault((r.source, r.target), []).append((r.taken // r["size"], r["size"]))
    assert len(sources) == 9
    for (_, target), docs in sources.items():
        missing = target - sum(copies * size for copies, size in docs)
        left = [size for copies, size in docs if copies == min(docs)[0]]
        assert 0 <= missing < min(left)


def test_quality_measures(spark, folder):
    for row in by_id(jobs.document_quality(spark, folder[0])):
        words = re.findall(r"[^\x20\x09-\x0D]+", folder[1][row.doc_id])
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(5)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.kept and row.base_failed)


def test_junk_goes_from_any_source_and_clean_documents_stay(spark):
    # All texts are made up for the test, the junk symbols too.
    clean = " ".join(WORDS)
    text = lambda symbols: clean + " " + "#" * symbols
    junk, some = text(60), text(12)
    rows = [("good", clean)] * 40 + [("good", junk), ("good", some)] + [("bad", junk)] * 40 + [("bad", clean), ("bad", some)]
    rows = [(i, *r) for i, r in enumerate([*rows, (None, junk), (None, clean)])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = {(r.source, r.text) for r in jobs.keep_good(spark, docs, "").collect()}
    # A few symbols are too many only where most documents are full of them.
    assert kept == {("good", clean), ("good", some), ("bad", clean), (None, clean)}


def test_repeated_batches_change_no_totals(spark, scratch):
    rows = lambda *r: spark.createDataFrame(list(r), "source string, lang string, tokenizer string, tokens long")
    store = token_counts.TokenTotals(spark, f"{scratch}/totals")
    old, new = ("a", None, "v1", 10), ("a", None, "v1", 7)
    assert store.commit(1, token_counts.signed(after=rows(old, ("b", "en", "v1", 4))))
    assert not store.commit(1, token_counts.signed(after=rows(old)))
    assert store.commit(2, token_counts.signed(before=rows(old, ("b", "en", "v1", 4)), after=rows(new)))
    assert [tuple(r) for r in store.totals().collect()] == [("a", None, "v1", 1, 7)]


def test_archives_give_back_payloads(spark):
    pages = [(1, "http://a/ b", "<p>é</p>"), (2, None, None), (3, "u", "<p>é</p>"), (4, "u", ""), (5, "u", "x" * 3_000_000)]
    index = web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r.page_id: r for r in web_archive.read_archives(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 3), 2: ("revisit", 4), 3: ("response", None), 4: ("response", None), 5: ("response", None),
    }
    assert bytes(found[3].payload).decode() == "<p>é</p>" and found[1].payload_bytes == 9 and found[5].payload_bytes == 3_000_000


@pytest.mark.parametrize("start", [
    "<html><head><title>t</title><body>",
    "<html><head><title>t</title>",
    "<head><meta charset=utf-8><style>p {}</style><body>",
    "<head></head><body><button>Menu",
    "<body><select><option>one<option>two",
])
def test_parts_left_open_hide_no_blocks(start):
    blocks = page_blocks(f"{start}<article><p>Hello</p><p>there</p></article>")
    assert [b.text for b in blocks] == ["Hello", "there"]
    assert [b.text for b in page_blocks("<head><title>t</title>Hello")] == ["Hello"]


def test_pipeline_keeps_columns_of_any_name_and_packs_what_is_left(spark, scratch):
    text = lambda i: " ".join(f"t{i}n{k}" for k in range(40))
    rows = [(i, text(i // 2), "ab"[i % 2], 7, "mine", f"kept {i}", i) for i in range(20)] + [(20, None, None, 7, "mine", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int, copies string, kept string, _row long")
    given = {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns, name
        assert all(r == given[r.doc_id] for r in out.collect()), name
    for folder, table in ((f"{scratch}/full", docs), (f"{scratch}/empty", docs.limit(0))):
        table.write.parquet(f"{folder}/documents.parquet")
        packed = corpus_pipeline.run(spark, folder).collect()
        assert {p.doc_id for p in packed} <= set(range(1, 20, 2)) and bool(packed) == folder.endswith("full")


def test_main_text_on_layouts_held_out(spark):
    body = "".join(f"<p>Sentence number {i} of the text, long enough to read.</p>" for i in range(8))
    pages = [(i, f"<article><h1>Title {i}</h1>{body}</article>") for i in range(20)] + [(20, None), (21, "")]
    pages = spark.createDataFrame(pages, "page_id long, html string")
    made = [([main_text.features(b) for b in page_blocks(html)], labels) for html, labels in main_text.labelled_pages(pages)]
    model = main_text.train(made[::2])
    right = [a == b for blocks, labels in made[1::2] for a, b in zip(main_text.decode(blocks, *model), labels)]
    assert sum(right) >= 0.97 * len(right)
    texts = {r.page_id: r.main_text for r in main_text.with_main_text(pages, model).collect()}
    assert texts[20] == texts[21] == "" and texts[3].startswith("Title 3 Sentence number 0")


def test_texts_reach_python_in_small_batches(spark, tmp_path):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "bytes"])

    texts = spark.range(0, 9000, 1, 1).select(F.repeat(F.lit("some words "), 200).alias("text"))
    met = storage.stored(texts.mapInArrow(sizes, "n long, bytes long"), str(tmp_path / "sizes")).collect()
    assert sum(r.n for r in met) == 9000
    assert max(r.bytes for r in met) < 1.1 * storage.BATCH_BYTES
    assert spark.conf.get(name) == before


def test_frequent_shingles_are_those_of_four_texts_or_more(spark):
    phrases = {" ".join(f"{c}{i}" for i in range(5)): n for c, n in (("a", 3), ("b", 4), ("c", 7))}
    docs = spark.createDataFrame([(t,) for t, n in phrases.items() for _ in range(n)], "text string").coalesce(1)
    often = np.concatenate(shingle_sets(pa.array([t for t, n in phrases.items() if n >= 4])))
    assert similar_texts._frequent(docs).tolist() == sorted(often.tolist())
    assert similar_texts._frequent(docs.limit(2)).tolist() == []
