"""Corpus operators against plain versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitalwash.llm import corpus, embeddings, packing, pii, quality, repeats, sampling, simhash, tokencounts, tokenfiles, warc
from vitalwash.llm.tokens import TextEncoder, text_slices, tokenizer_file

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Invented texts: copies, near copies, a shared passage, odd and empty rows."""
    rng = random.Random(7)
    base, passage = sentence(rng, 120), sentence(rng, 20)
    rows = [(i, sentence(rng, rng.randint(1, 80))) for i in range(20)]
    rows += [(20 + i, base) for i in range(5)] + [(30, base + " end"), (31, None), (32, ""), (33, " \n\t ")]
    rows += [(40 + i, f"{sentence(rng, 9)}\n{passage}\n{sentence(rng, 9)}") for i in range(4)]
    rows += [(50, "é漢\U0001F600" * 40), (51, "aaaa" * 5000), (None, base), (52, "x y x y x y x y\nline\nline\n"), (53, "#a $b !")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns with clashing names ride along.
    return spark.createDataFrame([(i, t, "en", 0) for i, t in texts], "doc_id long, text string, lang string, `start` int")


def test_simhash_groups_equal_brute_force(docs, texts):
    found = simhash.simhash_groups(docs).collect()
    prints = [simhash.fingerprint(t) & (1 << 64) - 1 for _, t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    ids = [i for i, _ in texts]
    want = {(ids[k], f"{prints[k]:016x}", min(i for i, r in zip(ids, root) if r == root[k] and i is not None)) for k in range(len(ids))}
    assert {tuple(r) for r in found} == want and len(found) == len(texts)


def test_divided_buckets_lose_no_link(spark):
    rng = random.Random(1)
    fps = {rng.getrandbits(63) for _ in range(40)}
    for f in list(fps):
        fps |= {f ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(20)}
    fps = sorted(fps)
    found = simhash.fingerprint_links(spark.createDataFrame([(f,) for f in fps], "fp long"), most=3).collect()
    assert all((a ^ b).bit_count() <= 4 for a, b in found)

    def groups(links):
        root = {f: f for f in fps}

        def top(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in links:
            root[top(a)] = top(b)
        return {frozenset(g for g in fps if top(g) == top(f)) for f in fps}
    assert groups(found) == groups((a, b) for a in fps for b in fps if (a ^ b).bit_count() <= 4)


def test_vectors_in_many_cells_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 8))
    x = np.concatenate([x, x + rng.normal(size=x.shape) * 0.15, x[:10]]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [])]
    found = {r.vec_id: r for r in embeddings.similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), block=16).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    assert [found[i].n_links for i in range(len(x))] == (near.sum(1) - 1).tolist()
    root = np.arange(len(x))
    for _ in root:
        root = np.array([root[n].min() for n in near])
    assert [found[i].component_id for i in range(len(x))] == root.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 904))
    assert embeddings.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_signals_equal_plain_counts(docs, texts):
    found = {r.doc_id: r for r in quality.text_signals(docs.where("doc_id is not null")).collect()}
    for i, t in texts:
        if i is None:
            continue
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if x.strip(" \t\n\v\f\r")]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))


def test_cutoffs_are_proven_or_absent(spark):
    rows = [(i, "en" if i % 2 else None, 1 if i % 10 else 0) for i in range(20000)]
    signals = (spark.createDataFrame(rows, "doc_id long, lang string, quality int")
               .selectExpr("*", "100L n_words", "100L word_chars", "if(quality = 0, 50L, doc_id % 3) n_symbols", "0L n_capitals",
                           "5L n_lines", "0L n_dup_lines", "0L n_repeat_words", "false base_failed"))
    cutoffs = quality.learned_cutoffs(signals.drop("quality"), signals.select("doc_id", "quality"))
    kept = quality.judge(signals, cutoffs).groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    assert dict(map(tuple, kept)) == {0: 0.0, 1: 1.0}
    few = quality.learned_cutoffs(signals.limit(50), signals.select("doc_id", "quality"))
    assert few.count() == 0


def test_rules_reach_strata_with_few_labels(spark):
    # Made-up signals: the bad texts have many symbols, a few good ones repeat lines.
    rows = [(1000 * k + i, lang, int(i >= 230), 1 if i < 230 else 8 + i % 20, int(i % 100 == 0))
            for k, lang in enumerate(["de", "en", "es", None]) for i in range(260)]
    signals = (spark.createDataFrame(rows, "doc_id long, lang string, bad int, n_symbols long, n_dup_lines long")
               .selectExpr("*", "1 - bad quality", "100L n_words", "100L word_chars", "2L n_capitals", "3L n_lines",
                           "0L n_repeat_words", "false base_failed"))
    cutoffs = quality.learned_cutoffs(signals.drop("quality"), signals.select("doc_id", "quality"))
    kept = quality.judge(signals, cutoffs).groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    assert dict(map(tuple, kept)) == {0: 0.0, 1: 1.0}
    fewer = signals.where("doc_id % 1000 >= 20")  # 210 good texts prove nothing
    assert quality.learned_cutoffs(fewer.drop("quality"), fewer.select("doc_id", "quality")).count() == 0


def test_encoder_equals_the_tokenizer(texts):
    path, rng = tokenizer_file("byte_bpe_50k.json"), random.Random(2)
    odd = ["".join(rng.choice(" \n\t ab.'sé漢\xa0\x1c\r!_<|endoftext|>") for _ in range(30)) for _ in range(500)]
    some = [t or "" for _, t in texts] + odd
    plain, spans = TextEncoder(path), TextEncoder(path, offsets=True)
    for t, ids, (same, offsets) in zip(some, plain.encode(some), spans.encode(some)):
        want = plain.tokenizer.encode(t, add_special_tokens=False)
        assert np.frombuffer(ids, "<u4").tolist() == same.tolist() == want.ids
        assert [tuple(x) for x in offsets.tolist()] == want.offsets


def test_words_of_letters_go_straight_to_the_model():
    encoder, rng = TextEncoder(tokenizer_file("byte_bpe_50k.json")), random.Random(5)
    words = ["".join(rng.choice("abcdefghéßñŁ") for _ in range(9)) + rng.choice(["", "", ".", "\nAb"]) for _ in range(300)]
    some, tokenizer, seen = [" " + " ".join(words[i:i + 100]) for i in range(0, 300, 50)], encoder.known.tokenizer, []

    class Watched:
        def encode(self, text, **options):
            seen.append(text)
            return tokenizer.encode(text, **options)

    encoder.known.tokenizer = Watched()
    for t, ids in zip(some, encoder.encode(some)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(t, add_special_tokens=False).ids
    assert sorted(seen) == ["", "."]


def test_slices_of_texts_hold_every_row():
    batch = pa.RecordBatch.from_pydict({"id": range(7), "text": ["ab", None, "c" * 9, "", "d", "e" * 3, "f" * 5]})
    assert [s.column(0).to_pylist() for s in text_slices(batch, size=4)] == [[0, 1], [2], [3, 4, 5], [6]]


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenfiles.write_token_files(docs, str(tmp_path / "ids"), path, shard=500)
    found = tokenfiles.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    encoder, at = TextEncoder(path), 0
    for r, (i, t) in zip(found, sorted(texts, key=lambda x: (x[0] is not None, x[0]))):
        want = encoder.encode([t or ""])[0] + b"\2\0\0\0"
        assert (r.doc_id, r.start, r.ids) == (i, at, want)
        at += len(want) // 4
    ids = np.random.default_rng(0).integers(0, 99, 2000).astype("<u4")
    matrix = tokenfiles.WaveletMatrix.build(ids)
    assert [matrix[i] for i in range(0, 2000, 41)] == ids[::41].tolist()
    assert matrix.count(7, 900) == (ids[:900] == 7).sum() and matrix.find(7, 5) == np.flatnonzero(ids == 7)[5]


def test_packed_pieces_fill_sequences(docs, texts):
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), length=64)
    rows = packing.pack_pieces(pieces, length=64).orderBy("sequence_id", "offset").collect()
    fill: dict = {}
    for r in rows:
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 64 and len(fill) <= 1.05 * sum(fill.values()) / 64 + 1


def test_pieces_hold_the_tokens_of_their_document(spark):
    """Against the tokenizer itself; only documents of over one sequence are cut."""
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = ["short", "", None, "one two three " * 40, "漢字 and\n\n more " * 9, " word" * 15, " word" * 31]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = packing.pack_pieces(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), length=16), length=16)
    rows, whole = packed.orderBy("doc_id", "piece").collect(), {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        own = [r for r in rows if r.doc_id == i]
        assert [r.piece for r in own] == list(range(-(-len(ids) // 64))) and all(r.length == 16 for r in own[1:])
        for r in own:
            part = ids[4 * r.start:4 * (r.start + r.length)]
            assert r.ids == part == whole[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)]
        assert b"".join(r.ids for r in own) == ids
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)


def test_section_counts_add_up(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    for rule in ("first", "last"):
        rows = tokencounts.section_tokens(docs.where("doc_id = 52"), path, rule=rule).collect()
        assert sum(r.n_tokens for r in rows) == len(TextEncoder(path).encode(["x y x y x y x y\nline\nline\n"])[0]) // 4


def test_archive_keeps_payloads_and_survives_damage(spark, tmp_path):
    html = [(1, "u/1", "<p>a</p>" * 50), (2, None, "<p>a</p>" * 50), (3, "u 3\r\nx", None), (4, "u", ""), (5, "u", "WARC/1.1\r\n é")]
    pages = spark.createDataFrame(html, "page_id long, url string, html string").coalesce(1)
    files = warc.write_warc(pages, str(tmp_path))
    rows = warc.read_warc(files).collect()
    kinds = {r.header["warc-record-id"]: r.header["warc-type"] for r in rows}
    assert kinds["<urn:page:1>"] == "response" and kinds["<urn:page:2>"] == "revisit" and kinds["<urn:page:4>"] == "revisit"
    whole = b"".join(warc.zlib.compress(warc.warc_record(i, u, (t or "").encode(), None, "2024-01-01T00:00:00Z"), wbits=31) for i, u, t in html)
    damaged = bytearray(whole)
    damaged[60:70] = b"\0" * 10  # made-up damage inside the first record
    (tmp_path / "bad.warc.gz").write_bytes(bytes(damaged) + b"WARC/1.1\r\nbroken")
    rows = warc.read_warc(spark.createDataFrame([(str(tmp_path / "bad.warc.gz"),)], "file string")).orderBy("start").collect()
    assert [bool(r.error) for r in rows] == [True, False, False, False, False, True]
    assert all(a.end == b.start for a, b in zip(rows, rows[1:]))


def test_repeats_equal_brute_force(docs, texts):
    seen: dict = {}
    order = sorted(texts, key=lambda x: (x[0] is None, x[0]))
    for i, t in order:
        raw = (t or "").encode()
        for k in range(len(raw) - 49):
            seen.setdefault(raw[k:k + 50], i)
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, t in order:
        raw = (t or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 49):
            gone[k:k + 50] |= seen[raw[k:k + 50]] != i
        assert bytes(found[i].kept) == np.frombuffer(raw, np.uint8)[~gone].tobytes()
        assert found[i].n_removed == gone.sum()


def test_personal_data_by_format_and_label(spark):
    # Made-up contacts and credentials.
    rows = [(i, f'note password = "pw{i}x{hashlib.md5(str(i).encode()).hexdigest()}" end') for i in range(30)]
    rows += [(100, "password: hunter22 or a@b.org, 10.0.0.256 and 10.0.0.1"), (101, None), (102, "call +1 (555) 010-2030, 4539 5787 6362 1486")]
    found = {r.doc_id: r for r in pii.redact(pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert found[3].text == 'note password = "[SECRET]" end'
    assert found[100].text == "password: [SECRET] or [EMAIL], 10.0.0.256 and [IP]"
    assert found[101].text is None and "555" not in found[102].text


def redacted(spark, texts: list[str]) -> list[str]:
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in pii.redact(pii.personal_data(rows)).orderBy("doc_id").collect()]


def test_secrets_are_found_under_their_own_label(spark):
    # Made-up credentials.
    shapes = ['Config: token = "{}" end', "Authorization: Bearer {} end", "see https://host/x?token={}&page=2 end", '{{"token": "{}"}}']
    secrets = [hashlib.sha512(str(i).encode()).hexdigest() * 3 for i in range(40)]
    found = redacted(spark, [shapes[i % 4].format(s) for i, s in enumerate(secrets)])
    assert found == [shapes[i % 4].format("[SECRET]") for i in range(40)]


def test_secrets_under_rare_and_mixed_labels_are_found(spark):
    # Made-up credentials.
    secret = hashlib.md5(b"x").hexdigest()
    assert redacted(spark, [f"key: {secret}", *(f"key: plain{i}" for i in range(9))]) == [
        "key: [SECRET]", *(f"key: plain{i}" for i in range(9))]


def test_secret_around_a_card_number_goes_whole(spark):
    # A made-up token; its digits pass the card check.
    assert redacted(spark, ["token = abcdef4539578763621486abcdef end"]) == ["token = [SECRET] end"]


def test_segmentations_are_distinct_and_decode():
    lattices = sampling.Lattices(tokenizer_file("piece_bpe_32k.model"))
    texts = ["▁the▁answer", "", "▁漢\U0001F600▁▁x", "a"]
    rows = list(sampling.sample_texts(lattices, texts, list("abcd"), 4))
    assert len({(i, ids.tobytes()) for i, _, ids, *_ in rows}) == len(rows)
    for i, _, ids, log_prob, score, inclusion in rows:
        assert "".join(lattices.model.id_to_piece(int(k)) for k in ids) == texts[i] or i == 2
        assert 0 < inclusion <= 1 and log_prob <= 1e-9
    assert zlib.crc32(rows[0][2].tobytes()) == zlib.crc32(next(iter(sampling.sample_texts(lattices, texts, list("abcd"), 4)))[2].tobytes())


def test_sampled_documents_decode_to_their_text(spark, tmp_path):
    # Made-up texts with odd spaces, signs without a piece, and none at all.
    texts = ["the answer is  here", "  two\n\nlines\t ", "", None, "漢\U0001F600 \x00 ▁ x\u0301", "a", " ", "word " * 3000, "x" * 5000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows.union(rows).write.parquet(str(tmp_path / "documents.parquet"))
    model = tokenizer_file("piece_bpe_32k.model")
    found = sampling.decoded(sampling.document_segmentations(spark, str(tmp_path)), model).collect()
    assert {r.decoded for r in found if r.doc_id in (0, 3)} == {"the answer is  here", ""}
    assert {r.doc_id for r in found} == set(range(len(texts))) and all(r.restored for r in found)
    # Repeated rows get the same segmentations, whatever was sampled before them.
    assert len({(r.doc_id, r["rank"], r.ids_crc32, r.score) for r in found}) == len(found) / 2


def test_kept_words_do_not_change_what_is_drawn(monkeypatch):
    model, texts = tokenizer_file("piece_bpe_32k.model"), ["▁the▁answer▁was▁found", "▁漢字▁answer▁again"]
    monkeypatch.setattr(sampling, "KEPT", 20)
    once, used = sampling.Lattices(model), sampling.Lattices(model)
    for earlier in (["▁found▁other▁words"], ["▁answer"], ["▁a▁long▁list▁of▁more▁words▁than▁are▁kept"]):
        list(sampling.sample_texts(used, earlier, [0], 2))
        plain, again = ([(i, rank, ids.tobytes(), *x) for i, rank, ids, *x in sampling.sample_texts(at, texts, [1, 2], 3)]
                        for at in (once, used))
        assert plain == again


def test_a_word_is_kept_once_whatever_marks_follow():
    lattices = sampling.Lattices(tokenizer_file("piece_bpe_32k.model"))
    words, marks = ["▁answer", "▁found", "▁other", "▁words"], ",.!?"
    list(sampling.sample_texts(lattices, ["".join(w + m for w in words for m in marks)], [0], 2))
    assert len(lattices.number) == len(words) + len(marks)


def test_keys_fix_what_is_drawn():
    lattices = sampling.Lattices(tokenizer_file("piece_bpe_32k.model"))
    rows = sampling.sample_texts(lattices, ["▁the▁answer,▁found.\nNot▁lost!", "▁漢\U0001F600▁▁x,▁12:30"], [1, 2], 5)
    assert zlib.crc32(b"".join(ids.tobytes() for _, _, ids, *_ in rows)) == 827874531


def test_stages_keep_columns_and_clean_documents(spark, docs, tmp_path):
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus.keep_good_documents(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and kept.where("doc_id = 20").count() == 1
    one = corpus.keep_one_of_near_duplicates(spark, docs, "")
    assert one.columns == docs.columns and one.where("doc_id between 20 and 30").count() <= 1
    for stage in (corpus.remove_repeated_passages, corpus.redact_personal_data):
        assert stage(spark, one, "").columns == docs.columns
    assert corpus.pack_sequences(spark, docs.limit(0), "").count() == 0


def test_short_and_missing_texts_have_no_repeats(spark):
    rows = spark.createDataFrame([(1, "short"), (2, "short"), (3, ""), (4, None)], "doc_id long, text string")
    assert {(r.n_bytes, r.n_removed) for r in repeats.remove_repeats(rows).collect()} == {(5, 0), (0, 0)}
    assert repeats.remove_repeats(rows.limit(0)).collect() == []


def test_cutting_leaves_other_data_alone(spark):
    # Made-up texts with a replacement character of their own, and columns named like those of the stages.
    passage = "é" * 40
    texts = ["one " + passage + " end", "two � y " + passage + "è end", "three �", None]
    rows = spark.createDataFrame([(i, t, i, "b", 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_bytes int, base string, spans int")
    cut = corpus.remove_repeated_passages(spark, rows, "").orderBy("doc_id").collect()
    assert [r.text for r in cut] == [texts[0], "two � y end", texts[2], None]
    again = corpus.redact_personal_data(spark, rows, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in rows.collect()]
    assert [tuple(r)[2:] for r in cut] == [tuple(r)[2:] for r in rows.collect()]


def test_ordinary_names_are_no_secrets(spark):
    # Made-up names and one made-up credential under labels of odd forms.
    texts = ["We read the covid-19-vaccination-campaign report", "see news/2029/03/07/storm-hits-the-coast-again today",
             "the version release-2029-03-build-17-final works", "image assets/photos/summer-holiday-2028-large here"]
    secret = hashlib.md5(b"y").hexdigest()
    labels = ["key2 = {}", "token =      {}", "a_very_long_name_of_a_label_that_never_seems_to_end: {}", "Bearer     {}"]
    assert redacted(spark, texts * 6 + [x.format(secret) for x in labels]) == texts * 6 + [x.format("[SECRET]") for x in labels]


def test_base_spans_equal_plain_matches(spark):
    # Made-up contacts: format matches alone, in code points.
    text = "é\U0001F600 a@b.org, +1 (555) 010-2030; 10.0.0.1 10.0.0.256, 4539 5787 6362 1486 \U0001F600 x.y@z.co.uk 4539578763621487"
    found = pii.format_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().base
    plain = []
    for kind, pattern in enumerate([r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                                    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split(".")) or kind == 3 and 10 <= len(digits) <= 15
                    or kind == 2 and 14 <= len(digits) <= 19 and luhn % 10 == 0):
                plain.append((m.start(), kind, m.end()))
    assert [tuple(s) for s in found] == sorted(plain) and len(plain) == 5


def test_probability_over_inclusion_adds_up_to_one():
    """Short texts, all segmentations listed: the estimate from a sample is right on average."""
    lattices = sampling.Lattices(tokenizer_file("piece_bpe_32k.model"))
    keys = list(range(6000))
    for text in ("▁answer", "▁the▁a"):
        sums = np.zeros(len(keys))
        for i, _, _, log_prob, _, inclusion in sampling.sample_texts(lattices, [text] * len(keys), keys, 3):
            sums[i] += np.exp(log_prob) / inclusion
        assert abs(sums.mean() - 1) < 4 * sums.std() / len(keys) ** 0.5 + 1e-9


def test_long_record_headers_are_read(tmp_path):
    record = warc.warc_record(1, "u", b"<p>x</p>", None, "2024-01-01T00:00:00Z")
    first, rest = record.split(b"\r\n", 1)
    (tmp_path / "long.warc").write_bytes(first + b"\r\nX-Note: " + b"n" * 200_000 + b"\r\n" + rest + record)
    with warc.pa.OSFile(str(tmp_path / "long.warc")) as file:
        assert [error for *_, error in warc.ArchiveFile(file).records()] == [None, None]
