"""Document jobs against plain definitions, on rows made up for the tests.

The rows hold NULLs, empty and long texts, repeated rows and columns with clashing names.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import (
    bpe, decontamination, licenses, lines, near_duplicates, quality, repeats, token_files, toxicity, warc)

SCHEMA = "doc_id long, text string, lang string, lines string, quality string, toxicity string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice("abcdefgh") + pick.choice("aeiou") + str(pick.randrange(40)) for _ in range(n))


PASSAGE = prose("passage", 60)
TEXTS = [None, "", " \n\t ", "One.", prose(1, 90), prose(1, 90), f"{prose(2, 50)}\n{PASSAGE} end", f"{PASSAGE} {prose(3, 2000)}",
         prose(4, 300), prose(4, 300).replace(" ", "  ", 5) + " more", "MIT License, mit license; É\nReleased under the MIT License",
         "x " * 80]
ROWS = [(i, text, "en", "a", "b", "c") for i, text in enumerate(TEXTS)] + [(4, TEXTS[4], "en", "a", "b", "c"), (None, TEXTS[6], None, "a", "b", "c")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def rows(frame):
    return Counter(tuple(r) for r in frame.collect())


def ascii_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_equals_a_search_for_every_window(spark, documents):
    items = [(1, " ".join(PASSAGE.split()[5:30])), (2, "Mit, LICENSE"), (2, None), (3, ""), (None, prose(4, 12))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = ascii_words(text)
        for i in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    expected = Counter()
    for doc_id, text, *_ in ROWS:
        words, hit, found = ascii_words(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids - {None}
        expected[doc_id, len(words), len(hit), tuple(sorted(found))] += 1
    found = decontamination.find_contamination(documents, benchmark)
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in found.collect()) == expected
    assert decontamination.drop_contaminated(documents, benchmark).count() == sum(n for k, n in expected.items() if not k[2])
    assert decontamination.find_contamination(documents, benchmark.limit(0)).where("n_hit > 0").isEmpty()


def test_phrases_are_found_alike_in_blocks(spark, documents):
    from ledgerline.llm.phrases import phrase_places
    phrases = spark.createDataFrame([(w.split(), [w]) for w in ("mit license", "released under", PASSAGE[:20].rsplit(" ", 1)[0])],
                                    "phrase array<string>, items array<string>")
    whole, parts = (phrase_places(documents, phrases, n).where("items is not null").drop("items") for n in (10, 1))
    assert rows(whole) == rows(parts) != Counter()


def test_license_names_and_notices(documents):
    found = {r.doc_id: r for r in licenses.scan_licenses(documents).collect()}
    hit = found[10]
    assert (hit.n_base, hit.first_word, hit.last_word, hit.base_labels, hit.labels, hit.score) == (3, 0, 8, "mit", "mit", 1.0)
    assert (found[0].n_words, found[0].first_word, found[0].labels, found[0].score) == (0, None, "", 0.0)
    assert licenses.scan_licenses(documents).count() == len(ROWS)


def test_wrapped_notices_are_found_and_named(spark):
    cases = [  # made up for the test
        ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy", "mpl"),
        (f"{prose(1, 30)}\n# Redistribution and use in source and binary forms, with or without\n# modification, are permitted", "bsd"),
        ("Released under the BSD License", "bsd"), ("Released\nunder the MIT\nLicense", "mit"),
        (f"released {prose(2, 40)} under the {prose(3, 40)} mit {prose(4, 40)} license", ""),
        ("Licensed under CC BY-SA 4.0", ""), (f"Mozilla {prose(5, 30)} This Source Code Form is subject to the terms of the License, v. 2.0", "")]
    frame = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    assert [r.labels for r in licenses.scan_licenses(frame).orderBy("doc_id").collect()] == [label for _, label in cases]


def test_notices_are_sought_by_their_rarest_words_in_all_texts(spark):
    texts = ["zeta", "yota yota", *(f"{word} {i}" for word in ("alpha", "beta", "gamma") for i in range(3))]
    frame = spark.createDataFrame([(text,) for text in texts], "text string").selectExpr("xxhash64(text) AS text_key", "split(text, ' ') AS words")
    prefixes = licenses.notice_prefixes(spark, frame, [("made up", "", "alpha beta gamma yota zeta")])
    assert sorted(r.prefix_word for r in prefixes.collect()) == ["yota", "zeta"]


def test_repeats_equal_a_count_of_every_window(documents):
    counts = Counter(tuple(w[i:i + 35]) for _, t, *_ in ROWS for w in [(t or "").split()] for i in range(len(w) - 34))
    expected = Counter()
    for doc_id, text, *_ in ROWS:
        words, gone = (text or "").split(), set()
        for i in range(len(words) - 34):
            if counts[tuple(words[i:i + 35])] > 1:
                gone.update(range(i, i + 35))
        expected[doc_id, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)] += 1
    assert rows(repeats.remove_repeats(documents)) == expected
    assert repeats.remove_repeats(documents.limit(0)).isEmpty()


def test_lines_go_when_an_earlier_one_is_at_most_one_word_away(spark):
    line = prose(9, 12).split()
    made = [(3, " ".join(line)), (2, " ".join(line[:4] + line[5:]) + "\n\nshort one"), (5, " ".join(["new", *line])),
            (4, "short one\nshort two\n" + " ".join(line[:6] + ["other"] + line[7:])), (6, None), (7, " ".join(line[2:] + line[:2]))]
    cleaned = {r.doc_id: r for r in lines.drop_repeated_lines(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert [cleaned[i].text for i in range(2, 8)] == [made[1][1], "", "short two", "", None, made[5][1]]
    assert tuple(cleaned[4].lines) == (3, 2) and tuple(cleaned[6].lines) == (0, 0)


def test_lines_equal_a_comparison_of_all_pairs(spark):
    """Made-up lines over three words, so that many are equal or one edit apart."""
    draw = random.Random(5)
    made = [(i, "\n".join(" ".join(draw.choices("abc", k=draw.choice([0, 2, 7, 8, 9, 10]))) for _ in range(6))) for i in range(60)]

    def near(a: list, b: list) -> bool:
        if len(a) > len(b):
            a, b = b, a
        if len(a) < lines.NEAR_WORDS or len(b) - len(a) > 1:
            return a == b
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    seen, expected = [], {}
    for doc_id, text in made:
        left = []
        for line in text.split("\n"):
            if not line or not any(near(line.split(), other) for other in seen):
                left.append(line)
            if line:
                seen.append(line.split())
        expected[doc_id] = "\n".join(left)
    cleaned = lines.drop_repeated_lines(spark.createDataFrame(made, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in cleaned.collect()} == expected
    empty = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert rows(lines.drop_repeated_lines(empty).select("doc_id", "text", "lines.n_lines")) == Counter([(1, None, 0), (None, "", 0)])
    assert lines.drop_repeated_lines(empty.limit(0)).isEmpty()


def test_near_copies_form_one_group_and_keep_one_document(spark, documents):
    words = prose(20, 400).split()
    chain = [(100 + i, " ".join(words[15 * i:15 * i + 300])) for i in range(5)]  # only neighbours are similar
    made = documents.select("doc_id", "text").unionByName(spark.createDataFrame(chain, "doc_id long, text string"))
    groups = {r.doc_id: r.group_id for r in near_duplicates.group_near_duplicates(made).collect()}
    assert [groups[i] for i in (4, 5, 8, 9, 7)] == [4, 4, 8, 8, 7] and {groups[100 + i] for i in range(5)} == {100}
    kept = [r.doc_id for r in near_duplicates.drop_near_duplicates(made).collect()]
    assert len(kept) == len(set(kept)) and {4, 8, 100} <= set(kept) and not {5, 9, 101, 104} & set(kept)


def test_unrelated_texts_stay_where_ids_are_missing_or_repeat(spark):
    made = [(i, prose(50 + n, 60)) for n, i in enumerate([None, None, None, 7, 7, 7, 8])]
    copies = [(None, made[3][1]), (9, made[0][1]), (7, made[4][1])]
    frame = spark.createDataFrame([*made, *copies], "doc_id long, text string")
    assert rows(near_duplicates.drop_near_duplicates(frame)) == Counter([copies[1], *made[1:]])


def test_families_of_copies_are_grouped_as_by_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_RUNS", 3000)  # several blocks in a family
    pick, original = random.Random(30), prose(30, 150).split()
    made = []
    for i in range(60):  # copies with up to six words changed, some of them copied on
        words = list(pick.choice(made)[1].split() if i % 3 == 2 else original)
        for place in pick.sample(range(150), pick.randrange(7)):
            words[place] = f"new{i}"
        made.append((i, " ".join(words)))
    bags, expected = [near_duplicates.shingles(text) for _, text in made], list(range(60))
    for i in range(60):
        for j in range(i):
            if near_duplicates.bag_similarity(bags[i], bags[j]) >= 0.8:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if group == high else group for group in expected]
    assert 1 < len(set(expected)) < 60
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(made, "doc_id long, text string"))
    assert [r.group_id for r in found.orderBy("doc_id").collect()] == expected


def test_texts_without_a_similar_one_stay_alone(spark):
    made = spark.createDataFrame([(1, None), (2, None), (3, ""), (4, prose(40, 30)), (5, prose(41, 30))], "doc_id long, text string")
    assert rows(near_duplicates.group_near_duplicates(made).select("doc_id", "group_id")) == Counter([(1, 1), (2, 1), (3, 3), (4, 4), (5, 5)])
    assert near_duplicates.group_near_duplicates(made.limit(0)).isEmpty()


def test_bag_signatures_estimate_weighted_similarity():
    made = np.random.default_rng(1)
    runs = np.sort(made.integers(0, 2 ** 63, 300, dtype=np.uint64))
    a, b = (runs[:250], made.integers(1, 6, 250)), (runs[50:], made.integers(1, 6, 250))
    same = [np.equal(*near_duplicates.bag_signatures([(runs ^ np.uint64(seed), counts) for runs, counts in (a, b)], 150))
            for seed in made.integers(0, 2 ** 40, 40)]
    assert abs(np.mean(same) - near_duplicates.bag_similarity(a, b)) < 0.03


def test_quality_counts_and_columns(documents):
    judged = quality.judge_quality(documents)
    assert judged.columns == ["doc_id", "text", "lang", "lines", "toxicity", "quality"] and judged.count() == len(ROWS)
    found = {r.doc_id: r.quality for r in judged.collect()}
    assert found[11].n_repeat_words == found[11].n_words == 80 and not found[11].kept
    assert found[0].n_words == 0 and found[0].base_failed and found[0].char_distance is None


def test_each_language_is_compared_with_itself(spark):
    def text(seed, letters):  # made up for the test
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(letters, k=pick.randrange(2, 9))) for _ in range(120))
    latin, cyrillic = "abcdefghilmnopqrstuvz", "абвгдежзиклмнопрстуфхцчшыьэюя"
    made = [(text(f"{lang}{i}", letters), lang) for i in range(10)
            for lang, letters in (("it", latin), ("ru", cyrillic), (None, latin), (None, cyrillic))]
    judged = quality.judge_quality(spark.createDataFrame([*made, ("12 34 $5 " * 20 + text(1, "0123456789$"), "it")], "text string, lang string"))
    assert rows(judged.groupBy("lang", "quality.kept").count()) == Counter([("it", True, 10), ("it", False, 1), ("ru", True, 10), (None, True, 20)])


def test_toxic_sentences_are_learned_from_document_labels(spark):
    made = [(i, f"{prose(i, 20)}. {'You total nitwit' if i % 3 == 0 else 'Fine'}. {prose(-i, 20)}.") for i in range(90)]
    frame = spark.createDataFrame([*made, (90, None), (91, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)] + [(61, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in toxicity.score_toxicity(frame, toxicity.fit_toxicity(frame, labels)).collect()}
    assert all((scored[i].toxicity.score >= 0.7) == (i % 3 == 0) for i in range(60, 90)) and scored[90].toxicity.score == 0
    worst = max(scored[60].toxicity.sentences, key=lambda s: s.score)
    assert "nitwit" in scored[60].text[worst.start:worst.end]
    assert toxicity.score_toxicity(frame, toxicity.fit_toxicity(frame, labels.limit(0))).count() == 92


def test_length_alone_makes_no_document_toxic(spark):
    made = [(i, f"{prose(i, 20)}. {'You total nitwit' if i % 3 == 0 else 'Fine'}.") for i in range(60)]  # made up for the test
    long = ". ".join(prose(i, 5) for i in range(5000))
    frame = spark.createDataFrame([*made, (60, long), (61, f"{long}. You total nitwit.")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int")
    scored = {r.doc_id: r.toxicity.score for r in toxicity.score_toxicity(frame, toxicity.fit_toxicity(frame, labels)).collect()}
    assert scored[60] < 0.1 and scored[61] >= 0.7
    assert toxicity.noisy_or(np.full(20_000, 0.01)) == 0


def test_bpe_round_trip_and_direct_encoding(documents):
    import tiktoken
    ranks = bpe.read_ranks(bpe.vocabulary_file())
    direct = tiktoken.Encoding("direct", pat_str=bpe.PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
    found = bpe.decode_ids(bpe.encode_documents(documents, bpe.vocabulary_file()), bpe.vocabulary_file())
    expected = Counter((i, np.array(direct.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t, *_ in ROWS)
    at_once = bpe.encode_documents(documents, bpe.vocabulary_file(), decoded=True)
    for frame in (found, at_once):
        assert Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in frame.collect()) == expected
    assert bpe.encode_documents(documents.limit(0), bpe.vocabulary_file(), decoded=True).isEmpty()


def test_token_files_hold_every_document_in_order(spark, documents, scratch):
    token_files.write_token_files(documents, f"{scratch}/tokens", token_files.tokenizer_file())
    stored = sorted(token_files.read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in stored] == sorted((r[0] for r in ROWS), key=lambda i: -1 if i is None else i)
    assert [r.start for r in stored] == [0, *np.cumsum([r.n_tokens for r in stored])[:-1]]
    assert all(bytes(r.ids)[-4:] == bytes(4) and len(r.ids) == 4 * r.n_tokens for r in stored)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_are_those_of_the_tokenizer(name):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(token_files.tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    texts = ["", " \t\n b  c\r\n\n", "<|endoftext|> it's 'Ll x_y é日本\x85\x1c ½", *map(str, TEXTS)]
    found = token_files.text_encoder(tokenizer.to_str())
    for _ in range(2):  # from the second time on, words are known
        assert [ids.tolist() for ids in found(texts)] == [one.ids for one in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_words_are_split_where_the_pattern_splits_them():
    import regex
    made = np.random.default_rng(5)
    signs = list("  \n\t'''strevmldé1٣½.,\x85\x1c\xa0\u2028\u3000中😀")
    texts = ["", *("".join(made.choice(signs, size)) for size in made.integers(0, 12, 5000)), "it's", ""]
    words, counts = token_files.split_words(texts)
    expected = [regex.findall(token_files.PRE_TOKEN, text) for text in texts]
    assert words.to_pylist() == [word for own in expected for word in own]
    assert counts.tolist() == [len(own) for own in expected]


def test_a_tokenizer_meets_each_word_of_many_texts_once():
    import pyarrow as pa
    sent = []

    class Counting:
        def __getattr__(self, name):
            def call(texts, **options):
                sent.extend(texts)
                return getattr(tokenizer, name)(texts, **options)
            return call

    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(token_files.tokenizer_file())
    words, _ = token_files.split_words([f"again and again{' ' * (i % 3)}\n" for i in range(2000)])
    ids, starts, ends = token_files.encode_words(Counting(), words.dictionary, tokenizer.encode("\n").ids[0])
    assert isinstance(words, pa.DictionaryArray) and sum(map(len, sent)) < 50
    for word, start, end in zip(words.dictionary.to_pylist(), starts, ends):
        assert ids[start:end].tolist() == tokenizer.encode(word).ids


def test_tokens_that_nothing_precedes_are_coded_by_their_share():
    from ledgerline.llm.range_coder import compress_ids, expand_ids
    made = np.random.default_rng(4)
    ids = made.choice(made.integers(0, 1 << 16, 200), 100_000).astype(np.uint32)
    data = compress_ids(ids)
    assert len(data) < 1.25 * len(ids) and (expand_ids(data) == ids).all()  # 0.96 bytes at best


def test_damaged_token_block_is_noticed():
    from ledgerline.llm.range_coder import compress_ids, expand_ids
    ids = np.random.default_rng(2).integers(0, 50_000, 5000).astype(np.uint32)
    data = bytearray(compress_ids(ids))
    assert (expand_ids(bytes(data)) == ids).all() and len(expand_ids(compress_ids(ids[:0]))) == 0
    data[-3000] ^= 1
    with pytest.raises(ValueError):
        expand_ids(bytes(data))


def test_archives_store_equal_pages_once(spark, scratch):
    made = [(3, "u", "same"), (1, "u", "same"), (2, None, None), (5, "u", ""), (4, "u\r\nX: y", "é\r\n\r\n"), (None, "u", "alone")]
    warc.write_archives(spark.createDataFrame(made, "page_id long, url string, html string"), f"{scratch}/warc")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in found.items()} == {
        1: ("response", None, 4), 3: ("revisit", 1, 4), 2: ("response", None, 0), 5: ("revisit", 2, 0),
        4: ("response", None, 6), None: ("response", None, 5)}
    assert bytes(found[4].payload) == "é\r\n\r\n".encode() and found[3].payload_digest == found[1].payload_digest
    member = warc.warc_record(1, "u", b"text")
    with pytest.raises(ValueError):
        list(warc.read_records([warc._member(member.replace(b"text", b"tent"))]))
    with pytest.raises(ValueError):
        list(warc.read_records([warc._member(member)[:-20]]))


def test_texts_are_measured_once_when_the_verdict_is_a_filter(spark, documents, capsys):
    quality.judge_quality(documents).where("quality.kept").drop("quality").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython [measures(") == 1


def test_blocks_are_found_in_every_other_chunk_alike():
    from ledgerline.llm import chunks
    made = np.random.default_rng(6).integers(0, 1 << 64, 3000, np.uint64)
    own, other = np.append(made[:2000], made[:3]), made[1500:]
    for n_buckets, bits in ((1, 64), (7, 32), (200, 64)):
        packed = chunks.keys_by_bucket(2, other, other, n_buckets, bits)
        found = packed.rename(columns={"anchors": "found"})
        assert sum(len(chunks.unpack(p)) for p in packed["probes"]) == len(other)
        assert (chunks.contains(found, own, n_buckets, bits) == (np.isin(own, other) | np.isin(own, made[:3]))).all()
        assert not chunks.contains(found[:0], made, n_buckets, bits).any() and chunks.keys_by_bucket(1, own[:0], own[:0], n_buckets, bits).empty


def test_columns_named_like_helpers_come_back_unchanged(spark):
    names = ["_h", "_r", "_m", "m", "all_chars", "gone", "text_key", "_id", "_key", "others", "language", "char_distance", "kept", "first"]
    text = "\n".join(prose(i, 20) for i in range(8))
    frame = spark.createDataFrame([(1, text, "en", *names), (2, text, "en", *names), (3, prose(99, 120), "en", *names)],
                                  "doc_id long, text string, lang string, " + ", ".join(f"{name} string" for name in names))
    for result in (quality.judge_quality(frame), lines.drop_repeated_lines(frame), near_duplicates.drop_near_duplicates(frame)):
        got = result.collect()
        assert len(got) >= 2 and result.columns[:len(frame.columns)] == frame.columns
        assert all([row[name] for name in names] == names for row in got)
