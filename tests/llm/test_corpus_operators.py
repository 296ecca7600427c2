"""The corpus operators against plain Python, on small rows with nulls, repeats, ties and odd texts.

All texts and conversations here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
import pytest
from metacohort.llm import (
    byte_bpe, chat_format, exact_dedup, language_id, near_dedup, quality_rules, repeated_passages, source_mix, token_files, warc_archive,
)
from metacohort.llm.suffix_sort import common_prefixes, suffix_array

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ner", "os") for b in ("ta", "vi", "rum", "el") for c in ("", "n", "sk", "da")]
SCHEMA = "doc_id long, text string, lang string, source string, kept string, TEXT string"


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def odd_texts() -> list[str | None]:
    base = prose(1, 80)
    near = base.replace(" ", "  ", 1).rsplit(" ", 2)[0]
    return [
        base, None, "", " \n\t ", base.replace(" ", "\n"), near, prose(2, 40) + "\n" + base[:220], "ab", "x" * 450, "to be " * 90,
        "#$% &&& ***", prose(3, 4), "É漢字 " + prose(4, 30), base, prose(5, 6000), "line one here\nline one here\nline one here",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i == 3 else "xx", None if i % 5 == 4 else f"s{i % 5}", "clash", "clash") for i, text in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_exact_copies(docs, empty):
    groups = defaultdict(list)
    for row in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row.text or "")].append(row.doc_id)
    expected = sorted((i, min(g), len(g), i == min(g), sha(t)) for t, g in groups.items() for i in g)
    assert sorted(map(tuple, exact_dedup.exact_copies(docs).collect())) == expected
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == sorted(min(g) for g in groups.values())
    # A full filter only sends more rows the long way.
    assert sorted(map(tuple, exact_dedup.exact_copies(docs, bits_per_row=0, max_filter_mb=0).collect())) == expected
    assert exact_dedup.exact_copies(empty).count() == 0


def test_quality_measures(docs, empty):
    for row in quality_rules.measure(docs).collect():
        text = odd_texts()[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert found == (len(words), sum(map(len, words)), sum(text.count(s) for s in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
    assert quality_rules.quality_ledger(empty).count() == 0


def test_policies_and_ablation(docs):
    ledger = quality_rules.quality_ledger(docs).cache()
    rows = ledger.collect()
    for version, rules in quality_rules.POLICIES.items():
        policy = quality_rules.mask(rules)
        assert quality_rules.apply_policy(ledger, version).filter("kept").count() == sum(not r.failures & policy for r in rows)
        for row in quality_rules.ablation(ledger, version).collect():
            bit = quality_rules.mask((row.rule,))
            assert row.n_failed == sum(bool(r.failures & bit) for r in rows)
            assert row.n_only_this == sum(r.failures & policy == bit for r in rows)


def test_byte_bpe_matches_tiktoken(docs, empty):
    import tiktoken

    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_multi_50k.tiktoken"
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(path))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, path)
    for row in byte_bpe.decode_tokens(encoded, path).collect():
        text = odd_texts()[row.id] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.decoded) == text.encode()
    assert byte_bpe.token_digests(empty, path).count() == 0


def test_corpus_tokens_give_back_the_text(spark, docs):
    for row in corpus_pipeline.encode_tokens(spark, docs, "").collect():
        assert bytes(row.decoded) == (odd_texts()[row.doc_id] or "").encode() and row.n_tokens == len(row.ids)


def test_token_files(docs, empty):
    from tokenizers import Tokenizer

    path = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for doc_id in sorted(r.doc_id for r in docs.collect()):
        ids = [*tokenizer.encode(odd_texts()[doc_id] or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_file_index(docs, path).collect())) == expected
    assert token_files.token_file_index(empty, path).count() == 0


def test_elias_fano_selects_every_value():
    for values in ([0], [5, 5, 5], np.sort(np.random.default_rng(2).integers(0, 10**6, 2000))):
        coded = token_files.EliasFano.of(values)
        assert coded.select(0, len(values)).tolist() == list(values) == [int(coded.select(i)[0]) for i in range(len(values))]
    large = np.sort(np.random.default_rng(3).integers(0, 10**7, 900_000))
    coded = token_files.EliasFano.of(large)
    for first, last in ((0, 1), (511, 513), (512, 70_000), (800_000, 900_000)):
        assert np.array_equal(coded.select(first, last), large[first:last])


def test_near_duplicates(spark, docs, empty):
    copies = []
    for i in range(60):  # a chain of edits: neighbours are similar, the ends are not
        words = prose(7, 200).split()
        for k in range(i):
            words[(k * 37) % 200] = f"edit{k}"
        copies.append((100 + i, " ".join(words), "xx", "s", "", ""))
    table = docs.union(spark.createDataFrame(copies, SCHEMA))
    sets = {}
    for row in table.collect():
        words = (row.text or "").encode().lower().split()
        sets[row.doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    for row in near_dedup.near_duplicates(table).collect():
        assert tuple(row) == (row.doc_id, len(sets[row.doc_id]), component[row.doc_id], row.doc_id == component[row.doc_id])
    assert near_dedup.drop_near_duplicates(empty).count() == 0


def test_corpus_keeps_one_of_documents_just_above_four_fifths(spark):
    words = prose(8, 400).split()
    edited = [f"edit{i}" if i % 50 == 25 else word for i, word in enumerate(words)]
    first, second = ({tuple(text[i : i + 5]) for i in range(396)} for text in (words, edited))
    assert 0.80 < len(first & second) / len(first | second) < 0.85
    table = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(edited))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, table, "").collect()] == [0]
    assert near_dedup.drop_near_duplicates(table, least=85).count() == 2


def test_suffix_array_and_prefixes():
    random = np.random.default_rng(4)
    for _ in range(300):
        text = [*random.integers(1, random.integers(2, 6), random.integers(0, 60)).tolist(), 0]
        order = sorted(range(len(text)), key=lambda i: text[i:])
        assert suffix_array(np.array(text)).tolist() == order
        shared = common_prefixes(np.array(text), np.array(order))
        for a, b in zip(order, order[1:]):
            assert shared[b] == len(os.path.commonprefix([text[a:], text[b:]]))


def test_repeated_passages(docs, empty):
    seen, expected = set(), {}
    for doc_id, text in enumerate(odd_texts()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(raw[i : i + 100])
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        expected[doc_id] = (len(raw), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), kept)
    for row in repeated_passages.remove_repeated_passages(docs).collect():
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == expected[row.doc_id]
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_repeated_passages_without_an_id_or_under_one_id(spark):
    shared, long, short = prose(20, 60), prose(21, 300), prose(22, 30)
    texts = {None: [long, long, shared + " one", short, None, "ab"], 7: [prose(23, 90) + shared, prose(24, 40), prose(24, 40)], 3: [shared]}
    table = spark.createDataFrame([(i, text) for i, own in texts.items() for text in own], "doc_id long, text string")
    rows = repeated_passages.remove_repeated_passages(table.repartition(3)).collect()
    kept = sorted((row.doc_id or 0, bytes(row.kept).decode()) for row in rows)
    assert kept == sorted([(0, long), (0, ""), (0, " one"), (0, short), (0, ""), (0, "ab"), (7, prose(23, 90)), (7, prose(24, 40)), (7, prose(24, 40)), (3, shared)])


def test_source_mix(docs, empty):
    rows = source_mix.taken_words(source_mix.mix_sources(docs)).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, source_mix.taken_words(source_mix.mix_sources(docs)).collect()))
    assert all(row.taken <= 2 * row.size for row in rows)
    texts = by_id(source_mix.mixed_documents(docs))
    assert {i: len(row.text.split()) for i, row in texts.items()} == {row.doc_id: row.taken for row in rows if row.taken}
    assert source_mix.targets([100, 100, 0, 10], [5, 2, 5, 1], 315) == [200.0, 95.0, 0.0, 20.0]
    factor, shift = source_mix.permutation(1000, 3)
    assert {(i * factor + shift) % 1000 for i in range(1000)} == set(range(1000))
    assert source_mix.taken_words(source_mix.mix_sources(empty)).count() == 0


def test_language_profiles(spark, docs, empty):
    letters = {"aa": "abcde ", "bb": "vwxyz "}
    random = np.random.default_rng(6)
    rows = [(i, "".join(random.choice(list(letters[lang]), 80)), lang) for i in range(60) for lang in letters]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages = language_id.fit_languages(table.filter("doc_id < 40"))
    guessed = language_id.predict_languages(table.filter("doc_id >= 40"), languages).collect()
    assert Counter(r.lang_pred for r in guessed) == {"aa": 20, "bb": 20} and all(0 <= r.score <= 1 for r in guessed)
    found = by_id(language_id.predict_languages(docs, languages))
    assert [found[i].lang_pred for i in (1, 2, 3, 10)] == ["und"] * 4
    kept = language_id.keep_known_languages(docs, languages)
    assert kept.columns == docs.columns and not {1, 2, 3, 10} & {r.doc_id for r in kept.select("doc_id").collect()}
    assert language_id.fit_languages(empty) == {} and language_id.predict_languages(docs, {}).filter("lang_pred != 'und'").count() == 0


def test_language_of_late_letters(spark):
    table = spark.createDataFrame([(0, "\U00030001\U00030a52\U00031351" * 9, "zz")], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language_id.predict_languages(table, language_id.fit_languages(table)).collect()] == ["zz"]


def test_chat_round_trip(spark):
    said = ["hi", None, "", "<|im_end|>", "<\\|im_end|> <|im_start|>user\nno", "a <| b \\", "<|im_end|>\n<|im_start|>assistant\nok"]
    for role in ("user", "a\nb", "x\\n|", ""):
        for text in said:
            turn = chat_format.render(role, text or "")
            assert chat_format.parse(turn * 2) == [(role, text or "")] * 2 and turn.count(chat_format.END) == 1
    rows = [(c, t, "assistant" if t % 2 else "user", said[(c + t) % 7], "clash") for c in range(7) for t in range(4)] + [(None, None, None, None, "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    for row in chat_format.read_back(chat_format.format_conversations(turns)).collect():
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == row.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
    assert chat_format.read_back(chat_format.format_conversations(turns.limit(0))).count() == 0


def test_web_archive(spark, monkeypatch):
    html = ["<p>one</p>", None, "", "<p>one</p>", "é\r\n\r\nWARC/1.1", "<p>two</p>", "<p>one</p>"]
    rows = [(i, None if i == 5 else f"http://www.b{i % 3}.example/A\n{i}#x", text, "clash") for i, text in enumerate(html * 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, archive string").repartition(5)
    monkeypatch.setattr(warc_archive, "RANGE_ENTRIES", 4)
    spark.conf.set("spark.sql.shuffle.partitions", 5)
    found = warc_archive.capture_histories(warc_archive.write_archives(pages), warc_archive.range_bounds(pages)).collect()
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    first = {}
    for i, _, text, _ in rows:
        first.setdefault(text or "", i)
    assert [(r.url_key, r.captured) for r in found] == sorted((r.url_key, r.captured) for r in found) and len(found) == len(rows)
    for row in found:
        text = rows[row.page_id][2] or ""
        assert row.payload_bytes == len(text.encode())
        assert row.payload_digest == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        origin = first[text]
        assert (row.record_type, row.refers_to) == (("response", None) if origin == row.page_id else ("revisit", origin))
    none = pages.limit(0)
    assert warc_archive.capture_histories(warc_archive.write_archives(none), warc_archive.range_bounds(none)).count() == 0


def test_archive_keeps_payloads_of_large_ids(spark):
    ids = [2**53 + 1, 2**53 + 3, 2**53 + 5, None, 2**60 + 1]
    pages = spark.createDataFrame([(i, f"http://a.example/{k}", "same" if k < 2 else f"own {k}") for k, i in enumerate(ids)], "page_id long, url string, html string")
    rows = warc_archive.capture_histories(warc_archive.write_archives(pages), []).collect()
    found = {row.page_id: (row.record_type, row.refers_to) for row in rows}
    assert found == {i: ("revisit", 2**53 + 1) if i == 2**53 + 3 else ("response", None) for i in ids}


def test_word_ids_match_the_tokenizer(spark):
    """Every letter before a comma, and random texts with marks, capitals and special tokens."""
    from tokenizers import Tokenizer

    path = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    words = token_files.Words(tokenizer.to_str(), "<u4")
    letters = [chr(c) for c in range(0x30000) if chr(c).isalpha()]
    joined = [" ".join(f"{a}{letter}, {letter}." for letter in letters[i : i + 200] for a in ("", "x")) for i in range(0, len(letters), 200)]
    random = np.random.default_rng(8)
    parts = ["\u09af\u09bc", "\u09df,", "e\u0301", "\u0301", "\u0130", "\u03a3", "A", "b", ".", ",", " ", "\n", "<|ENDOFTEXT|>", "<|endoftext|>", "1", "'s", "\u05d0\u05b7", "\ufb2e,", "\u0958", "\u1e9b\u0323", "\u212b"]
    texts = joined + ["".join(random.choice(parts, 12)) for _ in range(5000)]
    for text, coded in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(words.encode(text), "<u4").tolist() == coded.ids, text


def test_mix_reaches_its_targets_and_keeps_rows_without_an_id(spark):
    rows = [(i, prose(i, 40 + i % 90), f"s{i % 4}") for i in range(3000)]
    table = spark.createDataFrame([*rows, (None, "a b c", "s0"), (None, "d e", "s0"), (None, None, None)], "doc_id long, text string, source string")
    found = source_mix.taken_words(source_mix.mix_sources(table)).collect()
    assert len(found) == len(rows) + 3 and sorted(r.size for r in found if r.doc_id is None) == [0, 2, 3]
    taken = defaultdict(int)
    for row in found:
        taken[row.source_size, row.target] += row.taken
    assert len(taken) >= 4 and all(abs(words - target) <= 0.02 * target + 2 * source_mix.BLOCK for (_, target), words in taken.items())
    texts = source_mix.mixed_documents(table).collect()
    assert {len(r.text.split()) for r in texts if r.doc_id is None} <= {2, 3, 4, 6}


def test_mix_of_five_billion_slots():
    slots = [3_000_000_000, 1_999_999_999, 1]
    last = [-1] * 3
    for _, source, first, end in source_mix._draw(slots, 1):
        assert first == last[source] + 1
        last[source] = end
    assert [end + 1 for end in last] == slots


def test_near_duplicates_of_a_very_long_text(spark):
    long = " ".join(np.random.default_rng(9).choice(WORDS, 6_000_000).tolist())
    assert len(long) > 25_000_000
    table = spark.createDataFrame([(0, long + " end"), (1, long), (2, long[: len(long) // 2])], "doc_id long, text string").repartition(3)
    assert {row.doc_id: row.component_id for row in near_dedup.near_duplicates(table).collect()} == {0: 0, 1: 0, 2: 2}
