"""Operators on documents against brute force, exact round trips and the tokenizers' own libraries."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabrisk.llm import language, licenses, mixing, near_duplicates, packing, passages, token_counts, words

KINDS = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts, langs=None, sources=None):
    rows = [(i, t, (langs or {}).get(i), (sources or {}).get(i, "s"), len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, KINDS)


def made_up(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def plain_words(text):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def copies():
    """Texts with exact, near and half copies, a long one and odd ones."""
    rng = random.Random(3)
    texts = [made_up(rng, rng.choice([3, 40, 200])) for _ in range(60)]
    for base in (1, 5, 9):
        for edits in (0, 0, 1, 3, 12):
            parts = texts[base].split()
            for _ in range(edits):
                parts[rng.randrange(len(parts))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(parts))
    return [*texts, None, "", " \n", "?!", "one", "One!", made_up(rng, 50_000)]


@pytest.fixture(params=["whole", "small blocks"])
def block_size(request, monkeypatch):
    if request.param == "small blocks":
        monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 3)


def test_near_duplicates_match_brute_force(spark, copies, block_size):
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(frame(spark, copies)).collect()}
    sets = []
    for text in copies:
        w = plain_words(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = {i: {j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)}
    assert {i: r.n_links for i, r in got.items()} == {i: len(x) for i, x in links.items()}
    for i in links:
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        assert got[i].class_id == min(reached) and got[i].kept == (i == min(reached))


def test_the_prefix_is_as_long_as_the_recall_allows():
    length = near_duplicates.prefix_length(0.8, 0.998)
    assert 1 - (1 - 0.8**length) ** near_duplicates.TREES >= 0.998 > 1 - (1 - 0.8 ** (length + 1)) ** near_duplicates.TREES


def test_repeated_passages_are_found_and_cut(spark):
    rng = random.Random(7)
    shared = [made_up(rng, 60, 10**6) for _ in range(3)]
    changed = shared[1].split()
    changed[20], changed[40:41] = "other", ["two", "more"]
    texts = [f"{made_up(rng, 90, 10**6)} {shared[0]} {made_up(rng, 30, 10**6)}", f"{made_up(rng, 20, 10**6)}. {shared[0].upper()}! {made_up(rng, 20, 10**6)}",
             made_up(rng, 300, 10**6), f"{shared[1]} end", f"start {' '.join(changed)}", f"{shared[2]} {shared[2]}", None, "", shared[0]]
    docs = frame(spark, texts)
    found = passages.repeated_passages(docs, 51)
    rows = {r.doc_id: r for r in found.collect()}
    assert {i: r.source_ids for i, r in rows.items()} == {1: [0], 4: [3], 8: [0]}
    assert (rows[1].first_word, rows[1].end_word) == (20, 80) and (rows[4].first_word, rows[4].end_word) == (1, 62)
    left = {r.doc_id: r.text for r in passages.remove_passages(docs, found).collect()}
    assert left[8] == "" and len(left[1].split()) == 40 and left[4].strip() == "start"
    assert all(left[i] == texts[i] for i in (0, 2, 3, 5, 6, 7))


def test_a_passage_of_lines_that_stand_singly_in_earlier_documents(spark):
    """Made-up boilerplate: every line has an earlier document of its own."""
    rng = random.Random(6)
    lines = [made_up(rng, 9, 10**6) for _ in range(6)]
    texts = [f"{made_up(rng, 30, 10**6)} {line} {made_up(rng, 30, 10**6)}" for line in lines]
    texts += [f"{made_up(rng, 40, 10**6)} {' '.join(lines)} {made_up(rng, 10, 10**6)}" for _ in range(2)]
    rows = {r.doc_id: r for r in passages.repeated_passages(frame(spark, texts), 51).collect()}
    assert {i: (r.first_word, r.end_word) for i, r in rows.items()} == {6: (40, 94), 7: (40, 94)} and set(range(6)) <= set(rows[7].source_ids)


def test_passages_near_the_promised_likeness_are_found(spark):
    """Made-up passages of 60 words with 9 or 11 words changed at random inner places."""
    rng = random.Random(8)
    first, second = [], []
    for k in range(200):
        passage = made_up(rng, 60, 10**6).split()
        first.append(f"{made_up(rng, 30, 10**6)} {' '.join(passage)} {made_up(rng, 30, 10**6)}")
        for i in rng.sample(range(3, 57), 9 + k % 2 * 2):
            passage[i] = f"new{rng.randrange(10**6)}"
        second.append(f"{made_up(rng, 20, 10**6)} {' '.join(passage)} {made_up(rng, 20, 10**6)}")
    rows = passages.repeated_passages(frame(spark, first + second), 51).collect()
    assert len({r.doc_id for r in rows}) >= 196 and all(r.source_ids == [r.doc_id - 200] and 20 <= r.first_word < r.end_word <= 80 for r in rows)


def test_chains_rise_in_both_texts_and_break_at_gaps():
    assert passages.chain_matches([0, 10, 20, 500, 510], [5, 15, 2, 700, 710]) == [[0, 1], [3, 4], [2]]


def test_licence_notices_with_changed_words(spark):
    notice = licenses.TEMPLATES["MIT"][0]
    changed = notice.replace("free of charge", "entirely free of any charge").replace("merge, ", "")
    texts = [f"before\n{changed}\nafter", "Released under the MIT license!", "É: licensed under CC BY-SA 4.0", "the terms of the work", None, ""]
    got = sorted(licenses.find_licenses(frame(spark, texts)).collect())
    assert [(r.doc_id, r.license) for r in got] == [(0, "MIT"), (1, "MIT"), (2, "CC-BY-SA")]
    spans = {r.doc_id: texts[r.doc_id].encode()[r.start:r.end].decode() for r in got}
    assert spans[0] == changed.rstrip(".") and spans[2] == "licensed under CC BY-SA 4.0" and 0.9 < got[0].coverage < 1


def test_no_licence_is_reported_under_another_name(spark):
    asked = {"Licensed under the BSD License.": ["BSD"], "Licensed under the Mozilla Public License, Version 2.0.": ["MPL-2.0"],
             "Licensed under the Apache License, Version 1.1.": [], "Licensed under the MIT License.": ["MIT"],
             "Licensed under the Academic Free License, Version 2.0.": [], "Licensed under CC BY-NC-ND 4.0": ["CC-BY-NC-ND"]}
    got = {i: [] for i in range(len(asked))}
    for r in licenses.find_licenses(frame(spark, list(asked))).collect():
        got[r.doc_id].append(r.license)
    assert list(got.values()) == list(asked.values())
    # Every template with made-up words in place of those that name its licence.
    pairs = [(name, text) for name, texts in licenses.TEMPLATES.items() for text in texts if name in licenses.NAMES]
    renamed = [re.sub(r"\b(" + "|".join(licenses.NAMES[name].split()) + r")\b", "quux", text, flags=re.I) for name, text in pairs]
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(frame(spark, renamed)).collect()}
    assert not {(i, name) for i, (name, text) in enumerate(pairs) if renamed[i] != text} & found


def test_alignment_equals_longest_common_subsequence():
    rng = np.random.default_rng(3)
    for _ in range(60):
        template, text = rng.integers(0, 5, rng.integers(1, 9)), rng.integers(0, 5, rng.integers(1, 12))
        longest = np.zeros((len(template) + 1, len(text) + 1), int)
        for i, a in enumerate(template):
            for j, b in enumerate(text):
                longest[i + 1, j + 1] = max(longest[i, j + 1], longest[i + 1, j], longest[i, j] + (a == b))
        score, start, end = licenses.align_in_band(template, text, 0, band=20)
        assert score == longest[-1, -1]
        if score:
            assert template[np.isin(template, text[start:end])].size >= score and end - start >= score


def test_every_licence_is_told_from_those_with_like_wording(spark):
    pairs = [(name, text) for name, texts in licenses.TEMPLATES.items() for text in texts]
    header = licenses.TEMPLATES["GPL"][0]
    pairs += [(name, header.replace("GNU", f"GNU {word}")) for name, word in (("AGPL", "Affero"), ("LGPL", "Lesser"))]
    got = sorted((r.doc_id, r.license) for r in licenses.find_licenses(frame(spark, [f"before {text} after" for _, text in pairs])).collect())
    assert got == [(i, name) for i, (name, _) in enumerate(pairs)]
    assert {"AGPL", "LGPL", "EPL", "CC0", "Unlicense"} <= set(licenses.TEMPLATES)


def test_words_are_split_like_a_pattern_does():
    texts = ["Ab c,d", None, "", "é-1", "x" * 100, "x" * 100]
    got = words.split_words(pa.array(texts)[1:])
    assert np.diff(got.first).tolist() == [len(plain_words(t)) for t in texts[1:]]
    assert got.hashes[-1] == got.hashes[-2] != got.hashes[0]


def test_winnowing_keeps_the_smallest_of_every_window():
    rng = np.random.default_rng(1)
    hashes, first = rng.integers(0, 50, 200).astype(np.uint64), np.array([0, 3, 3, 120, 200])
    chosen = set(words.winnow(hashes, first, 7))
    for a, b in zip(first, first[1:]):
        for i in range(a, max(b - 6, min(a + 1, b))):
            window = range(i, min(i + 7, b))
            assert {j for j in window if hashes[j] == min(hashes[k] for k in window)} <= chosen


def test_languages_of_held_out_texts(spark):
    """Made-up sentences from word lists of two languages."""
    lists = {"en": "the of and to in that is was for with as his on be at by had".split(), "de": "der die und das ist nicht mit ein auf für von zu dem sich".split()}
    rng = random.Random(2)
    langs = {i: rng.choice(["en", "de"]) for i in range(200)}
    texts = [" ".join(rng.choices(lists[langs[i]], k=30)) for i in range(200)]
    model = language.fit_language_model(frame(spark, texts[:100], langs), F.lit(True))
    odd = [None, "", "123 !?", "DAS IST NICHT FÜR DICH", "the " * 50_000]
    got = {r.doc_id: r for r in language.identify_languages(frame(spark, texts + odd), model).collect()}
    assert np.mean([got[i].lang_pred == langs[i] for i in range(100, 200)]) == 1
    assert [got[200 + i].lang_pred for i in range(5)] == ["und", "und", "und", "de", "en"]
    assert all(0 <= r.score <= 1 for r in got.values())
    empty = language.fit_language_model(frame(spark, ["x"]), F.lit(True))
    assert language.identify_languages(frame(spark, ["x"]), empty).first().lang_pred == "und"


def test_code_lengths_match_a_plain_context_tree(spark, monkeypatch):
    monkeypatch.setattr(language, "WINDOW", 50)
    rng = random.Random(4)
    texts = ["".join(rng.choices(f"abc{chr(200 + k)} ", k=60)) for k in range(40)]
    langs = {i: f"l{i % 20:02}" for i in range(40)}
    counts = Counter()
    for i, text in enumerate(texts):
        data = b"\0\0\0" + text.lower().encode()
        counts.update((langs[i], data[j:j + n], data[j + n]) for n in range(4) for j in range(3 - n, len(data) - n))

    def chance(lang, context, byte):
        after = {b: n for (x, c, b), n in counts.items() if (x, c) == (lang, context)}
        if byte in after:
            return after[byte] / (sum(after.values()) + len(after))
        escape = len(after) / (sum(after.values()) + len(after)) if after else 1
        return escape * (chance(lang, context[1:], byte) if context else 1 / 256)

    model = language.fit_language_model(frame(spark, texts, langs), F.lit(True))
    assert len(model.trees) == 2 and model.langs == sorted(set(langs.values()))
    asked = [texts[0], "abba", "zz" + chr(203), "Cab"]
    got = model.bits(pa.array(asked))
    for text, bits in zip(asked, got):
        data = b"\0\0\0" + text.lower().encode()
        for k in (0, 3, 17):
            expected = -sum(np.log2(chance(model.langs[k], data[j - 3:j], data[j])) for j in range(3, len(data)))
            assert bits[k] == pytest.approx(expected, rel=1e-5)


ODD_TEXTS = [None, "", " ", "a", " a", "a ", "a  b", "a   b", "x\n\ny \n z", "tab\tand\r\n", "don't I'll", "ünï 漢字 🙂🙂", "<|endoftext|> x<|endoftext|>", "<s> </s> <unk>",
             "▁a ▁", "a" * 3000, "3.14 1,000", "  x", "né é", "end. "]


def test_token_counts_equal_the_library(spark, small_dir):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    got = {r.doc_id: r for r in token_counts.count_tokens(frame(spark, texts), path).collect()}
    assert [got[i].n_tokens for i in range(len(texts))] == [len(library.encode(t or "")) for t in texts]
    assert [got[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]
    with open(path, "rb") as f:
        forgetful = token_counts.PieceCounter(f.read(), remembered=0)
    assert forgetful.count([t or "" for t in texts]) == [got[i].n_tokens for i in range(len(texts))]


def test_packing_keeps_every_token_in_order(spark, small_dir):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    rows = packing.pack_documents(frame(spark, texts), os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, at = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4"), 0
        for k, r in enumerate(by_doc[i]):
            assert (r.piece, r.start) == (k, at) and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            assert r.length == 2048 or k == 0
            at += r.length
        assert at == len(ids)
    for places in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 2048) + 1


def test_local_search_empties_bins():
    sizes = [6, 6, 4, 4, 5, 5, 3, 3, 2, 2]
    bins = packing.local_search([[0, 2], [1, 6], [3, 4], [5, 7, 8], [9]], sizes, 10)
    assert len(bins) == 4 and sorted(i for b in bins for i in b) == list(range(10)) and all(sum(sizes[i] for i in b) <= 10 for b in bins)


def test_local_search_goes_on_until_no_exchange_helps():
    rng = random.Random(5)
    sizes = sorted((rng.randint(300, 700) for _ in range(1500)), reverse=True)
    bins = packing.pack(sizes, 2048)
    assert sorted(i for b in bins for i in b) == list(range(1500)) and all(sum(sizes[i] for i in b) <= 2048 for b in bins)
    assert len(bins) <= 1.02 * sum(sizes) / 2048


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    sources = {i: rng.choice(["a", "a", "a", "b", "c", "é", None]) for i in range(300)}
    texts = [made_up(rng, rng.choice([0, 5, 50])) for _ in range(299)] + [None]
    docs = frame(spark, texts, sources=sources)
    rows = mixing.plan_mix(docs).collect()
    sizes = Counter()
    for i, text in enumerate(texts):
        sizes[sources[i]] += len((text or "").split())
    names = sorted((s for s in sizes if s is not None)) + [None]
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, open_ = {}, set(names)
    while open_:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] for s in over} if over else share
        open_ = open_ - over if over else set()
    taken = Counter()
    for r in rows:
        taken[r.source] += r.taken
        assert abs(r.target - target[r.source]) < 1e-6 and r.source_size == sizes[r.source] and 0 <= r.taken <= 3 * r.size
        assert len(r.positions) >= r.taken / max(r.size, 1) and all(0 <= p <= 1 for p in r.positions)
    assert len(rows) == 300 and all(abs(taken[s] - target[s]) <= 0.5 for s in names)
    mixed = [r.doc_id for r in mixing.mix_corpus(docs).collect()]
    assert Counter(mixed) == Counter({r.doc_id: len(r.positions) for r in rows if r.positions})


def test_empty_tables(spark):
    docs, folder = frame(spark, ["x"]).where("false"), os.environ["TOKENIZER_DIR"]
    model = language.fit_language_model(docs, F.lit(True))
    for result in (near_duplicates.near_duplicate_classes(docs), passages.repeated_passages(docs), licenses.find_licenses(docs), mixing.plan_mix(docs),
                   language.identify_languages(docs, model), token_counts.count_tokens(docs, f"{folder}/piece_bpe_32k.model"),
                   packing.pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken")):
        assert result.count() == 0


def test_repeated_rows_and_clashing_columns(spark):
    rng = random.Random(9)
    docs = frame(spark, [made_up(rng, 80, 10**6), made_up(rng, 80, 10**6)])
    docs = docs.union(docs).withColumns({"n_tokens": F.lit("x"), "lang_pred": F.lit("x"), "component": F.lit(1), "seed": F.lit(1), "size": F.lit("x")})
    assert {r.n_links for r in near_duplicates.near_duplicate_classes(docs).collect()} == {0}
    assert passages.repeated_passages(docs).count() == 0
    counted = token_counts.count_tokens(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    assert counted.count() == 4 and counted.where("n_tokens > 80").count() == 4
    assert mixing.plan_mix(docs).agg(F.sum("taken")).first()[0] == 320
