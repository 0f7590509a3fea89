"""Corpus operators against plain Python on small tables with odd rows."""

import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from claimflow.llm import (components, decontamination, language_models, languages, licenses, lines, mixing, queries, simhash,
                           token_codes, url_rules, vectors)

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    return WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(100, 99), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(spark, links).collect()}
    assert found == {i: 0 for i in range(21)} | {99: 99, 100: 99}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "A b C d e f".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(4)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 4)
    assert simhash.fingerprint("A b\tC  d e f") % 2**64 == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_close_pairs_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(-2**63, 2**63 - 1, 40)
    flipped = [int(np.int64(b) ^ np.int64(sum(1 << int(i) for i in rng.choice(63, k, replace=False)))) for b in base for k in (1, 2, 3, 4, 5)]
    prints = sorted({*map(int, base), *flipped, 0, 1, -1})
    expected = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    found = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "print long")).collect()
    assert {(r.a, r.b) for r in found} == expected


def test_close_pairs_send_no_table_through_the_driver(spark):
    prints = simhash.materialize(spark.range(50).toDF("print"), spark, "prints")
    plan = simhash.close_pairs(prints)._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_near_duplicates_keep_one_row_of_each_group(spark, odd_docs, no_docs):
    rows = simhash.near_duplicates(spark, odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.component_id for r in rows if r.doc_id in (200, 201, 202)} == {200}
    kept = simhash.drop_near_duplicates(spark, odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({r.component_id for r in rows})
    assert simhash.drop_near_duplicates(spark, no_docs).count() == 0


@pytest.mark.parametrize("length", [3, 10])
def test_benchmark_hits_equal_a_scan(spark, odd_docs, length):
    bench = spark.createDataFrame([(1, "Past the OLD mill and the children watch the boats go by"), (2, "enfants regardent"), (3, None), (4, "!"),
                                   (None, "word word word"), (5, "the old mill and the children watch the boats go by in")], "item_id long, text string")
    windows = {}
    for item in bench.collect():
        words = plain(item.text)
        size = min(length, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[at:at + size]), set()).add(item.item_id)
    expected = {}
    for doc in odd_docs.collect():
        words, hit = plain(doc.text), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
        if hit:
            expected[doc.doc_id, doc.text] = len(hit)
    hits = decontamination.benchmark_hits(spark, odd_docs, bench, length).collect()
    assert sorted(sum(s.end - s.first for s in h.spans) for h in hits) == sorted(expected.values())
    clean = decontamination.decontaminate(spark, odd_docs, bench, length)
    assert clean.columns == odd_docs.columns
    assert clean.count() == sum((d.doc_id, d.text) not in expected for d in odd_docs.collect())


def test_spans_are_cut_out_of_texts(spark):
    docs = spark.createDataFrame([(1, "- One two, THREE four; five"), (2, "nothing here"), (3, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "two three")], "item_id long, text string")
    found = decontamination.decontaminate(spark, docs, bench, remove="spans").orderBy("doc_id").collect()
    assert [r.text for r in found] == ["- One four; five", "nothing here", None]
    assert decontamination.decontaminate(spark, docs, bench.limit(0)).count() == 3


def test_mix_meets_targets(spark, odd_docs, no_docs):
    rows = [(i, "w " * (i % 17 + 1), "abc"[i % 7 % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan, _ = mixing.mix_plan(spark, docs, (3, 1, 2), 1.5, 2)
    got = plan.collect()
    for source in "abc":
        own = [r for r in got if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 17
    assert abs(sum({r.source: r.target for r in got}.values()) - 1.5 * sum(r.size for r in got)) < 1e-6
    assert max(r.copies for r in got) <= 2
    repeated = mixing.mixed(spark, docs, (3, 1, 2), 1.5, 2)
    assert Counter(r.doc_id for r in repeated.collect()) == Counter({r.doc_id: r.copies for r in got if r.copies})
    assert mixing.mixed(spark, odd_docs, (3, 1, 2), 1.5, 2).columns == odd_docs.columns
    assert mixing.mixed(spark, no_docs).count() == 0


def test_longer_documents_are_taken_more_often_and_targets_are_met(spark, tmp_path):
    """Source a is large, so that b and c are wanted twice over."""
    rows = [(i, "word " * (i * 37 % 800 + 1), "a" if i % 10 else "bc"[i // 10 % 2]) for i in range(4000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    source = {i: s for i, _, s in rows}
    got = queries.mixed_sources(spark, str(tmp_path)).collect()
    for name in "abc":
        own = [r for r in got if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 800
        assert name == "a" or own[0].target == 2 * own[0].source_size
    copies = [[r.taken / r.size for r in got if source[r.doc_id] == "a" and r.size // 400 == k] for k in (0, 1)]
    assert sum(copies[1]) / len(copies[1]) > 1.1 * sum(copies[0]) / len(copies[0])


def test_preferred_documents_are_taken_more_often(spark):
    docs = spark.createDataFrame([(i, "w w w", "a", float(i % 2 * 3 + 1)) for i in range(4000)], "doc_id long, text string, source string, liking double")
    plan, _ = mixing.mix_plan(spark, docs, share=0.4, preference="liking")
    copies = {k: sum(r.copies for r in plan.collect() if r.doc_id % 2 == k) for k in (0, 1)}
    assert abs(sum(copies.values()) - 1600) <= 1
    assert 3 < copies[1] / copies[0] < 5


def test_codes_are_read_back_and_addressed():
    rng = np.random.default_rng(1)
    for ids in ([0], rng.integers(0, 50_257, 3000), rng.integers(0, 2**32, 1500), rng.integers(0, 300, 513)):
        ids = np.array(ids, "<u4")
        levels = token_codes.encode_ids(ids)
        assert (token_codes.decode_ids(levels) == ids).all()
        assert [token_codes.id_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_token_files_hold_all_documents_in_order(spark, odd_docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    codes = token_codes.read_codes(spark, token_codes.write_codes(spark, odd_docs, path))
    rows = codes.select("doc_id", "start", "n_tokens", token_codes.ids_crc32(codes["levels"]).alias("crc")).orderBy("start").collect()
    docs = odd_docs.collect()
    assert [r.doc_id for r in rows] == sorted((d.doc_id for d in docs), key=lambda i: (i is not None, i or 0))
    crc = lambda text: zlib.crc32(np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes())
    assert Counter(r.crc for r in rows) == Counter(crc(d.text) for d in docs)
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    assert token_codes.read_codes(spark, token_codes.write_codes(spark, no_docs, path)).count() == 0


def test_special_strings_in_texts_are_encoded_as_the_library_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["<|endoftext|>", "made up <|endoftext|> text", "end<|endoftext|>end", " <|endoftext|>  <|endoftext|>\n", "<|endof text|>"]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in token_codes.WordwiseEncoder(path).encode(texts)] == expected


def test_texts_between_blanks_are_encoded_as_in_the_whole():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = np.random.default_rng(3)
    parts = ["a", "b's", " ", "  ", "\n", "\t", "don't", "12", "é", "!", "   ", "　", "日本", "'", "\x85", "٣", " \n"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(5000)]
    tokenizer = Tokenizer.from_file(path)
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in token_codes.WordwiseEncoder(path).encode(texts)] == expected


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 20))
    values = [c + rng.normal(size=20) * s for c in centres for s in (0, 0, .05, .1, .2, .3, .4)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(values)]
    odd = [(500, None, 1), (501, [0.0] * 20, 1), (502, [float("nan")] * 20, 1), (503, [1.0, None], 1), (504, values[0].tolist(), None), (505, [], 0),
           (506, [1.0, 2.0], 0), (507, [2.0, 4.0], 0)]
    found = {r.vec_id: r for r in vectors.near_vectors(spark, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), tile=16).collect()}
    unit = np.array([v / np.linalg.norm(v) for v in values])
    linked = (unit @ unit.T >= .93) & np.equal.outer(np.arange(len(unit)) % 2, np.arange(len(unit)) % 2) & ~np.eye(len(unit), dtype=bool)
    assert [found[i].n_links for i in range(len(unit))] == linked.sum(1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(500, 506))
    assert (found[507].component_id, found[507].kept) == (506, False)


def test_languages_of_held_out_texts(spark, odd_docs, no_docs):
    model = languages.learn_languages(spark, odd_docs.where("doc_id % 2 = 0"))
    docs = odd_docs.select("doc_id", "text", "lang", languages.predicted_language(spark, model, odd_docs["text"]).alias("is")).collect()
    assert all(d["is"].lang == d.lang for d in docs if d.doc_id is not None and d.doc_id < 200 and d.doc_id % 2)
    assert {d["is"].lang for d in docs if d.doc_id in (200, 201, 202, 203)} == {"und"}
    assert all(0 <= d["is"].score <= 1 for d in docs)
    assert languages.learn_languages(spark, no_docs).predict("text") == ("und", 0.0)


def test_copies_do_not_thin_out_the_drawn_texts(spark):
    rows = [("copy", "en")] * 5000 + [(f"text {i}", "en") for i in range(400)]
    drawn = languages.draw_texts(spark, spark.createDataFrame(rows, "text string, lang string"), 200)
    assert 150 < drawn.count() < 250


def test_scores_equal_their_formula(spark, odd_docs, no_docs):
    model, counts, arcs = language_models.learn(spark, odd_docs.where("doc_id < 150").select("text"), frequent=8, states=4)
    tokens = lambda text: [*(text or "").encode().lower().split(), b""]
    seen = Counter(t for d in odd_docs.collect() if d.doc_id is not None and d.doc_id < 150 for t in tokens(d.text))
    room = sum(seen.values()) + len(seen) + 1
    expected = Counter((d.doc_id, len(t := tokens(d.text)), sum(w in seen for w in t), round(sum(math.log10((seen[w] + 1) / room) for w in t), 3)) for d in odd_docs.collect())
    scores = language_models.score_texts(spark, odd_docs, model, counts, arcs).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in scores) == expected
    assert all(r.score < 0 for r in scores)
    pairs = Counter(p for d in odd_docs.collect() if d.doc_id is not None and d.doc_id < 150 for p in zip([b"", *tokens(d.text)], tokens(d.text)))
    root = lambda w: (seen[w] - 0.5 if w in seen else 0.5) / sum(seen.values())
    after = {v: [w for x, w in pairs if x == v] for v in seen}
    taken = {v: sum(pairs[v, w] - 0.5 for w in after[v]) / seen[v] for v in seen}
    left = {v: (1 - taken[v]) / (1 - sum(map(root, after[v]))) for v in seen}
    chance = lambda v, w: (pairs[v, w] - 0.5) / seen[v] if (v, w) in pairs else left.get(v, 1) * root(w)
    whole = Counter((d.doc_id, round(sum(math.log10(chance(*p)) for p in zip([b"", *tokens(d.text)], tokens(d.text))), 3)) for d in odd_docs.collect())
    assert Counter((r.doc_id, round(r.score, 3)) for r in scores) == whole
    for word, at in model.place.items():
        outside = 10 ** model.failure[at] * (1 - sum(map(root, after[word])))
        assert abs(taken[word] + outside - 1) < 1e-9
    empty, *none = language_models.learn(spark, no_docs.select("text"))
    assert language_models.score_texts(spark, odd_docs, empty, *none).where("n_known = 0").count() == odd_docs.count()


def test_one_of_each_group_of_lines_stays(spark, odd_docs, no_docs):
    text = "one two three four five six seven eight nine ten " * 4
    docs = spark.createDataFrame([(1, f"{text}\nshort line"), (2, f"a b\n{text.replace('nine', 'NINE')}"), (3, text.replace("two", "too", 1)), (4, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in lines.drop_repeated_lines(spark, docs).collect()}
    assert [found[i].n_dropped for i in (1, 2, 3)] == [0, 1, 1]
    assert (found[2].text, found[3].text, found[4].text) == ("a b", "", None)
    odd = lines.drop_repeated_lines(spark, odd_docs)
    assert odd.count() == odd_docs.count()
    assert odd.where("text like '%shared line%'").count() == 1
    assert lines.drop_repeated_lines(spark, no_docs).count() == 0


def test_columns_with_the_names_of_counts_are_replaced(spark):
    docs = spark.createDataFrame([(1, "one\none", "x", 7), (2, None, "y", 8)], "doc_id long, text string, n_lines string, n_dropped int")
    found = lines.drop_repeated_lines(spark, docs)
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert {tuple(r) for r in found.collect()} == {(1, "one", 2, 1), (2, None, 0, 0)}


def test_short_lines_are_dropped_when_equal_only(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.\n\nhome"), (2, "all  rights reserved.\n\nHome"), (3, "no rights reserved.\n \nhome page")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark, docs).collect()}
    assert found == {1: "All rights reserved.\n\nhome", 2: "", 3: "no rights reserved.\n \nhome page"}


def test_near_copies_among_reordered_lines_are_linked(spark):
    words = [f"w{i}" for i in range(20)]
    rng = np.random.default_rng(6)
    rows = [words, [*words[:18], "w19", "w18"], *[rng.permutation(words).tolist() for _ in range(8)]]
    docs = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id long, text string")
    assert [r.doc_id for r in lines.drop_repeated_lines(spark, docs).where("n_dropped > 0").collect()] == [1]


def test_all_lines_of_enough_similarity_are_linked(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(60):
        line = [f"w{x}" for x in rng.integers(0, 300, rng.integers(5, 40))]
        rows.append(line)
        for share in (0.1, 0.2, 0.25):
            near = list(line)
            for at in rng.choice(len(line), int(share * len(line)), replace=False):
                near[at:at + 1] = [[], ["new"], [near[at] if at < len(near) else "end", "more"]][rng.integers(3)]
            rows.append(near)

    def edits(a, b):
        last = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            now = [i]
            for j, y in enumerate(b, 1):
                now.append(min(last[j] + 1, now[-1] + 1, last[j - 1] + (x != y)))
            last = now
        return last[-1]

    group = list(range(len(rows)))
    for j, b in enumerate(rows):
        for i, a in enumerate(rows[:j]):
            if min(len(a), len(b)) >= 5 and (a == b or edits(a, b) <= 0.2 * max(len(a), len(b)) + 1e-9):
                group = [group[i] if g == group[j] else g for g in group]
    expected = {i for i in range(len(rows)) if len(rows[i]) < 5 or group.index(group[i]) == i}
    docs = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id long, text string")
    assert {r.doc_id for r in lines.drop_repeated_lines(spark, docs).where("n_dropped = 0").collect()} == expected


def test_urls_are_judged_by_the_longest_rule_and_by_mined_ones(spark):
    urls = [None, "no scheme", "http://A.Net/x", "http://example.net/en/1", "http://net", "http://badnet/x", "https://s.example.net?x=/en/"]
    urls += [f"http://h{i}.net/casino/{i}" for i in range(20)] + ["http://z.org/casino/7", "http://z.org/news/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]
    got = {r.page_id: r for r in url_rules.judge_urls(spark, pages, rules, min_support=0.1).collect()}
    assert [got[i].rule for i in range(7)] == [None, None, "net/", "example.net/en/", None, None, None]
    assert (got[2].host, got[2].path, got[0].host, got[6].path) == ("a.net", "/x", "", "")
    assert (got[27].verdict, got[28].verdict) == ("block", "allow")
    assert url_rules.judge_urls(spark, pages.limit(0), rules).count() == 0


def test_words_of_a_site_template_are_one_item(spark):
    template = "-".join(f"w{i}" for i in range(30))
    urls = [f"http://a.net/{template}/{i}" for i in range(40)] + [f"http://b.example.net/en/good/{i}" for i in range(40)]
    urls += [f"http://c.org/{template}/1", "http://c.org/w7/1", "http://c.org/good/w7", "http://c.org/other"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(spark, pages, [("net/", "block"), ("example.net/en/", "allow")], min_support=0.1).collect()}
    assert [got[i] for i in (80, 81, 83)] == ["block", "block", "allow"]
    assert len(got) == len(urls)


def test_mined_url_rules_equal_a_count_of_all_combinations(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(120):
        tokens = {t for t in "abcd" if rng.random() < 0.5}
        tokens |= {"e", "f"} if "a" in tokens else set()  # always together with a
        rows.append((sorted(tokens), "block" if ("b" in tokens) == (rng.random() < 0.9) else "allow"))
    labelled = spark.createDataFrame(rows, "tokens array<string>, verdict string")
    groups = url_rules.token_groups(labelled, 0.05)
    assert {(r.token, r.group) for r in groups.collect()} == {("a", "a"), ("e", "a"), ("f", "a"), ("b", "b"), ("c", "c"), ("d", "d")}
    expected = {}
    for size in range(1, 5):
        for need in combinations("abcd", size):
            held = [v for t, v in rows if set(need) <= set(t)]
            for verdict in ("allow", "block"):
                n, every = held.count(verdict), sum(v == verdict for _, v in rows)
                if n >= 0.05 * len(rows) and n / len(held) >= 0.6 and n / len(held) > every / len(rows):
                    expected[need, verdict] = (n / len(held), n / len(rows))
    mined = {(tuple(sorted(r.antecedent)), r.verdict): (r.confidence, r.support) for r in url_rules.mine_rules(labelled, groups, 0.05, 0.6).collect()}
    assert mined.keys() == expected.keys() and len(mined) > 3
    assert all(mined[k] == pytest.approx(expected[k]) for k in mined)


def test_notices_equal_a_search_of_every_passage(spark):
    rng = random.Random(5)
    notices = licenses.NOTICES
    filler = "the film was released in may critics at a university said this work of art came under review for all".split()
    texts = ["The film was released in May. Critics at MIT said a license to drive came under review."]
    for i in range(60):
        words = plain(notices[i % len(notices)][1])
        for _ in range(rng.choice([0, 0, 1, 3, 8])):  # other words between, or in the place of, those of the notice
            words[rng.randrange(len(words))] = rng.choice(filler)
            words.insert(rng.randrange(len(words)), rng.choice(filler))
        around = [[rng.choice(filler) for _ in range(rng.choice([0, 5, 150, 700]))] for _ in range(2)]
        texts.append(" ".join([*around[0], *words, *around[1]]))
    expected = set()
    for doc_id, text in enumerate(texts):
        words = plain(text)
        for label, notice in notices:
            has = plain(notice)
            length = math.ceil(len(has) / 0.9)
            best = max(len(set(words[at:at + length]) & set(has)) for at in range(len(words)))
            if best >= math.ceil(len(set(has)) * 0.9 - 1e-9):
                expected.add((doc_id, label))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.label) for r in licenses.find_notices(spark, docs, licenses.notice_table(spark)).collect()}
    assert got == expected and len(got) > 25 and not any(d == 0 for d, _ in got)


def test_licences_by_phrase_and_notice(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "x MIT License, mit license"), (2, "Licensed under\nCC BY-NC 4.0."), (3, "my license"), (4, None),
                                  (5, "released under the new license")], "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.license_scan(spark, docs).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (2, 1, 3, "mit")
    assert (got[2].base_labels, got[2].labels, got[2].score) == ("", "cc-by-nc", 1.0)
    assert {(got[i].n_base, got[i].labels, got[i].first_word) for i in (3, 4, 5)} == {(0, "", None)}
    assert licenses.license_scan(spark, odd_docs).count() == odd_docs.count()
    assert licenses.license_scan(spark, no_docs).count() == 0
