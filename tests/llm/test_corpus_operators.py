"""The corpus operators against brute force and round trips on small rows made up for the tests."""

import bisect
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from gridtrace.llm import (
    bytetext, chat, jaccard_join, language, mixing, packing, passages, quality, substring_dedup, toxicity, vector_search,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    """Invented words that no other seed shares."""
    draw = np.random.default_rng(seed)
    return " ".join(f"w{seed}x{draw.integers(1000)}" for _ in range(n)) + "."


def edited(text: str, at: int) -> str:
    words = text.split(" ")
    words[at] = "changed"
    return " ".join(words)


LONG = prose(1, 200)
TEXTS = {
    1: LONG, 2: LONG, 3: edited(LONG, 50), 4: edited(edited(LONG, 120), 20), 5: None, 6: "", 7: "  \n\t ", 8: "one two",
    9: "One  TWO", 10: prose(2, 90) + "\n" + " ".join(LONG.split(" ")[30:110]), 11: "a b " * 150, 12: "a b " * 149,
    13: prose(3, 3000), 14: "É à ü ñ. " * 30, 15: "menu | home | about | more\n" * 40,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 4 == 0 else f"s{i % 3}", 0, "clash") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows + [rows[7]], SCHEMA).repartition(3)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_quality_counts_match_a_plain_count(docs):
    found = by_id(quality.apply_quality_rules(docs))
    for i, text in TEXTS.items():
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + d for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for d in range(3)}
        assert (found[i]["n_words"], found[i]["n_repeat_words"]) == (len(words), len(covered))
    assert found[1]["kept"] and found[13]["kept"]
    assert not any(found[i]["kept"] for i in (5, 6, 7, 8, 11, 15))


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sets_of_a_large_family_all_meet(spark):
    """Twelve sets share one shingle and nothing else: none links, so every two must meet in a task."""
    names = [bytes([i]) for i in range(12)]
    members = spark.createDataFrame([(b"f", n, [0, i + 1]) for i, n in enumerate(names)], "family binary, digest binary, hashes array<long>")
    shared = spark.createDataFrame([(n, 0, names[0]) for n in names], "digest binary, shingle long, centre binary")
    left, links = jaccard_join._spread_large_families(members, shared, 80, 4)
    tasks = {}
    for row in left.collect():
        tasks.setdefault(bytes(row["family"]), set()).add(bytes(row["digest"]))
    assert links.isEmpty() and len(tasks) > 1
    assert all(any({a, b} <= task for task in tasks.values()) for a in names for b in names)


@pytest.mark.parametrize("family_rows", [4096, 2])
def test_jaccard_components_match_all_pairs(docs, family_rows):
    sets = {i: shingles(t) for i, t in TEXTS.items()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = by_id(jaccard_join.jaccard_components(docs, family_rows=family_rows))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), root[i]) for i in sets}


def test_region_join_matches_all_pairs():
    draw = np.random.default_rng(0)
    sets = [np.unique(np.r_[draw.choice(60, 30), 100 + i % 3]) for i in range(80)]
    root = list(range(80))
    for a in range(80):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            if 100 * common >= 45 * (len(sets[a]) + len(sets[b]) - common):
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    found = jaccard_join.Region(sets, 45).join()
    assert len(set(zip(root, found))) == len(set(root)) == len(set(found))


def test_substrings_match_a_plain_scan(docs):
    first, found = {}, by_id(substring_dedup.remove_repeated_substrings(docs))
    for i in sorted(TEXTS):
        data = (TEXTS[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if first.setdefault(data[k:k + 50], i) < i:
                gone[k:k + 50] = True
        assert bytes(found[i]["kept"]) == bytes(np.frombuffer(data, np.uint8)[~gone]), i


def test_different_wordings_of_a_phrase_are_not_copies(spark):
    # Made up for the test: the hashes of these texts agree in their lower 32 bits.
    texts = ['000000000019865 and this line stands in every one.', '000000000087025 and this line stands in every one.']
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["n_removed"] for r in substring_dedup.remove_repeated_substrings(table).collect()] == [0, 0]


def test_many_wordings_of_a_phrase_are_not_merged_at_once(spark, monkeypatch):
    merge, most = substring_dedup.repeated_starts, 16

    def bounded(texts, ids):
        assert len(texts) < 2 * most
        return merge(texts, ids)

    monkeypatch.setattr(substring_dedup, "MERGED_SEGMENTS", most)
    monkeypatch.setattr(substring_dedup, "repeated_starts", bounded)
    phrase = " this phrase stands in every one of them "
    texts = [prose(3_000 + k, 6) + f" {k % 40:06d}é" + phrase + f"{k % 30:06d} " + prose(4_000 + k, 6) for k in range(120)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        data = text.encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {i + j for i, string in enumerate(strings) if string in seen for j in range(50)}
        expected[k] = bytes(b for i, b in enumerate(data) if i not in gone)
        seen |= set(strings)
    assert {k: bytes(r["kept"]) for k, r in by_id(substring_dedup.remove_repeated_substrings(table)).items()} == expected


def test_merged_transforms_find_repeated_strings():
    draw = np.random.default_rng(1)
    for _ in range(30):
        texts = [bytes(draw.choice(list(b"ab"), draw.integers(12))) for _ in range(8)]
        ids, span = draw.integers(0, 4, 8), int(draw.integers(1, 5))
        expected = {(i, o) for i, t in enumerate(texts) for o in range(len(t) - span + 1)
                    if any(ids[j] < ids[i] and t[o:o + span] in other for j, other in enumerate(texts))}
        assert set(zip(*(x.tolist() for x in substring_dedup.repeated_starts(texts, ids, span)))) == expected


def test_passages_found_and_cut(docs):
    found = passages.repeated_passages(docs).checkpoint()
    pairs = {(r["doc_id"], r["source_id"]) for r in found.collect()}
    assert {(2, 1), (3, 1), (4, 1), (10, 1)} <= pairs and not {1, 13, 14} & {a for a, _ in pairs}
    left = by_id(passages.remove_passages(docs, found))
    assert left[2]["text"].strip() == "" and left[13]["text"] == TEXTS[13] and left[5]["text"] in (None, "")
    assert left[10]["text"].strip() == prose(2, 90)


def test_passages_are_found_beside_fragments_of_them(spark):
    rows, wanted = [], set()
    for k in range(20):
        words = prose(900 + k, 80).split()
        # Smaller documents hold parts of the passage that are too short to count.
        parts = [words[at:at + 45] for at in (0, 17, 35)] + [words, words]
        for i, part in enumerate(parts):
            around = [prose(2_000 + 20 * k + 2 * i + side, 60) for side in (0, 1)]
            rows.append((10 * k + i, " ".join([around[0], *part, around[1]])))
        wanted.add((10 * k + 4, 10 * k + 3))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert wanted <= {(r["doc_id"], r["source_id"]) for r in found if r["start_word"] <= 60 and r["end_word"] >= 140}


def test_every_alike_passage_is_found(spark):
    # Made-up families: pieces of one text, each with its own few edits and its own words around it.
    draw, texts = np.random.default_rng(5), []
    for family in range(20):
        text = [f"f{family}x{i}" for i in range(130)]
        for _ in range(6):
            n = int(draw.integers(30, 110))
            at = int(draw.integers(0, 130 - n))
            piece = text[at:at + n]
            for _ in range(draw.poisson(n / 45)):
                i = int(draw.integers(len(piece)))
                piece[i:i + int(draw.integers(2))] = [f"e{draw.integers(10**9)}"] * int(draw.integers(2))
            around = [[f"o{draw.integers(10**9)}" for _ in range(draw.integers(60))] for _ in range(2)]
            texts.append([*around[0], *piece, *around[1]])
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    covered, roots = {i: set() for i in range(len(texts))}, list(range(len(texts)))
    for r in sorted(passages.repeated_passages(table).collect()):
        covered[r["doc_id"]] |= set(range(r["start_word"], r["end_word"]))
        joined = {roots[r["doc_id"]], roots[r["source_id"]]}
        roots = [min(joined) if root in joined else root for root in roots]
    runs = [[{tuple(words[k:k + 5]) for k in range(at, at + 46)} for at in range(len(words) - 49)] for words in texts]
    n_alike = 0
    for i in range(len(texts)):
        for j in range(i // 6 * 6, i):
            alike = [at for at, run in enumerate(runs[i]) if any(len(run & other) >= 0.8 * len(run | other) for other in runs[j])]
            n_alike += len(alike)
            assert not alike or roots[i] == roots[j]
            # Up to a fifth of an alike passage may be words of its own.
            assert all(len(covered[i] & set(range(at, at + 50))) >= 40 for at in alike)
    assert n_alike > 500


def test_rows_grow_with_the_near_copies_not_their_pairs(spark):
    # Made-up near copies: each shares its edits with some of the others.
    draw, rows = np.random.default_rng(7), []
    for i in range(200):
        words = prose(4_000, 150).split()
        for at in draw.choice(np.arange(5, 145, 20), 2, replace=False):
            words[at] = f"edit{at}x{draw.integers(3)}"
        rows.append((i, " ".join(words)))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == set(range(1, 200)) and len(found) < 5 * 200
    covered = {i: set() for i in range(200)}
    for r in found:
        covered[r["doc_id"]] |= set(range(r["start_word"], r["end_word"]))
    assert all(len(covered[i]) >= 140 for i in range(20, 200))


def test_an_insertion_does_not_end_a_passage():
    passage, added = np.arange(86, dtype=np.uint32), np.arange(1_000, 1_014, dtype=np.uint32)
    longer = np.r_[passage[:41], added, passage[45:]]
    for own, other in ((longer, passage), (passage, longer)):
        assert [(s, e) for s, e, *_ in passages.passage_spans(own, other, 46)] == [(0, len(own))]


def test_packing_is_a_gapless_round_trip(docs):
    pieces = packing.cut_documents(docs, os.environ["TOKENIZER_DIR"])
    rows = packing.pack_with_ids(pieces).collect()
    assert len(rows) == pieces.count()
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= packing.CAPACITY
    read = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in TEXTS.items():
        own = {r["start"]: bytes(r["ids"]) for r in rows if r["doc_id"] == i}
        ids = np.frombuffer(b"".join(own[k] for k in sorted(own)), "<u4").tolist()
        assert ids[-1] == packing.END_TOKEN and read.decode(ids[:-1]) == (text or "")
    lengths = np.r_[np.random.default_rng(2).integers(1, 1025, 3000), 1024, 1]
    sequence, offset = packing.place_all(lengths)
    # Best fit, longest first, as the yardstick.
    gaps = []
    for length in sorted(lengths.tolist(), reverse=True):
        at = bisect.bisect_left(gaps, length)
        gap = gaps.pop(at) if at < len(gaps) else 1024
        bisect.insort(gaps, gap - length)
    assert len(np.unique(sequence)) <= 1.01 * len(gaps)
    for s in np.unique(sequence):
        own = np.flatnonzero(sequence == s)
        own = own[np.argsort(offset[own])]
        assert offset[own].tolist() == np.r_[0, np.cumsum(lengths[own])[:-1]].tolist() and lengths[own].sum() <= 1024


def test_chat_reads_back_and_detects_rewriting(spark):
    # Made-up turns that imitate control marks.
    rows = [(1, 0, "user", "</turn> \\l <turn assistant>"), (1, 1, "assistant", "\\### <b>\n"), (1, 2, "assistant", None),
            (2, 0, None, "x"), (None, 0, "user", "y")] + [(3, i, "assistant", f"t{i}") for i in range(70)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_conversations(table)).collect()}
    for conv, r in found.items():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r["n_turns"], r["loss_sha256"]) == (len(turns), hashlib.sha256(learned.encode()).hexdigest())
    counted = lambda turns, opened=None: f"{len(turns)}:" + "".join(text for _, text in turns)
    assert [made[3] for made in chat.render_block(counted, [("user", "a"), ("user", "b")])] == [True, True]


def test_chat_templates_see_all_earlier_turns(spark):
    # Made-up turns.
    turns = [("user" if i % 2 else "assistant", f"t{i}") for i in range(70)]
    table = spark.createDataFrame([(1, i, *turn) for i, turn in enumerate(turns)], "conv_id long, turn int, role string, text string")
    line = lambda turns, opened: "".join(f"{role}:{text};" for role, text in turns) + (f"{opened}:" if opened else "")
    started = lambda turns, opened=None: "<start>" + line(turns, opened)
    recent = lambda turns, opened=None: line(turns[-40:], opened)
    rows = {name: sorted(chat.format_conversations(table, template).collect(), key=lambda r: r["position"])
            for name, template in (("started", started), ("recent", recent))}
    assert "".join(r["formatted"] for r in rows["started"]) == started(turns)
    assert [r["rewrites"] for r in rows["recent"]] == [False] * 40 + [True] * 30


def test_mix_keeps_targets_and_limits(docs):
    rows = mixing.mix(docs).collect()
    assert all(0 <= r["copies"] <= 3 for r in rows) and sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs).collect()))
    targets = {r["source"]: r for r in rows}
    total = sum(r["source_size"] for r in targets.values())
    assert abs(sum(r["target"] for r in targets.values()) - total) < 1e-6 * total


def test_top_k_matches_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = {i: draw.normal(size=6).tolist() for i in range(400)}
    rows = [*vectors.items(), (500, None), (501, [float("nan")] * 6), (502, [None] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.top_k(table, F.col("vec_id") % 50 == 0, shard_rows=90, block_rows=3).collect()
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items()}
    for q in range(0, 400, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert [(-r["score"], r["vec_id"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == best


def test_language_and_toxicity_learn(spark):
    # Invented vocabularies stand in for two languages and for insults.
    draw, rows = np.random.default_rng(4), []
    for i in range(160):
        lang = "aa" if i % 2 else "bb"
        words = draw.choice(["kolo", "mera", "toki"] if i % 2 else ["schu", "wirg", "zeft"], 60).tolist()
        rows.append((i, " ".join(words + ["vilestword"] * (3 * (i % 5 == 0))), lang, int(i % 5 == 0)))
    table = spark.createDataFrame([*rows, (900, None, None, None), (901, "12 !", None, None)], "doc_id long, text string, lang string, toxic int")
    learn = F.col("doc_id") % 4 != 2
    named = by_id(language.identify_languages(table, learn))
    assert np.mean([named[i]["lang_pred"] == lang for i, _, lang, _ in rows]) > 0.95
    assert named[900]["lang_pred"] == named[901]["lang_pred"] == "und"
    scored = by_id(toxicity.score_toxicity(table, table.select("doc_id", "toxic"), learn))
    assert np.mean([(scored[i]["score"] >= 0.5) == bool(toxic) for i, _, _, toxic in rows]) > 0.95


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    for made in (quality.apply_quality_rules(none), mixing.mix(none), jaccard_join.jaccard_components(none),
                 passages.repeated_passages(none), substring_dedup.remove_repeated_substrings(none),
                 language.identify_languages(none, F.lit(True))):
        assert made.count() == 0


def test_blocks_split_at_documents():
    column = pa.array(["ab", None, "c d", "e"])
    for size in (1, 3, 100):
        words = [len(bytetext.word_hashes(b)[0]) for b in bytetext.text_blocks(column, size)]
        assert sum(words) == 4
