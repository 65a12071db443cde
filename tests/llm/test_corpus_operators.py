"""Corpus operators against brute force, the tokenizer library and exact round trips on small rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from claimsmith.llm import chat_format as chat
from claimsmith.llm import contamination, languages, near_duplicates, packing, repeated_passages, sharding, tokens, vector_search
from claimsmith.llm import language_model as lm
from claimsmith.llm.jobs import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EXTRA = "doc string, id string, lang string, n int, key string, sums string"


def words(rng: random.Random, count: int, start: str = "w") -> list[str]:
    return [f"{start}{rng.randrange(5000)}" for _ in range(count)]


def table(spark, texts: list[str | None], langs: list[str | None] | None = None):
    """Documents with columns whose names clash with those the operators use inside."""
    rows = [(i, t, None, None, langs[i] if langs else None, None, None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {EXTRA}")


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    base = words(rng, 120)
    edited = [*base[:60], "changed", *base[61:]]
    long = " ".join(words(rng, 30_000))
    return [None, "", " \t\n", "one", "ONE", " ".join(base), " ".join(base).upper(), " ".join(edited), "\n".join(base), long, long + " end",
            "é ß 汉字 it's we'll <|endoftext|> 12'34  \n\n x", " ".join(words(rng, 60, "z") + base[:55]), "a b c d", "a b c d"]


def test_near_duplicates_equal_brute_force(spark, odd_texts):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, odd_texts)).collect()}
    sets = []
    for text in odd_texts:
        w = WORD.findall((text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    assert [got[i].component_id for i in range(len(sets))] == root
    assert [got[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert all(r.kept == (r.component_id == r.doc_id) for r in got.values())
    assert near_duplicates.near_duplicates(table(spark, [])).count() == 0


def test_a_large_group_of_near_copies_is_one_component(spark):
    rng = random.Random(1)
    base = words(rng, 150)
    copies = [" ".join(w if i != at else f"new{at}" for i, w in enumerate(base)) for at in range(60)]
    got = near_duplicates.near_duplicates(table(spark, [*copies, " ".join(base), " ".join(words(rng, 150))])).collect()
    assert {r.component_id for r in got if r.doc_id <= 60} == {0} and max(r.component_id for r in got) == 61


def test_pairs_are_found_among_many_texts_with_the_same_boilerplate(spark):
    """2,000 texts are 0.8 alike through their boilerplate; each has one partner at about 0.88."""
    rng = random.Random(8)
    boilerplate = words(rng, 180)
    texts = []
    for pair in range(1000):
        shared = [f"p{pair}x{i}" for i in range(9)]
        texts += [" ".join([*boilerplate, *shared, *(f"own{pair}{side}{i}" for i in range(13))]) for side in "ab"]
    got = near_duplicates.near_duplicates(table(spark, texts)).collect()
    assert [r.component_id for r in sorted(got, key=lambda r: r.doc_id)] == [i - i % 2 for i in range(2000)]


def test_the_pipeline_keeps_one_of_two_documents_from_80_percent(spark):
    base = [f"b{i}" for i in range(104)]
    docs = table(spark, [" ".join(base), " ".join([*base[:93], *(f"n{i}" for i in range(11))])])  # 89 of 111 shingles in common
    assert near_duplicates.near_duplicates(docs, percent=85).where("kept").count() == 2
    assert [r.doc_id for r in corpus_pipeline.one_of_near_copies(spark, docs, "").collect()] == [0]
    assert (near_duplicates.band_width(85), near_duplicates.most_differing(85)) == (4, 21) and near_duplicates.band_width(80) == 3


def test_superminhash_estimates_similarity():
    rng = np.random.default_rng(0)
    shared, own = (rng.integers(0, 2**63, (300, n)).astype(np.uint64) for n in (80, 20))
    first = np.arange(0, 300 * 90 + 1, 90)
    a, b = (near_duplicates.super_minhash(np.concatenate([shared, part], axis=1).ravel(), first) for part in (own[:, :10], own[:, 10:]))
    assert abs((a == b).mean() - 80 / 100) < 0.01


def test_repeated_passages_equal_brute_force(spark, odd_texts):
    got = {r.doc_id: r for r in repeated_passages.without_repeats(table(spark, odd_texts), separator=" ").collect()}
    seen: set[tuple[str, ...]] = set()
    for i, text in enumerate(odd_texts):
        w = WORD.findall(text or "")
        windows = [tuple(w[k : k + 50]) for k in range(len(w) - 49)]
        gone = {at for k, x in enumerate(windows) if x in seen for at in range(k, k + 50)}
        seen.update(windows)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept_text == " ".join(x for at, x in enumerate(w) if at not in gone)


def test_kept_words_keep_their_white_space(spark):
    repeated = " ".join(f"r{i}" for i in range(50))
    rows = repeated_passages.without_repeats(table(spark, [repeated, f"a\n b\t{repeated}  c "])).orderBy("doc_id").collect()
    assert rows[1].kept_text == "a\n b\tc " and rows[0].kept_text == repeated


def test_token_counts_and_ids_equal_the_library(spark, odd_texts):
    library = Tokenizer.from_file(tokenizer_path())
    rng = random.Random(2)
    signs = ["'", "s", "ll", "ve", " ", "\n", "7", "é", "!", "<|endoftext|>", " ", "The", "\t"]
    texts = [*odd_texts, *("".join(rng.choices(signs, k=rng.randrange(25))) for _ in range(500))]
    wanted = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    got = {r.doc_id: r for r in tokens.token_counts(table(spark, texts), tokenizer_path()).collect()}
    assert [got[i].n_tokens for i in range(len(texts))] == [len(ids) for ids in wanted]
    assert got[9].over_limit and not got[3].over_limit and got[11].n_bytes == len(texts[11].encode())
    ids, first = packing.TextEncoder(tokenizer_path()).encode_column(pa.array(texts))
    assert all(ids[a:b].tolist() == w for a, b, w in zip(first[:-1], first[1:], wanted, strict=True))


def test_chunk_maps_compose_in_any_grouping(monkeypatch):
    counter = tokens.TextCounter(tokenizer_path())
    text = "it's  a 'test'\n\n of12 chunks, which   cut words anywhere!! " * 3
    whole = counter.counted(text.encode())
    for size in (1, 3, 7, 50):
        monkeypatch.setattr(tokens, "CHUNK_CHARS", size)
        assert counter.count_long(text) == whole


def test_packing_places_every_token_once(spark, odd_texts):
    rows = packing.packed(table(spark, odd_texts), tokenizer_path(), sequence=256).toPandas()
    library = Tokenizer.from_file(tokenizer_path())
    for i, text in enumerate(odd_texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = rows[rows.doc_id == i].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length, strict=True)] == own.ids_crc32.tolist()
    inside = rows.sort_values(["sequence_id", "offset"])
    assert (inside.offset == inside.groupby("sequence_id").length.cumsum() - inside.length).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 256


def test_patterns_cut_what_is_wanted_from_few_lengths():
    demand = {45: 97, 36: 610, 31: 395, 14: 211}  # the classic cutting-stock example: 453 rolls of 100 suffice
    found = packing.patterns(demand, 100)
    cut = {size: sum(p.get(size, 0) * times for p, times in found) for size in demand}
    assert cut == demand and sum(times for _, times in found) <= 454
    assert all(sum(size * n for size, n in p.items()) <= 100 for p, _ in found) and packing.patterns({}, 100) == []


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [rng.normal(size=8).round(1).tolist() for _ in range(300)] + [[1.0] * 8] * 40
    rows = [(i, v, i) for i, v in enumerate(vectors)] + [(900, None, 0), (901, [float("nan")] * 8, 0), (902, [None] * 8, 0), (920, [], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int")
    got = vector_search.nearest(df, F.col("vec_id") % 20 == 0, k=5).collect()
    whole = np.floor(64 * np.array(vectors)).astype(int)
    for q in range(0, len(vectors), 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != q][:5]
        assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == [(i, scores[i]) for i in best]
    assert max(r.query_id for r in got) < 900


def test_a_search_looks_up_few_vectors_at_a_time():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 10, (4096, 64))
    tracemalloc.start()
    at, to, score = vector_search.best_of_shard(np.arange(1024), vectors[:1024], np.arange(4096), vectors, 20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300e6
    scores = vectors @ vectors[7]
    assert to[at == 7].tolist() == [i for i in np.lexsort((np.arange(4096), -scores)) if i != 7][:20]
    assert score[at == 7].tolist() == scores[to[at == 7]].tolist()


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(4)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["tion", "eau", "oi"], "dd": ["ció", "ñe", "rr"]}
    texts, langs = [], []
    for i in range(200):
        lang = list(syllables)[i % 4]
        texts.append(" ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(12)))
        langs.append(lang)
    docs = table(spark, [*texts, None, "", "123 !?"], [*langs, "aa", None, "bb"])
    got = {r.doc_id: r for r in languages.identify(docs, F.col("doc_id") < 100).collect()}
    assert all(got[i].lang_pred == langs[i] and 0 <= got[i].score <= 1 for i in range(100, 200))
    assert [got[i].lang_pred for i in (200, 201, 202)] == ["und"] * 3
    assert {r.lang_pred for r in languages.identify(docs, F.lit(False)).collect()} == {"und"}


def test_documents_stay_when_no_language_can_be_learned(spark):
    texts = ["a text without a label", None, "123 !?", "ein anderer Text"]
    for langs in (None, [None, None, "en", None], ["en", None, None, "de"]):
        kept = corpus_pipeline.known_language(spark, table(spark, texts, langs), "")
        assert sorted(r.doc_id for r in kept.collect()) == [0, 3]


def test_the_pipeline_cuts_repeated_passages_beside_any_column(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, passage, 0, "x", 1), (2, f"new {passage} end", 0, "y", 2), (3, passage, 0, "z", 3), (4, None, 0, None, None)],
                                 "doc_id long, text string, n_chars long, kept_text string, emptied int")
    got = corpus_pipeline.without_repeated_passages(spark, docs, "")
    assert got.columns == docs.columns
    rows = {r.doc_id: (" ".join((r.text or "").split()), r.kept_text, r.emptied) for r in got.collect()}
    assert rows == {1: (passage, "x", 1), 2: ("new end", "y", 2), 4: ("", None, None)}


def test_scores_are_log_probabilities(spark, odd_texts):
    got = {r.doc_id: r for r in lm.scored(table(spark, odd_texts), F.col("doc_id") != 7).collect()}
    counts: dict[str, int] = {}
    split = [[*WORD.findall((t or "").lower()), "\n"] for t in odd_texts]
    for i, text in enumerate(split):
        for word in text if i != 7 else []:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i, text in enumerate(split):
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in text)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(text), sum(w in counts for w in text), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert got[7].score > got[7].base_score


def test_scores_follow_arcs_and_failures_of_a_proper_distribution(spark, monkeypatch):
    """Every n-gram seen twice is a state, also where it is less than one in 131,072 of all."""
    monkeypatch.setattr(lm, "BUCKET_GRAMS", 100_000)
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abcde", weights=[5, 4, 3, 2, 1], k=200)) for _ in range(20)]
    texts += ["rare pair here", "a rare pair here", " ".join(rng.choices("abcde", k=400_000)), "a rare pair b never met", "", None]
    split = [[*(t or "").split(), "\n"] for t in texts]
    learned = len(texts) - 3
    counts = [Counter(tuple(t[i : i + n]) for t in split[:learned] for i in range(len(t) - n + 1)) for n in (1, 2, 3)]
    total, kinds = sum(counts[0].values()), len(counts[0])
    own: dict[tuple[str, ...], float] = Counter()
    for grams in counts[1:]:
        for gram, n in grams.items():
            own[gram[:-1]] += n - 0.5 if n >= 2 else 0

    def chance(before: tuple[str, ...], word: str) -> float:
        if not before:
            return (counts[0][word,] - 0.5 if counts[0][word,] else 0.5 * kinds) / total
        times, n = counts[len(before) - 1][before], counts[len(before)][*before, word]
        if times < 2:
            return chance(before[1:], word)
        return (n - 0.5 if n >= 2 else 0) / times + (1 - own[before] / times) * chance(before[1:], word)

    for before in (("a", "b"), ("rare", "pair"), ("e",), ()):
        assert sum(chance(before, w) for w in [*(w for w, in counts[0]), "unseen"]) == pytest.approx(1)
    got = {r.doc_id: r.score for r in lm.scored(table(spark, texts), F.col("doc_id") < learned).collect()}
    for i, text in enumerate(split):
        wanted = sum(np.log10(max(chance(tuple(text[max(at - 2, 0) : at]), w), 1e-300)) for at, w in enumerate(text))
        assert got[i] == pytest.approx(wanted, rel=1e-6), i
    assert {r.score for r in lm.scored(table(spark, texts[-3:]), F.lit(False)).collect()} == {0.0}


def test_every_row_is_scored_whatever_its_key(spark):
    """Rows with the same key or none keep their own score, also beside columns named like the results."""
    docs = spark.createDataFrame([(1, "a b a b", 5), (1, "b", 5), (None, "a b", 5), (None, None, None)], "doc_id long, text string, score int")
    got = lm.scored(docs, F.col("doc_id") == 1).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in got) == [(0, 1, 1), (0, 3, 3), (1, 2, 2), (1, 5, 5)]
    assert all(r.score < 0 for r in got)
    assert lm.scored(docs.limit(0), F.lit(True)).count() == 0


def test_shards_are_even_gapless_and_repeatable(spark, odd_texts):
    docs = table(spark, odd_texts * 7)
    rows = sharding.shuffled_shards(docs, 4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(odd_texts) * 7))
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert {r.doc_id: (r.shard, r.slot) for r in rows} == {r.doc_id: (r.shard, r.slot) for r in sharding.shuffled_shards(docs, 4).collect()}
    assert sharding.shuffled_shards(docs.limit(0), 4).count() == 0


def test_shards_depend_on_the_seed_and_not_on_partitions_or_old_shards(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    dealt = []
    for parts in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        again = docs.repartition(int(parts)).withColumns({"shard": F.lit(9), "slot": F.lit("old")})
        dealt.append({r.doc_id: (r.shard, r.slot) for r in sharding.shuffled_shards(again, 4).collect()})
    assert dealt[0] == dealt[1] and {shard for shard, _ in dealt[0].values()} == {0, 1, 2, 3}


def test_reparameterised_questions_are_found(spark):
    item = "A train leaves the old station and Anna rides 30 km in 2 hours while Ben waits for Anna near the big gate"
    other = item.replace("30", "45").replace("Anna", "Clara").replace("Ben", "Otto")
    mixed = item.replace("Anna rides", "Clara rides")  # one name became two, but 14 words in a row are the item's own
    clean = "The quick answer is that nobody here has ever asked about trains or gates or waiting for 30 km at all"
    docs = table(spark, [f"Before it all. {item} and after", f"Some text first, {other}.", mixed, clean, None, "", item.upper()[:20]])
    items = spark.createDataFrame([(1, item, 0), (1, item, 0), (2, None, 0), (3, "too short", 0)], "item_id long, text string, doc int")
    got = {r.doc_id: r for r in contamination.leaks(docs, items).collect()}
    assert {i: r.changed for i, r in got.items()} == {0: False, 1: True, 2: True} and got[0].run_words >= 20 and got[2].run_words == 18


def test_slots_with_two_meanings_end_a_stretch_and_not_the_search(spark):
    item = "Take the box with 5 red pens and then 5 blue pens and also 5 green pens for school"
    long = "If you buy 2 apples and 2 pears at the market near the old town hall and eat one of them how many are left"
    docs = table(spark, [item.replace("5 red", "6 red").replace("5 blue", "7 blue"), item.replace("5", "6"), long.replace("2 apples", "3 apples").replace("2 pears", "5 pears")])
    got = contamination.leaks(docs, spark.createDataFrame([(1, item), (2, long)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in got} == {(1, 1, True), (2, 2, True)}  # in the first, no stretch has 12 words


def test_exact_copies_of_items_of_any_length_are_found(spark):
    """Items of 1 to 30 words, of text or of numbers, against a search of every document."""
    rng = random.Random(12)
    items = [(n, " ".join(words(rng, n, "word"))) for n in range(1, 31)] + [(50, "What is 7 times 8 minus 5"), (51, " ".join(map(str, range(12)))), (52, None), (53, " ")]
    around = [" ".join(words(rng, 15, "other")) for _ in items]
    texts = [f"{a} {text or ''}\n {a}" for a, (_, text) in zip(around, items)] + [f"{a} {text}x" for a, (_, text) in zip(around, items[:5])] + [None, "", "7 times"]
    got = {(r.doc_id, r.item_id) for r in contamination.leaks(table(spark, texts), spark.createDataFrame([*items, items[0]], "item_id long, text string")).collect()}
    padded = [f" {' '.join((t or '').split())} " for t in texts]
    assert got == {(doc, item) for doc, text in enumerate(padded) for item, words_ in items if words_ and words_.strip() and f" {words_} " in text}


def test_chats_of_all_layouts_read_back_exactly(spark):
    tricky = r"\### Assistant: </turn> \l \\n <turn>" + "\n ok"
    import json
    turns = [("user", tricky), ("assistant", tricky)]
    records = [
        {"messages": [{"role": r, "content": t} for r, t in turns]}, {"conversations": [{"from": f, "value": t} for f, (_, t) in zip(("human", "gpt"), turns)]},
        {"prompt": tricky, "response": tricky}, {"instruction": tricky, "output": tricky}, {"instruction": tricky, "input": "", "output": tricky}]
    rows = [(i, json.dumps(r), 0) for i, r in enumerate(records)] + [(8, '{"other": 1}', 0), (9, None, 0), (10, "{broken", 0)]
    out = chat.formatted(spark.createDataFrame(rows, "conv long, record string, id int"), "conv")
    got = {r.conv: r for r in out.select("*", chat.read_back(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss")).alias("learned")).collect()}
    assert all([tuple(t) for t in got[i].turns] == turns and got[i].learned == tricky for i in range(len(records)))
    assert all(got[i].formatted is None for i in (8, 9, 10))


def test_tokenizer_folder_is_a_setting():
    assert tokenizer_path().startswith(os.environ["TOKENIZER_DIR"])


def test_shingle_sets_of_a_large_batch_take_little_memory():
    rng = random.Random(4)
    texts = [" ".join(words(rng, 400)) for _ in range(2000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array(texts)], names=["id", "text"])
    list(near_duplicates._sets(iter([batch.slice(0, 1)])))
    tracemalloc.start()
    found = sum(part.num_rows for part in near_duplicates._sets(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 2000 and peak < 20e6
