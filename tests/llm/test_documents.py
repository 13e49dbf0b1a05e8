"""Corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from innledger.llm.chat import rotate_perspectives
from innledger.llm.decontaminate import TestSuffixes as Suffixes
from innledger.llm.decontaminate import contamination_report, find_benchmark_matches
from innledger.llm.language import language_report, sample_windows
from innledger.llm.lines import drop_repeated_lines
from innledger.llm.mixing import mix_sources, mixed_documents, target_words
from innledger.llm.quality import quality_report, with_quality
from innledger.llm.sharding import permute, shard_documents, shard_rows
from innledger.llm.simhash import drop_near_copies, fingerprint, simhash_components
from innledger.llm.tokens import UnigramCounter, count_tokens
from innledger.llm.toxicity import Lexicon, fold_words, learn_lexicon, score_toxicity, toxicity_report

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, source=None):
    rows = [(i, t, "en", source(i) if source else "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def random_texts():
    """Made-up texts over few words and lines, so that passages repeat; with empty and odd ones."""
    rng = random.Random(3)
    lines = [" ".join(rng.choice("ab cd ef Gh É1 日本 x# |").split() + [rng.choice("one two three four".split())] * rng.randint(1, 5)) for _ in range(12)]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    return [*texts, *texts[:5], None, "", " \n\t ", "one", "long word " * 4000]


def windows(words, size):
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def test_quality_counts(spark, random_texts):
    space = r"[^\x20\x09-\x0D]+"
    for row in quality_report(documents(spark, random_texts)).collect():
        text = random_texts[row.doc_id] or ""
        words = re.findall(space, text)
        seen = Counter(windows(words, 8))
        covered = {i + k for i, w in enumerate(windows(words, 8)) if seen[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(space, x)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(covered)
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_quality_removes_lines_and_rejects_documents(spark):
    prose = "\n".join(f"Line {i} tells something about the number {i * 7} in a full sentence." for i in range(6))
    menu = "Home | News | Sport | Weather | About us | Contact"
    texts = [f"{menu}\n{prose}\nAll rights reserved.", "\n".join([menu] * 3 + [prose.split("\n")[0]] * 1), prose]
    rows = {r.doc_id: r for r in with_quality(documents(spark, texts)).collect()}
    assert rows[0].kept and rows[0].quality_text == prose
    assert not rows[1].kept and rows[2].kept and rows[2].quality_text == prose


def test_fingerprints_follow_the_definition(spark):
    text = "The quick BROWN fox jumps\tover the lazy dog über alles"
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text).split()
    shingles = [" ".join(w) for w in windows(words, 3)]
    hashes = [r[0] % 2**64 for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) % 2**64 == expected
    assert fingerprint("") == fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("one two") != 0


def test_prose_of_any_script_is_kept(spark):
    """The same made-up text, with the letters and sentence ends of several scripts."""
    rng = random.Random(8)
    plain = "\n".join(" ".join("".join(rng.choices("abcdefgh", k=5)) + ("." if i % 12 == 11 else "") for i in range(48)) for _ in range(5))
    scripts = {"Hindi": ("कखगघचछजझ", "।"), "Arabic": ("ابتثجحخد", "؟"), "Urdu": ("ابپتٹثجچ", "۔"), "Burmese": ("ကခဂဃငစဆဇ", "။"), "Amharic": ("ሀለሐመሠረሰሸ", "።")}
    texts = [plain, *(plain.translate(str.maketrans("abcdefgh.", letters + end)) for letters, end in scripts.values()), plain.replace(".", "")]
    rows = {r.doc_id: (r.kept, r.n_lost_words) for r in quality_report(documents(spark, texts)).collect()}
    assert rows == {**{i: (True, 0) for i in range(6)}, 6: (False, 240)}


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=150)) for _ in range(12)]
    texts = [t + " end" * rng.randint(0, 2) for t in base for _ in range(5)] + [None, "", "tiny"]
    prints = [fingerprint(t) % 2**64 for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    rows = simhash_components(spark, documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(root))
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in enumerate(prints)}
    assert sorted(r.doc_id for r in drop_near_copies(spark, documents(spark, texts)).collect()) == sorted(set(root))


def test_benchmark_matches_equal_brute_force(spark):
    rng = random.Random(7)
    draw = lambda n: " ".join(rng.choices(["Ab", "cd", "é", "7"], k=n))
    items = [("a", draw(14)), ("b", draw(11)), ("c", draw(3) + " rare"), ("d", None), ("a2", "")]
    items.append(("e", items[0][1]))
    texts = [draw(rng.randint(0, 60)) for _ in range(30)]
    texts += [draw(5) + ", " + t + "! " + draw(4) for _, t in items if t] + [None, ""]
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    reports = [contamination_report(spark, documents(spark, texts), benchmark, block_bytes=b).collect() for b in (1 << 20, 20)]
    assert [len(r) for r in reports] == [len(texts)] * 2
    for row in sum(reports, []):
        words, hit, found = words_of(texts[row.doc_id]), set(), set()
        for item, text in items:
            own = words_of(text)
            wanted = set(windows(own, min(10, len(own)))) if own else set()
            for i, w in enumerate(windows(words, min(10, len(own)))) if own else ():
                if w in wanted:
                    hit.update(range(i, i + len(w)))
                    found.add(item)
        assert (row.n_words, row.n_hit, row.n_items) == (len(words), len(hit), len(found))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert row.contaminated == bool(hit)
    whole = find_benchmark_matches(spark, documents(spark, texts), benchmark)
    parts = find_benchmark_matches(spark, documents(spark, texts), benchmark, block_bytes=20)  # several passes
    as_sets = lambda df: {r.doc_id: {tuple(m) for m in r.matches} for r in df.collect()}
    assert as_sets(whole) == as_sets(parts)
    longest = [m for m in as_sets(whole)[30] if m[0] == "a"]
    assert max(m[3] for m in longest) == 14  # the whole item is one match


def test_repeats_against_repeats_take_little_memory():
    """A made-up item and text of one word each, repeated: matched pairs would be 40 million."""
    suffixes = Suffixes.of([("a", "no " * 2000), ("b", "x y no")], 10)
    tracemalloc.start()
    (n_words, stretches, matches), = suffixes.search(["x " + "no " * 20_000])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (n_words, stretches) == (20_001, [{"at": 1, "n_words": 20_000}]) and [m["item_id"] for m in matches] == ["a"]
    assert peak < 50 << 20


def test_targets_are_capped_and_reshared():
    targets = target_words([("a", 100), ("b", 1000), ("c", 10), (None, 890)])
    assert targets["c"] == 30 and targets["a"] == 300  # three times their sizes
    assert sum(targets.values()) == pytest.approx(2000)
    assert targets[None] / targets["b"] == pytest.approx(5 / 2)  # weights 5, 2, 1, 5


def test_mix_meets_targets(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "b", "b", None]), rng.randint(0, 400)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    result = mix_sources(spark, docs).collect()
    assert len(result) == len(rows)
    taken, target, number, size = defaultdict(int), {}, defaultdict(int), {}
    for r in result:
        taken[r.source] += r.copies * r.size
        number[r.source] += r.copies
        target[r.source], size[r.source] = r.target, r.source_size
        assert 0 <= r.copies <= 3
    for source, wanted in target.items():
        assert abs(taken[source] - wanted) <= 800  # two documents at most
        assert abs(number[source] - wanted / size[source] * sum(s == source for _, s, _ in rows)) <= 2
    assert sorted(map(str, mix_sources(spark, docs.repartition(7)).collect())) == sorted(map(str, result))
    monkeypatch.setattr("innledger.llm.mixing.BROADCAST_SOURCES", 0)  # as with very many sources
    assert sorted(map(str, mix_sources(spark, docs).collect())) == sorted(map(str, result))


def test_places_are_a_permutation(spark):
    for n in (1, 2, 3, 17, 1000, 65537):
        assert sorted(permute(np.arange(n), n)) == list(range(n))
    texts = [f"text {i}" for i in range(100)] + [None, ""]
    rows = shard_documents(spark, documents(spark, texts), shards=16).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.size == len(texts[r.doc_id] or "") + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {6, 7}
    again = shard_documents(spark, documents(spark, texts).repartition(5), shards=16).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_repeated_lines_go_but_for_the_first(spark, random_texts):
    texts = ["a\nb\nc\nd", "x\n b\n\nc \nd\ny", "b\nc", "a\nb\nc\nd\nq", None, "", " b\n\nc", "b"]
    rows = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_lines(spark, documents(spark, texts)).collect()}
    assert rows == {0: (texts[0], 0), 1: ("x\n\ny", 3), 2: ("b\nc", 0), 3: ("q", 4), 4: (None, 0), 5: ("", 0), 6: ("", 2), 7: ("b", 0)}


def test_repeated_lines_equal_plain_python(spark):
    """Made-up texts of few different lines; a line goes where a window had been seen before."""
    rng = random.Random(9)
    texts = ["\n".join(rng.choice(["a", "b", " c", "d ", "e", ""]) for _ in range(rng.randint(0, 14))) for _ in range(80)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        lines = text.split("\n")
        at = [k for k, x in enumerate(lines) if x.strip()]
        size, gone = min(3, len(at)), set()
        for k in range(len(at) - size + 1) if at else ():
            window = tuple(lines[j].strip() for j in at[k : k + size])
            gone.update(at[k : k + size] if window in seen else ())
            seen.add(window)
        expected[i] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), len(at), len(gone))
    rows = drop_repeated_lines(spark, documents(spark, texts).repartition(3)).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in rows} == expected
    assert 0 < sum(n for _, _, n in expected.values()) < sum(n for _, n, _ in expected.values())


def test_chat_perspectives(spark):
    """A made-up talk of three people."""
    said = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi <|end|>"), (1, 2, "Bob", "Hello"), (1, 3, "Ann", None), (None, 0, "Cy", "x"), (2, 0, "system", "s")]
    turns = spark.createDataFrame(said, "conv_id bigint, turn bigint, role string, text string")
    rows = {(r.conv_id, r.perspective): r for r in rotate_perspectives(turns).collect()}
    assert set(rows) == {(1, "Ann"), (1, "Bob"), (None, "Cy")}
    ann = rows[1, "Ann"]
    assert ann.text == (
        "<|start|>system\nBe kind.<|end|>\n<|start|>assistant\nHi < |end|><|end|>\n"
        "<|start|>user name=Bob\nHello<|end|>\n<|start|>assistant\n<|end|>\n"
    )
    assert [ann.text[m.start : m.start + m.length] for m in ann.mask] == ["Hi < |end|><|end|>\n", "<|end|>\n"]
    assert ["Hello<|end|>\n"] == [rows[1, "Bob"].text[m.start : m.start + m.length] for m in rows[1, "Bob"].mask]


def test_long_conversations_are_cut_into_sections(spark):
    turns = spark.range(200).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'a', 'b') role", "'t' text")
    rows = rotate_perspectives(turns).collect()
    assert len(rows) == 2 and {r.n_turns for r in rows} == {200}
    assert all(r.text.count("<|start|>") == 200 and len(r.mask) == 100 for r in rows)


def test_only_named_speakers_get_a_perspective(spark):
    """Made-up talks in which a speaker is called `unknown` or missing."""
    said = [(1, 0, "unknown", "x"), (1, 1, None, "y"), (2, 0, "system", "s"), (2, 1, None, "z"), (3, 0, "Ann", "a"), (3, 1, None, "b")]
    turns = spark.createDataFrame(said, "conv_id bigint, turn bigint, role string, text string")
    rows = {(r.conv_id, r.perspective): r for r in rotate_perspectives(turns).collect()}
    assert set(rows) == {(1, "unknown"), (3, "Ann")}
    named = rows[1, "unknown"]
    assert named.text == "<|start|>assistant\nx<|end|>\n<|start|>user name=unknown\ny<|end|>\n"
    assert [named.text[m.start : m.start + m.length] for m in named.mask] == ["x<|end|>\n"]


def test_later_sections_open_with_their_scene_and_what_was_said_before(spark):
    """A made-up talk of 100 turns with gaps in its numbering; the scene is set at the start and changes.
    Whatever part of it is looked at, all scenes and turns before it are shown."""
    scenes = {0, 1, 23, 45, 71}
    said = [(1, 3 * i, "system" if i in scenes else "ab"[i % 2], f"t{i}") for i in range(100)]
    rows = rotate_perspectives(spark.createDataFrame(said, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert sorted(r.perspective for r in rows) == ["a", "b"]
    for r in rows:
        assert [int(t) for t in re.findall(r"^t(\d+)<", r.text, re.M)] == list(range(100)) and r.n_turns == 100
        assert [int(t) for t in re.findall(r"system\nt(\d+)<", r.text)] == sorted(scenes)
        trained = [r.text[m.start : m.start + m.length] for m in r.mask]
        assert trained == [f"t{i}<|end|>\n" for i in range(100) if i not in scenes and "ab"[i % 2] == r.perspective]


def test_token_counts_equal_the_tokenizer(spark, random_texts):
    from tokenizers import Tokenizer, models, pre_tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [*random_texts, "  two  spaces \n\n end ", "🙂🙂 ok", "a▁b"]
    model = UnigramCounter.from_sentencepiece(path)
    vocabulary = [("<unk>", 0.0), *((f"<0x{i:02X}>", 0.0) for i in range(256)), *model.scores.items()]
    exact = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(split=False, prepend_scheme="always")
    for r in count_tokens(spark, documents(spark, texts), path).collect():
        assert r.n_tokens == (len(exact.encode(texts[r.doc_id]).ids) if texts[r.doc_id] else 0)


def test_unigram_ties_take_the_longest_last_piece():
    tied = UnigramCounter({"▁": 0.0, "a": -1.0, "b": -1.0, "c": -1.0, "ab": -2.0, "bc": -2.0, "abc": -3.0}, byte_fallback=False)
    assert tied.counter()("abc") == 2
    assert tied.counter()("xyz a") == 4  # a run of unknown characters is one token


def test_folding_and_exceptions():
    assert fold_words("Ｉd1оt  M0R0N 2024 foo$$ $cum") == ["idiot", "moron", "2024", "foo", "scum"]
    lexicon = Lexicon({"trash": 4.0, "moron": 3.0}, frozenset({"trash can"}))
    assert lexicon.measure("the trash can")[0] == 0
    assert lexicon.measure("you tr4sh, morons")[0] == 7
    assert lexicon.measure(None) == (0, 0)


def test_lexicon_learns_terms_and_exceptions(spark):
    """Made-up insults: `grobble` is one, except in `grobble tree`."""
    rng = random.Random(2)
    filler = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(30))
    rows = [(f"{filler()} grobbler {filler()}", 1) for _ in range(40)]
    rows += [(filler(), 0) for _ in range(300)] + [(f"{filler()} grobble tree {filler()}", 0) for _ in range(5)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert "grobble tree" in lexicon.exceptions
    probe = documents(spark, [f"{filler()} gr0bbling", f"{filler()} grobble tree", filler(), None, ""])
    scores = {r.doc_id: r.score for r in score_toxicity(probe, lexicon).collect()}
    assert scores[0] >= 0.3 > max(scores[i] for i in (1, 2, 3, 4))


def test_rare_and_short_terms_are_learned(spark):
    """Made-up insults: `grobble` is common; `vixtor` and `zug` stand in fewer than 1% of the toxic texts."""
    rng = random.Random(4)
    filler = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(8))
    insults = ["grobble"] * 1000 + ["vixtor"] * 9 + ["zug"] * 9
    rows = [(f"{filler()} {x} {filler()}", 1) for x in insults] + [(f"{filler()} {filler()}", 0) for _ in range(4000)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    probe = documents(spark, [f"{filler()} {x} {filler()}" for x in ("vixtors", "zug", "zugabend", "calm")])
    scores = {r.doc_id: r.score for r in score_toxicity(probe, lexicon).collect()}
    assert min(scores[0], scores[1]) >= 0.3 > max(scores[2], scores[3])


def test_scores_are_normalised_by_length(spark):
    """Made-up texts whose length says nothing about the insult in them."""
    rng = random.Random(6)
    filler = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    rows = [(f"grobble {filler(rng.randint(5, 150))}", 1) for _ in range(40)] + [(filler(rng.randint(5, 150)), 0) for _ in range(300)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    short, long = lexicon.scores(np.array([5.0, 5.0]), np.array([10, 1000]))
    assert short > long


def test_copied_texts_count_once_in_the_language_sample(spark):
    """Made-up texts: one language has many, the other ten, of which one is copied 3,000 times."""
    rows = [("aa", f"text {i}") for i in range(2000)] + [("bb", f"wort {i}") for i in range(10)] + [("bb", "wort 0")] * 3000
    sample = sample_windows(spark.createDataFrame(rows, "lang string, text string"), per_language=100, windows=2)
    found = Counter(sample)
    assert {text for lang, text in found if lang == "bb"} == {f"wort {i}" for i in range(10)}
    assert set(found.values()) == {2} and 50 < sum(lang == "aa" for lang, _ in found) < 150


def test_held_out_accuracy(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    found = toxicity_report(docs, labels).join(labels, "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.9
    found = language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95


def _operators(spark):
    labels = spark.createDataFrame([(1, 0), (2, 1), (None, 1), (3, None)], "doc_id bigint, toxic int")
    benchmark = spark.createDataFrame([(None, None), ("a", "")], "item_id string, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return {
        "quality": quality_report,
        "simhash": lambda d: simhash_components(spark, d),
        "benchmark": lambda d: contamination_report(spark, d, benchmark),
        "mixing": lambda d: mix_sources(spark, d.withColumn("size", F.coalesce(F.length("text"), F.lit(0)).cast("bigint"))),
        "sharding": lambda d: shard_documents(spark, d),
        "lines": lambda d: drop_repeated_lines(spark, d),
        "tokens": lambda d: count_tokens(spark, d, path),
        "language": language_report,
        "toxicity": lambda d: toxicity_report(d, labels),
        "places": lambda d: shard_rows(spark, d, 4, [F.col("doc_id")]),
    }


@pytest.mark.parametrize("name", ["quality", "simhash", "benchmark", "mixing", "sharding", "lines", "tokens", "language", "toxicity", "places"])
def test_odd_and_empty_tables(spark, name):
    """NULLs in any column, repeated rows and columns whose names the operators use themselves."""
    rows = [(1, "a b c", "en", "s", 5), (1, "a b c", "en", "s", 5), (None, "x y", None, None, None), (2, None, "en", "s", 0), (3, "", None, "t", 0), (None, None, None, None, None)]
    clash = ["score", "shard", "slot", "target", "copies", "fingerprint", "matches", "n_words", "held_out", "h1", "removed", "kept"]
    odd = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("own") for c in clash})
    operator = _operators(spark)[name]
    found = operator(odd)
    assert len(set(found.columns)) == len(found.columns) and found.count() == len(rows)
    assert operator(odd.limit(0)).count() == 0


def test_filters_keep_the_columns(spark):
    rows = [(1, "a b c", "en", "s", 5), (1, "a b c", "en", "s", 5), (None, "x y", None, None, None), (2, None, "en", "s", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("own") for c in ("size", "copies", "target", "row")})
    assert drop_near_copies(spark, docs).columns == docs.columns and drop_near_copies(spark, docs).count() == 3
    assert mixed_documents(spark, docs).columns == docs.columns
