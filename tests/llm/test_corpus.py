"""The corpus operators against brute force on small rows that the tests make up."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tidewater.llm import language
from tidewater.llm.language import fit_languages, predict_languages
from tidewater.llm.lines import drop_repeated_units
from tidewater.llm.minhash import near_copies
from tidewater.llm.mixing import fit_domains, mixing_rates
from tidewater.llm.packing import best_fit, pack_documents
from tidewater.llm.passages import drop_passages, repeated_starts
from tidewater.llm.quality_model import fit_quality, quality_scores
from tidewater.llm.quality_rules import RULES, quality_verdicts
from tidewater.llm.queries import drop_repeated_passages
from tidewater.llm.sharding import assign_shards, least_loaded
from tidewater.llm.vectors import near_vectors
from tidewater.llm.words import slices

# Extra columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, size long, id string, spans string, text_hash string"


def _table(spark, texts):
    rows = [(i, text, lang, 1, "x", "y", "z") for i, text, lang in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, near copies, shared passages and odd rows."""
    rng = random.Random(3)
    stems = {"xx": ["kala", "muto", "ripe", "sonda", "vile", "taro"], "yy": ["zgrub", "prcht", "wlodz", "krzyn", "szmat"]}
    vocabulary = {lang: [a + b for a in words for b in ["", *words]] for lang, words in stems.items()}
    out = []
    for i in range(60):
        lang = "xx" if i % 3 else "yy"
        words = rng.choices(vocabulary[lang], k=rng.randint(60, 200))
        out.append((i, re.sub(r"(\S+ \S+ \S+ \S+ \S+ \S+ \S+ \S+ \S+ \S+ \S+) ", r"\1.\n", " ".join(words)), lang))
    shared = " ".join(rng.choices(vocabulary["xx"], k=90))
    out += [(100 + i, f"{out[i][1][:50 * i]} {shared} {out[i + 9][1]}", "xx") for i in range(4)]
    out += [(200 + i, out[i % 5][1] + " end" * (i // 5), out[i % 5][2]) for i in range(15)]
    out += [(300, None, None), (301, "", "xx"), (302, " \n\t", None), (303, "one", "yy"), (304, "!!! 123", None),
            (None, out[1][1], "xx"), (1, out[1][1], "xx"), (305, "é" * 3000, "xx"), (306, "Wörter " * 900, "yy")]
    return out


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_copies_are_those_of_an_exact_join(spark, texts):
    sets = []
    for i, text, _ in texts:
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((i, {tuple(words[k:k + 2]) for k in range(max(1, len(words) - 1))} if words else set()))
    group = {k: k for k in range(len(sets))}
    for _ in sets:
        for a, (i, x) in enumerate(sets):
            for b, (j, y) in enumerate(sets):
                if None not in (i, j) and x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    least = {}
    for k, (i, _) in enumerate(sets):
        if i is not None:
            least[group[k]] = min(i, least.get(group[k], i))
    want = collections.Counter((i, len(s), None if i is None else least[group[k]]) for k, (i, s) in enumerate(sets))
    got = near_copies(_table(spark, texts), shingle_words=2).collect()
    assert collections.Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == want
    assert all(r["kept"] == (r["component_id"] in (None, r["doc_id"])) for r in got)


def test_near_copies_meet_among_many_texts_that_share_words(spark):
    # Made-up texts from one small pool of words, and copies with a tenth of the words replaced.
    rng = random.Random(4)
    pool = [f"w{k}" for k in range(220)]
    docs = [(i, rng.sample(pool, 100)) for i in range(3000)]
    docs += [(10000 + i, docs[i][1][9:] + [f"new{i}x{k}" for k in range(9)]) for i in range(200)]
    rows = near_copies(_table(spark, [(i, " ".join(words), None) for i, words in docs]), shingle_words=1).collect()
    got = {r["doc_id"]: r["component_id"] for r in rows}
    assert all(got[10000 + i] == got[i] for i in range(200))


def _assert_cut_byte_by_byte(spark, texts):
    data = [(i, (text or "").encode()) for i, text, _ in texts]
    seen = collections.Counter(b[k:k + 400] for _, b in data for k in range(len(b) - 399))
    want = collections.Counter()
    for i, b in data:
        cut = np.zeros(len(b), bool)
        for k in range(len(b) - 399):
            if seen[b[k:k + 400]] > 1:
                cut[k:k + 400] = True
        rest = bytes(np.frombuffer(b, np.uint8)[~cut])
        runs = int((np.diff(cut.astype(int), prepend=0) == 1).sum())
        want[i, len(b), int(cut.sum()), runs, hashlib.sha256(rest).hexdigest()] += 1
    got = drop_passages(_table(spark, texts)).collect()
    assert collections.Counter((r[0], r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in got) == want


def test_repeated_passages_are_cut_byte_by_byte(spark, texts):
    _assert_cut_byte_by_byte(spark, texts)


def test_a_passage_in_very_many_surroundings(spark, texts, monkeypatch):
    monkeypatch.setattr("tidewater.llm.passages.MOST_BYTES", 20_000)
    rng = random.Random(9)
    passage, start = ("".join(rng.choices("abcdefgh ", k=n)) for n in (520, 30))
    some = [(i, "".join(rng.choices("ijkl ", k=rng.randint(0, 300))) + start * (i % 3 == 0) + passage + "".join(rng.choices("mnop ", k=rng.randint(0, 300))), None)
            for i in range(1000, 3000)]
    _assert_cut_byte_by_byte(spark, texts + some)


def test_the_passage_query_returns_the_remaining_text(spark, tmp_path):
    # Made-up letters: one passage of 450 bytes stands in two texts.
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdefgh ", k=450))
    _table(spark, [(1, f"One begins.{passage}One ends.", None), (2, f"Two begins:{passage}two ends.", None), (3, None, None)]) \
        .write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in drop_repeated_passages(spark, str(tmp_path)).collect()}
    assert {i: r["text"] for i, r in got.items()} == {1: "One begins.One ends.", 2: "Two begins:two ends.", 3: ""}
    assert all(hashlib.sha256(r["text"].encode()).hexdigest() == r["kept_sha256"] for r in got.values())


def test_pipeline_cuts_repeated_passages_by_words(spark):
    # Made-up words of four letters or fewer: 55 of them have under 400 bytes.
    rng = random.Random(8)
    long, short = (" ".join(f"{rng.randrange(36 ** 4):x}"[:4] for _ in range(n)) for n in (55, 45))
    texts = [f"{i}a begins here {long} {i}b goes on {short} {i}c ends" for i in range(3)]
    docs = _table(spark, [(i, t, None) for i, t in enumerate(texts)]).selectExpr("*", "length(text) AS n_chars")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.without_repeated_passages(spark, docs, "").collect()}
    assert all(long[5:-5] not in t and f"b goes on {short} {i}c ends" in t for i, t in got.items())


def test_interval_expansion_finds_repeated_strings():
    for seed in range(60):
        rng = np.random.default_rng(seed)
        length = int(rng.integers(1, 25))
        part = rng.integers(1, 4, 80)
        symbols = np.concatenate([[*part, 0], [*rng.integers(1, 4, 60), *part[:40], 0]]).astype(np.int64)
        strings = {k: tuple(symbols[k:k + length]) for k in range(len(symbols) - length) if 0 not in symbols[k:k + length]}
        count = collections.Counter(strings.values())
        found = repeated_starts(symbols, length)
        assert {k for k in strings if found[k]} == {k for k in strings if count[strings[k]] > 1}


def test_shards_hold_equal_bytes_and_keep_copies_together(spark, texts):
    rows = assign_shards(_table(spark, texts), 4).collect()
    assert len(rows) == len(texts)
    by_text = collections.defaultdict(set)
    for r in rows:
        by_text[r["text_crc32"], r["size"]].add(r["shard"])
    assert all(len(s) == 1 for s in by_text.values())
    for shard in {r["shard"] for r in rows}:
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))
    data = [(i, (text or "").encode()) for i, text, _ in texts]
    assert collections.Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == collections.Counter(
        (i, len(b) + 1, zlib.crc32(b)) for i, b in data)
    loads, groups = collections.Counter(), collections.Counter()
    for r in rows:
        loads[r["shard"]] += r["size"]
        groups[r["text_crc32"]] += r["size"]
    assert len(loads) == 4 and max(loads.values()) - min(loads.values()) <= max(groups.values())
    assert least_loaded([(1, 5), (2, 4), (3, 3), (4, 2)], 2) == {1: 0, 2: 1, 3: 1, 4: 0}


def test_packing_round_trip(spark, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(_table(spark, texts)).collect()
    used = collections.defaultdict(list)
    for r in rows:
        used[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in used.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(used) <= sum(r["length"] for r in rows) / 2048 + 2
    want = collections.Counter()
    for i, text, _ in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        edges = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        for piece, (a, b) in enumerate(zip(edges, edges[1:])):
            want[i, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())] += 1
    assert collections.Counter(tuple(r)[:5] for r in rows) == want


def test_best_fit_places_every_piece_once():
    rng = random.Random(5)
    counts = {n: rng.randint(1, 40) for n in rng.sample(range(1, 65), 30)}
    used = collections.Counter()
    for length, first, last, sequence, offset, each in best_fit(counts, 64):
        for r in range(first, last + 1):
            for k in range(length):
                used[sequence + (r - first) // each, offset + (r - first) % each * length + k] += 1
    assert len(used) == sum(n * c for n, c in counts.items()) and set(used.values()) == {1}
    assert max(at for _, at in used) < 64


def test_quality_rules_count_repeated_words(spark, texts):
    got = {r["doc_id"]: r for r in quality_verdicts(_table(spark, [t for t in texts if t[0] != 1])).collect()}
    for i, text, _ in texts:
        if i == 1:
            continue
        words = _words(text)
        windows = list(zip(words, words[1:], words[2:]))
        count = collections.Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if count[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if _words(x)]
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_quality_verdict_follows_every_threshold(spark):
    # Made-up texts: one sound, and the same with too many signs, capitals or repeated lines, or without its common words.
    rng = random.Random(6)
    sound = "\n".join(" ".join(["the", "of", *("".join(rng.choices("abcdeilnrst", k=5)) for _ in range(8))]) for _ in range(12))
    spoilt = [sound.replace(" ", " # $ "), sound.upper(), "\n".join([sound, *[sound.split("\n")[0]] * 12]), re.sub(r"\b(the|of)\b", "zzzzz", sound)]
    rows = {r["doc_id"]: r for r in quality_verdicts(_table(spark, [(i, t, None) for i, t in enumerate([sound, *spoilt])])).collect()}
    assert [rows[i]["kept"] for i in range(5)] == [True, False, False, False, False]
    for r in rows.values():
        assert r["kept"] == (not r["base_failed"] and all(least <= r[name] <= most for name, least, most in RULES))


def test_repeated_units_keep_the_first_place(spark):
    unit = "one two three four five six seven eight nine."
    docs = _table(spark, [(1, f"Start here. {unit} And on.", None), (2, f"{unit.upper()}\nother", None), (3, None, None)])
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in drop_repeated_units(docs).collect()}
    assert got == {1: (f"Start here. {unit} And on.", 0), 2: ("other", 1), 3: ("", 0)}


def test_whole_units_against_a_plain_loop(spark):
    # Made-up units of nine words, each a line; the first place in order of document and line stays.
    rng = random.Random(7)
    units = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(9)) for _ in range(40)]
    docs = [(i, [rng.choice(units) for _ in range(rng.randint(1, 6))]) for i in range(60)]
    seen, want = set(), {}
    for i, lines in docs:
        kept = []
        for line in lines:
            if line not in seen:
                kept.append(line)
            seen.add(line)
        want[i] = kept
    got = drop_repeated_units(_table(spark, [(i, "\n".join(lines), None) for i, lines in docs])).collect()
    assert {r["doc_id"]: [x for x in r["text"].split("\n") if x] for r in got} == want


def test_repeated_passages_of_short_sentences_go_as_a_whole(spark):
    passage = "Come in. Sit down here. Have some tea. It is hot. Mind it."
    docs = _table(spark, [(1, f"First text. {passage} Then one left.", None), (2, f"Another text. {passage} They stayed.", None),
                          (3, "Come in. ---\nSomething else.", None), (4, "--- !!!", None)])
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in drop_repeated_units(docs).collect()}
    assert got == {1: (f"First text. {passage} Then one left.", 0), 2: ("Another text. They stayed.", 1),
                   3: ("Come in. ---\nSomething else.", 0), 4: ("--- !!!", 0)}


def test_word_scores_sum_over_all_segmentations():
    chance = {b"a": 0.3, b"b": 0.2, b"ab": 0.25, b"ba": 0.05, b"aba": 0.2}

    def total(word):
        return sum(p * total(word[len(x):]) for x, p in chance.items() if word.startswith(x)) if word else 1.0

    pieces = list(chance)
    hashes = language._piece_hashes(pieces)
    order = np.argsort(hashes)
    chances = np.array([[chance[pieces[k]]] for k in order] + [[0.0]])
    words = ["a", "aba", "abaab", "bbabababa", "ac"]
    part, = slices(pa.array(words), lower=True)
    at, lengths, word = language._stretches(part, part.offsets[:-1], part.offsets[1:])
    rising = np.argsort(lengths, kind="stable")
    ahead = language._forward(language._lattice(part, language._Index(hashes[order]), at[rising], lengths[rising]), chances)
    for k, row in enumerate(rising):
        assert ahead[lengths[row], k, 0] == pytest.approx(total(words[word[row]].encode()))


def test_languages_and_mixing(spark, texts):
    docs = _table(spark, texts)
    found = predict_languages(docs, fit_languages(docs.where("doc_id % 5 <> 0")), keep=("lang",)).collect()
    assert all(r["lang_pred"] == r["lang"] for r in found if r["doc_id"] is not None and r["doc_id"] < 60)
    assert {r["doc_id"] for r in found if r["lang_pred"] == "und"} == {300, 301, 302, 304}
    rows = mixing_rates(docs, fit_domains(docs, "lang"), {"xx": 0.5, "yy": 0.5}).collect()
    tokens = np.array([r["n_tokens"] * r["rate"] for r in rows]) @ np.array([r["shares"] for r in rows])
    assert abs(tokens[0] / tokens.sum() - 0.5) < 0.01 and len(rows) == len(texts)


def test_texts_stay_where_no_language_is_known(spark):
    docs = _table(spark, [(1, "Some words", None), (2, "été", None), (3, "123 !", None), (4, None, None)])
    left = corpus_pipeline.with_language(spark, docs, "")
    assert {r["doc_id"] for r in left.collect()} == {1, 2}
    assert {r["doc_id"] for r in corpus_pipeline.mixed_by_language(spark, left, "").collect()} == {1, 2}


def test_quality_model_tells_held_out_texts_apart(spark, texts):
    # Made-up junk: the good texts with signs after every word.
    good = [(i, t, None) for i, t, _ in texts[:60]]
    docs = _table(spark, good + [(1000 + i, t.replace(" ", "$$ "), None) for i, t, _ in good])
    labels = docs.where("doc_id % 5 <> 0").selectExpr("doc_id", "int(doc_id < 1000) AS good")
    scores = {r["doc_id"]: r["score"] for r in quality_scores(docs, fit_quality(docs, labels, "good")).collect()}
    assert all((s > 0.5) == (i < 1000) for i, s in scores.items() if i % 5 == 0)


def test_vectors_link_within_their_label(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    rows = [(i, (base[i % 40] + 0.05 * rng.normal(size=16)).tolist(), i % 2) for i in range(160)]
    rows += [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 1), (203, base[0].tolist(), None), (7, rows[7][1], 1)]
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    sound = [r for r in rows[:160]]
    unit = np.array([r[1] for r in sound], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    close = (unit @ unit.T >= 0.93) & np.equal.outer([r[2] for r in sound], [r[2] for r in sound])
    assert [got[i]["n_links"] for i in range(160)] == (close.sum(1) - 1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in (200, 201, 202, 203))


def test_empty_tables(spark):
    docs = _table(spark, [])
    assert near_copies(docs).count() == drop_passages(docs).count() == assign_shards(docs).count() == 0
    assert pack_documents(docs).count() == quality_verdicts(docs).count() == drop_repeated_units(docs).count() == 0
    assert predict_languages(docs, fit_languages(docs)).count() == mixing_rates(docs, fit_domains(docs, "lang")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, good int")
    assert quality_scores(docs, fit_quality(docs, labels, "good")).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_tight_groups_that_link_are_one_component(spark):
    # Two groups of 150 vectors, all within range of each other but much closer inside a group, and 600 others.
    rng = np.random.default_rng(3)
    one = rng.normal(size=32)
    one /= np.linalg.norm(one)
    side = rng.normal(size=32)
    side -= side @ one * one
    side /= np.linalg.norm(side)
    centres = [one + 0.12 * side, one - 0.12 * side]
    vectors = np.concatenate([c + 0.002 * rng.normal(size=(150, 32)) for c in centres] + [rng.normal(size=(600, 32))])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.93).sum(1) - 1
    assert links[:300].min() == 299 and {got[i]["component_id"] for i in range(300)} == {0}
    assert sum(got[i]["n_links"] for i in range(900)) >= 0.98 * links.sum()


def test_mixing_reaches_targets_of_domains_that_look_alike(spark):
    from tidewater.llm.mixing import fit_steps, rates
    shares = np.array([[0.6, 0.4], [0.4, 0.6]] * 50)
    measured = spark.createDataFrame([(100, s.tolist()) for s in shares], "n_tokens long, shares array<double>")
    tokens = 100 * rates(shares, fit_steps(measured, 2, np.array([0.55, 0.45]))) @ shares
    assert abs(tokens[0] / tokens.sum() - 0.55) < 0.002
    with pytest.warns(UserWarning, match="cannot be reached"):
        fit_steps(measured, 2, np.array([0.9, 0.1]))


def test_end_marks_in_texts_are_one_token(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x  <|endoftext|><|endoftext|>\n y", "<|endoftext"]
    got = {r["doc_id"]: (r["length"], r["ids_crc32"]) for r in pack_documents(_table(spark, [(i, t, None) for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert got[i] == (len(ids), zlib.crc32(ids.tobytes()))


def test_links_lead_across_shards(spark, monkeypatch):
    """A tight group that is far larger than a shard keeps all of its links, and one id on two vectors its rows."""
    monkeypatch.setattr("tidewater.llm.vectors.SHARD_NODES", 60)
    monkeypatch.setattr("tidewater.llm.vectors.VISITORS", 100)
    rng = np.random.default_rng(5)
    centre = rng.normal(size=24)
    vectors = np.concatenate([centre + 0.25 * rng.normal(size=(500, 24)), rng.normal(size=(300, 24))])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (799, (-vectors[3]).tolist(), 1)], "vec_id long, embedding array<double>, label int")
    got = near_vectors(table).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    close = unit @ unit.T >= 0.93
    links = {r["vec_id"]: r["n_links"] for r in got}
    assert len(got) == 801
    assert sum(links[i] for i in range(500)) >= 0.98 * (close[:500].sum() - 500)
    assert all(links[i] <= close[i].sum() - 1 for i in range(799))
    component = np.arange(800)
    while (least := np.where(close, component, 800).min(1)).tolist() != component.tolist():
        component = least
    assert np.mean([r["component_id"] == component[r["vec_id"]] for r in got]) >= 0.99
