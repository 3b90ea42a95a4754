"""Corpus operators against brute-force versions on small made-up texts."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from blockrate.llm import (
    dealing,
    decontamination,
    encoding,
    fingerprints,
    languages,
    near_duplicates,
    packing,
    passages,
    sharding,
    similarity_join,
    substrings,
    suffixes,
    token_files,
    toxicity,
)

SCHEMA = "doc_id bigint, text string, n_removed string, score string, size int"


def made_up_texts():
    """Random sentences with copies, edited copies, shared passages and odd rows."""
    rng = random.Random(5)
    words = [a + b for a in ("ka", "to", "mi", "re", "su", "é") for b in ("n", "l", "ra", "x", "da")]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=60))
    texts += texts[:10] + [t + " " + passage + "\n" + t[:20] for t in texts[10:20]]
    texts += [" ".join([*t.split()[:-1], "edited"]) for t in texts[20:35]]
    return texts + ["la " * 300, "a  b\t\n c", "   ", "", "!?", "x"]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, "old", None, 1) for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark, rows):
    """Null ids and texts, repeated rows, and one id with two texts."""
    return spark.createDataFrame(
        [*rows[:30], rows[3], rows[3], (3, "another text", None, None, None),
         (None, rows[5][1], None, None, None), (None, None, None, None, None),
         (900, None, None, None, None)], SCHEMA)


def test_suffix_table_matches_sorting():
    rng = np.random.default_rng(1)
    strings = [rng.integers(1, 4, rng.integers(0, 25)) for _ in range(15)]
    expected = sorted((tuple(s[i:]), k) for k, s in enumerate(strings) for i in range(len(s) + 1))
    for memory in (0, 1 << 20):
        table = suffixes.sorted_suffixes(strings, memory)
        assert expected == [(tuple(strings[k][len(strings[k]) - n:]), k)
                            for k, n in zip(table["string"], table["length"])]


def test_repeated_strings_match_counting(docs, rows):
    window = 40
    counts = Counter(t.encode()[k:k + window] for _, t, *_ in rows
                     for k in range(len(t.encode()) - window + 1))
    found = {r.doc_id: r for r in substrings.remove_repeated_strings(docs, window).collect()}
    for doc_id, text, *_ in rows:
        data = text.encode()
        keep = np.ones(len(data), bool)
        for k in range(len(data) - window + 1):
            if counts[data[k:k + window]] > 1:
                keep[k:k + window] = False
        assert bytes(found[doc_id].kept_bytes) == bytes(np.frombuffer(data, np.uint8)[keep])
        assert sum(r.end - r.start for r in found[doc_id].removed) == int((~keep).sum())


def test_suffix_table_decides_on_exact_copies(spark, monkeypatch):
    text = "".join(random.Random(6).choices("abcdefgh ", k=900))
    docs = spark.createDataFrame([(1, text), (2, text), (3, text[::-1])], "doc_id bigint, text string")
    decided, compared = [], substrings.compared

    def recorded(*arguments):
        table = compared(*arguments)
        decided.extend(table.collect())
        return table

    monkeypatch.setattr(substrings, "compared", recorded)
    found = {r.doc_id: r for r in substrings.remove_repeated_strings(docs).collect()}
    assert [len(found[i].kept_bytes) for i in (1, 2, 3)] == [0, 0, 900]
    assert decided and all(r.starts is None for r in decided)


def test_repeated_passages_match_scanning(docs, rows):
    seen, found = set(), {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    for doc_id, text, *_ in rows:
        words = text.encode().split()
        keep = [True] * len(words)
        for k in range(len(words) - 19):
            run = tuple(words[k:k + 20])
            if run in seen:
                keep[k:k + 20] = [False] * 20
            seen.add(run)
        assert found[doc_id].n_removed == keep.count(False)
        assert found[doc_id].text.encode().split() == [w for w, k in zip(words, keep) if k]


@pytest.mark.parametrize("find, resemblance", [
    (near_duplicates.near_duplicate_groups, 80), (near_duplicates.near_duplicate_groups, 85),
    (similarity_join.similar_documents, 80), (similarity_join.similar_documents, 70)])
def test_linked_groups_match_all_pairs(spark, rows, find, resemblance):
    rng, base = random.Random(3), [f"w{i}" for i in range(90)]
    variants = []
    for i in range(80):
        words = base[:]
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(20)}"
        variants.append((1000 + i, " ".join(words)))
    rows = [r[:2] for r in rows] + variants
    sets = {}
    for doc_id, text in rows:
        words = text.lower().encode().split()
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if group[a] < group[b] and both and 100 * both >= resemblance * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
                elif group[b] < group[a] and both and 100 * both >= resemblance * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
    found = find(spark.createDataFrame(rows, "doc_id bigint, text string"), resemblance).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), group[i]) for i, s in sets.items()}


def test_pairs_meet_as_often_as_their_resemblance_asks(spark):
    # Two signatures that agree in 14 of 32 coordinates.
    signed = spark.createDataFrame(
        [(i, 100, i, [k if k < 14 else 100 * i + k for k in range(32)]) for i in (1, 2)],
        "doc_id bigint, n_shingles bigint, node bigint, signature array<int>")
    posted = {r: near_duplicates.postings(signed, r).select("node").distinct().count() for r in (80, 85)}
    assert posted == {80: 2, 85: 0}


def test_token_table_round_trip(docs, rows):
    path = encoding.default_tokenizer()
    segments = token_files.token_segments(docs, path, segment_ids=500).persist()
    whole = encoding.encoder(path).whole([t for _, t, *_ in rows])
    expected, start = [], 0
    for (doc_id, *_), ids in zip(rows, whole):
        ids = np.append(ids, 2).astype("<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    found = sorted(map(tuple, token_files.document_tokens(segments).collect()))
    assert found == expected
    joined = np.concatenate([np.append(ids, 2) for ids in whole])
    places = [0, 7, 511, 512, start - 1, start + 5]
    read = dict(map(tuple, token_files.tokens_at(segments, places).collect()))
    assert read == {p: int(joined[p]) for p in places if p < start}


def test_words_are_forgotten_at_the_end_of_a_task():
    path = encoding.default_tokenizer()
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["one two three", "four two"]})
    own = encoding.encoder(path)
    for _, found in encoding.encoded_steps([batch], path):
        assert len(found) == 2 and len(own.words.place) and len(own.pieces.place)
    assert not len(own.words.place) and not len(own.pieces.place)


def test_each_slice_is_decided_in_a_task_of_its_own(spark):
    rng, slices = np.random.default_rng(8), 8
    n = 400
    entries = dealing.Entries(np.arange(n), np.zeros(n, np.int64), rng.integers(0, 1 << 62, n, dtype=np.uint64),
                              np.zeros(n, bool))
    dealt = spark.createDataFrame(dealing.deal(entries, slices).to_pandas(), dealing.DEALT_SCHEMA)

    def choose(own):
        assert len(np.unique(own.hash % np.uint64(slices))) == 1
        return np.ones(len(own.hash), bool)

    found = dealing.joined_places(dealing.decide(dealt, slices, choose)).collect()
    assert sorted(r.owner for r in found) == list(range(n))


def test_added_tokens_are_encoded_as_by_the_tokenizer():
    path = encoding.default_tokenizer()
    plain = Tokenizer.from_file(path)
    # Made-up texts around the tokenizer's own end mark.
    texts = ["one <|endoftext|> two", "<|endoftext|>", "a<|endoftext|><|endoftext|>\nb", "<|endoftext", "one two",
             "<|endoftext|>   x"]
    found = encoding.TokenEncoder(path).encode(pa.array(texts))
    assert [x.tolist() for x in found] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert found[1].tolist() == [plain.token_to_id("<|endoftext|>")]


def test_white_space_between_new_words_is_encoded_as_by_the_tokenizer():
    path = encoding.default_tokenizer()
    plain = Tokenizer.from_file(path)
    texts = ["a\n b", "a \nb", "\nc d\n", "a\t \tb", " e  f ", "", "\n", "g's 'h\x85 i"]
    for own in [texts, *([t] for t in texts)]:
        found = encoding.TokenEncoder(path).encode(pa.array(own))
        assert [x.tolist() for x in found] == [plain.encode(t, add_special_tokens=False).ids for t in own]


def test_coded_ids_of_every_width():
    ids = np.array([0, 255, 256, 65535, 65536, 2**32 - 1] * 300, np.uint32)
    coded = token_files.CodedIds(token_files.encode_ids(ids))
    assert (coded.all() == ids).all()
    assert (coded.at(np.arange(len(ids))[::-1]) == ids[::-1]).all()
    assert len(token_files.CodedIds(b"")) == 0


def test_packing_is_whole_and_tight(docs):
    found = packing.pack_documents(docs, encoding.default_tokenizer(), 128).toPandas()
    found = found.sort_values(["sequence_id", "offset"])
    ends = found.offset + found.length
    assert (ends.groupby(found.sequence_id).shift(fill_value=0) == found.offset).all()
    assert ends.max() <= 128
    assert found.sequence_id.nunique() <= 1.05 * found.length.sum() / 128 + 1


def test_shards_are_even_and_numbered(docs, rows):
    found = sharding.shard_by_bytes(docs, 4).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(rows) and sizes.max() - sizes.min() <= 2 * found["size"].max()
    for _, own in found.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))


def test_benchmark_items_with_edits(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards quietly box."
    texts = [(1, "before " + item + " after"), (2, item.replace("fox", "ox").replace("lazy", "lazzy")),
             (3, item[:30]), (4, "nothing of it"), (5, None), (6, "")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "short")], "item_id bigint, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_passages(docs, benchmark).collect()}
    assert set(found) == {1, 2}
    assert (found[1].edits, found[1].start_byte, found[1].end_byte) == (0, 7, 7 + len(item))
    assert found[2].edits == 2
    kept = decontamination.without_benchmark(docs, benchmark).collect()
    assert {r.doc_id for r in kept} == {3, 4, 5, 6}


def least_edits(item, text):
    """Edits between ``item`` and the part of ``text`` that is closest to it."""
    costs = [0] * (len(text) + 1)
    for symbol in item:
        row = [costs[0] + 1]
        for k, other in enumerate(text):
            row.append(min(costs[k] + (symbol != other), costs[k + 1] + 1, row[k] + 1))
        costs = row
    return min(costs)


def test_benchmark_items_of_any_length_match_edit_distance():
    rng = random.Random(8)
    items = [(n, "".join(rng.choices("abcdefghijklmnop", k=n)).encode()) for n in range(1, 61)]
    texts = []
    for _ in range(4):
        parts = []
        for n, item in rng.sample(items, 14):
            edited = bytearray(item)
            for _ in range(rng.choice([0, n // 20, n // 20, n // 20 + 1])):
                # An edit in the middle breaks the most q-grams.
                place = len(edited) // 2 + rng.randint(-1, 0)
                edited[place:place + rng.randint(0, 1)] = rng.choice([b"", b"z"])
            parts.append(bytes(edited))
        texts.append(b"qq".join(parts))
    found = decontamination.Benchmark(items).find(pa.array([t.decode() for t in texts]))
    expected = {(t, n, least_edits(item, text)) for t, text in enumerate(texts) for n, item in items}
    assert {x[:3] for x in found} == {x for x in expected if x[2] <= x[1] * 5 // 100}


def test_benchmark_items_in_other_letter_case(spark):
    item = "Größere Éléphants straßauf, straßab: où vont-ils tous après la fête du café?"
    # "İ" and the Kelvin sign change their length in bytes with their case.
    before = "İ \u212a é "
    docs = spark.createDataFrame(
        [(1, before + item.upper() + " İ"), (2, item.lower()), (3, item[:20].upper())],
        "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(9, item)], "item_id bigint, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_passages(docs, benchmark).collect()}
    start = len(before.encode())
    assert set(found) == {1, 2} and found[1].edits == found[2].edits == 0
    assert (found[1].start_byte, found[1].end_byte) == (start, start + len(item.upper().encode()))
    kept = decontamination.without_benchmark(docs, benchmark).collect()
    assert [r.doc_id for r in kept] == [3]


def test_clauses_decide_toxicity():
    score = toxicity.clause_scores
    assert score("You idiot! A fine day.") == [1.25]
    assert score("He is not an idiot.") == [0.25]
    assert score('She said that he is an idiot.') == [0.75]
    assert score("you are trash. I will kill you") == [1.25, 0.25]
    assert score("An idiotically fine loserville") == []


def test_fingerprints_plan_with_many_partitions(spark, docs):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5000")
    try:
        plan = fingerprints.with_successors(docs)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(plan) < 100_000


def test_fingerprints_estimate_and_merge(docs, rows):
    rng = np.random.default_rng(2)
    a = rng.integers(0, 2**63, 3000, dtype=np.uint64) * 2
    b = np.concatenate([a[:1500], rng.integers(0, 2**63, 1500, dtype=np.uint64) * 2])
    x, y = fingerprints.sketch(a), fingerprints.sketch(b)
    assert abs(fingerprints.resemblance(x, y) - 1 / 3) < 0.15
    assert abs(fingerprints.containment(x, y) - 1 / 2) < 0.2
    assert abs(fingerprints.distinct_shingles(x) / 3000 - 1) < 0.3
    halves = fingerprints.merge(fingerprints.sketch(a[:1000]), fingerprints.sketch(a[1000:]))
    assert (halves == x).all() and (fingerprints.from_text(fingerprints.to_text(x)) == x).all()
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    for (doc_id, text, *_), (_, after, *_) in zip(rows, [*rows[1:], rows[0]]):
        n = len(text)
        edited = text[:n - n // 4] + after[:n // 4]
        assert found[doc_id].n_chars == n
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_network_learns_to_tell_languages():
    rng = random.Random(4)
    texts = ["".join(rng.choices(s, k=60)) for s in ("abcde ", "vwxyz ") for _ in range(60)]
    labels = ["one"] * 60 + ["two"] * 60
    network = languages.LanguageNetwork(["one", "two"])
    network.train(texts[::2], labels[::2])
    shares = network.document_shares(*languages.text_bytes(pa.array(texts[1::2])))
    assert [network.languages[i] for i in shares.argmax(1)] == labels[1::2]


OPERATORS = {
    "passages": passages.remove_repeated_passages,
    "strings": substrings.remove_repeated_strings,
    "near": near_duplicates.near_duplicate_groups,
    "similar": similarity_join.similar_documents,
    "shards": sharding.shard_by_bytes,
    "fingerprints": fingerprints.fingerprint_documents,
    "toxicity": toxicity.match_texts,
    "languages": lambda d: languages.predict_languages(d, languages.LanguageNetwork(["a", "b"])),
    "tokens": lambda d: token_files.document_tokens(
        token_files.token_segments(d, encoding.default_tokenizer())),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_odd_and_empty_tables(odd, name):
    assert OPERATORS[name](odd).count() == odd.count()
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_stems_are_learned_from_labels(spark):
    rows = [("zorgla zorgli zorglo at last", 1)] * 6
    rows += [("plainly plainer plainest words", i % 2) for i in range(12)] + [(None, 1), ("", 0)]
    stems = toxicity.insulting_stems(spark.createDataFrame(rows, "text string, toxic int"))
    assert stems == ("zorg",)
    plain, denied, reported, aimed = (toxicity.clause_scores(text, toxicity.matcher(stems)) for text in (
        "A zorglu. Fine!", "Not a zorglu.", "She said zorglu.", "You zorglu!"))
    assert denied < reported < plain == [0.5] < aimed


def test_prediction_follows_the_score(spark):
    # The chance itself is just below the threshold.
    matched = spark.createDataFrame([(1, 9.0), (2, 0.0)], "doc_id bigint, strength double")
    found = toxicity.score_toxicity(matched, [0.2995] * 6).orderBy("doc_id").collect()
    assert [(r.score >= 0.3, r.predicted) for r in found] == [(True, 1), (False, 0)]
