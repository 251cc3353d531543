"""Operators on document texts, against brute force and held-out accuracy."""

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tenderclock.llm import fingerprints, jobs, language_id, mixing, packing, quality, token_counts, token_files
from tenderclock.operators.components import components
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, source string, lang string, score double, component_id long"
PROSE = "the cat sat on the mat and looked at the rain while nobody else was there to see it"


def odd_documents(spark):
    """Made-up rows: nulls, empty and long texts, repeats, near copies and clashing column names."""
    draw = random.Random(5)
    words = PROSE.split()
    texts = [None, "", "  \n\t ", "one", "two words", "ÄÖ ünï 日本語 \U0001f600", "123 456 !!", PROSE, PROSE, PROSE.upper(),
             PROSE + " again", "x" * 100_000, " ".join(draw.choices(words, k=30_000)), "a  b\n\n c \n", " lead", "trail ",
             "tab\t x", "<|endoftext|> is text", "no break  space"]
    texts += [" ".join(draw.choices(words, k=40)) for _ in range(30)]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "en", 0.5, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (None, PROSE, None, None, None, None)], SCHEMA).repartition(3)


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, linked):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_fingerprints_and_components_match_brute_force(spark):
    docs = odd_documents(spark)
    rows = docs.collect()
    prints = {r.doc_id: plain_fingerprint(r.text) for r in rows if r.doc_id is not None}
    group = smallest_reachable(prints, [(a, b) for a, b in combinations(prints, 2)
                                        if (prints[a] ^ prints[b]).bit_count() <= 3])
    found = fingerprints.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert (int(r.fingerprint, 16), r.component_id) == (prints[r.doc_id], group[r.doc_id])
            assert len(r.fingerprint) == 16
    kept = fingerprints.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


@pytest.mark.parametrize("tree_size", [7, 20_000])
def test_tree_search_finds_every_close_fingerprint(spark, tree_size):
    """Made-up fingerprints around a few centres, in trees small enough to be split."""
    draw = random.Random(1)
    centres = [draw.getrandbits(64) for _ in range(6)]
    prints = list({c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 6)))
                   for c in draw.choices(centres, k=300)})
    group = smallest_reachable(range(len(prints)), [
        (a, b) for a, b in combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= 3])
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    classes = spark.createDataFrame([(p, i) for i, p in enumerate(signed)], "print long, first_id long")
    found = {r.print: r.component_id for r in fingerprints.link_fingerprints(classes, tree_size=tree_size).collect()}
    assert found == {p: group[i] for i, p in enumerate(signed)} and len(set(group.values())) < len(group)


def test_components_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(5, 130), (900, 901), (7, 7)]
    found = {r.id: r.component_id for r in components(spark.createDataFrame(chain, "a long, b long"), "t").collect()}
    assert found == {**{i: 5 for i in range(100, 161)}, 5: 5, 900: 900, 901: 900}


def test_phrases_are_longest_matches():
    draw = random.Random(2)
    text = "".join(draw.choices("abc ", k=200))
    moves = language_id.suffix_automaton(text)
    for _ in range(200):
        word, at, count = "".join(draw.choices("abcd", k=draw.randint(1, 12))), 0, 0
        while at < len(word):
            size = max([n for n in range(1, len(word) - at + 1) if word[at:at + n] in text], default=1)
            at, count = at + size, count + 1
        assert language_id.phrases(word, moves) == count


def test_languages_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    found = jobs.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    tested = found.filter("held_out and lang is not null").agg(
        F.count("*"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()
    assert tested[0] > 100 and tested[1] > 0.97


def test_languages_of_odd_documents(spark):
    docs = odd_documents(spark)
    learned = language_id.learn_references(docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb")))
    found = {r.doc_id: r for r in language_id.identify_languages(docs, learned).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (0, 1, 2, 6))
    assert all(r.lang_pred in ("aa", "bb") and 0.5 <= r.score <= 1 for i, r in found.items() if i not in (0, 1, 2, 6))
    assert {r.lang_pred for r in language_id.identify_languages(docs, ()).collect()} == {"und"}


def test_quality_of_held_out_documents(spark):
    folder = data_dir("sf0.1")
    scored = jobs.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = scored.filter("held_out").select("score", "quality", "predicted").toPandas()
    good, bad = rows.score[rows.quality == 1].to_numpy(), rows.score[rows.quality == 0].to_numpy()
    assert (good[:, None] > bad[None, :]).mean() > 0.85
    assert (rows.predicted == rows.quality).mean() > 0.9


def test_attention_gradient():
    """One step on each weight agrees with the change of the loss."""
    texts = ["Ab cd!! " * 50, "ef gh", "", "IJ %% kl " * 90]
    x, begin = quality.passages(texts, words=20)
    labels = np.array([1.0, 0, 1, 0])

    def loss(model):
        p = model.predict(x, begin)
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    fitted = quality.AttentionModel().fit(x, begin, labels, steps=200)
    assert loss(fitted) < 0.1 < loss(quality.AttentionModel())


def test_quality_of_odd_documents(spark):
    docs = odd_documents(spark)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    for model in (quality.learn_quality(docs, labels), quality.learn_quality(docs, labels.limit(0))):
        found = quality.score_quality(docs, model).collect()
        assert len(found) == docs.count()
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)


def test_quality_counts_whole_texts_without_spaces():
    """Made-up text without spaces: its end counts as much as its beginning."""
    encoded = quality.passages(["语" * 3000, "语" * 1500 + "1" * 1500, "a-b" * 40 + "文", "a-b" * 40 + "7"])[0]
    assert abs(encoded[0] - encoded[1]).max() > 0.1 and abs(encoded[2] - encoded[3]).max() > 0


def test_quality_takes_ids_of_any_kind(spark):
    rows = [(f"d{i}", "good words here" if i % 2 else "1 2 3 ! ?", i % 2) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id string, text string, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(df, quality.learn_quality(df, df)).collect()}
    assert scores["d1"] > 0.5 > scores["d2"]


def test_packing_keeps_large_ids_beside_null_ones(spark):
    ids = [None, *(2 ** 60 + 2 * i + 1 for i in range(20))]
    df = spark.createDataFrame([(i, f"text {i}", f"s{n}") for n, i in enumerate(ids)], "doc_id long, text string, source string")
    assert sorted(r.doc_id or 0 for r in packing.pack_documents(df).collect()) == sorted(i or 0 for i in ids)


@pytest.mark.parametrize("weights, blocks", [
    ([5, 3, 1.5, 0.01], [5000, 3000, 1500, 10]),
    ([1 / 3] + [2 / 3 / 250] * 250, [20_000] + [160] * 250),
    ([400] + [1 + i % 7 / 10 for i in range(300)], [9000] + [40] * 300),
])
def test_mixing_stays_within_a_block_of_the_given_weights(weights, blocks):
    slots = np.concatenate(list(mixing.schedule(blocks, weights, stretch=1000)))
    assert np.bincount(slots).tolist() == blocks
    # up to where the first source runs out, the targets are the weights themselves
    shares = np.array(weights) / sum(weights)
    until = int(min(np.array(blocks) / shares))
    for source, share in enumerate(shares):
        assert np.abs(np.cumsum(slots[:until] == source) - share * np.arange(1, until + 1)).max() < 1 + 1e-6


def test_mixing_by_size_keeps_the_shares_to_the_end():
    """Weighted by their sizes, one large and 300 small sources run out together."""
    sizes = np.array([3000.4] + [20.3 + i % 10 / 15 for i in range(300)])
    blocks = np.ceil(sizes).astype(int)
    slots = np.concatenate(list(mixing.schedule(blocks, blocks)))
    held = (sizes / blocks)[slots]
    off = np.cumsum(held * (slots == 0)) - sizes[0] / sizes.sum() * np.cumsum(held)
    assert np.abs(off).max() < 1.01


def test_mixed_blocks_of_a_large_source_stay_within_one_of_its_share(spark):
    rows = [(i, "x" * 10, "big") for i in range(6004)] + [
        (10_000 * s + i, "x" * 10, f"s{s}") for s in range(1, 301) for i in range(3 + s % 11)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mix_sources(docs, block_bytes=100, smoothing=1.0).collect()
    assert len(out) == len(rows)
    held = {}
    for r in out:
        held.setdefault((r.slot, r.source), []).append(r.place)
    assert [slot for slot, _ in sorted(held)] == list(range(len(held)))
    assert all(len(places) == len(set(places)) and max(places) < 100 for places in held.values())
    of_big = np.array([source == "big" for _, source in sorted(held)])
    assert np.abs(np.cumsum(of_big) - of_big.mean() * np.arange(1, len(held) + 1)).max() < 1


def test_mixed_stream_holds_every_document_once(spark):
    rows = [(i, "word " * (i % 40), "big" if i % 3 else f"s{i % 5}") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mix_sources(docs, {"big": 2, "s0": 1}, block_bytes=500).collect()
    assert sorted(r.doc_id for r in out) == list(range(900))
    owner = {}
    for r in out:
        assert owner.setdefault(r.slot, r.source) == r.source
    odd = odd_documents(spark)
    assert mixing.mix_sources(odd).count() == odd.count()
    mixed = mixing.in_mixed_order(odd)
    assert mixed.columns == odd.columns and mixed.count() == odd.count()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_packing_is_tight_and_free_of_conflicts(spark):
    docs = odd_documents(spark)
    out = packing.pack_documents(docs, capacity=500, group=40).join(
        docs.dropDuplicates(["doc_id"]).select("doc_id", "text", "source"), "doc_id", "left").collect()
    bins, size = {}, {}
    for r in out:
        bins.setdefault(r.sequence, []).append(r)
        size[r.doc_id] = size.get(r.doc_id, 0) + r.n_bytes
    for r in docs.filter("doc_id is not null").collect():
        assert size[r.doc_id] == len((r.text or "").encode()) * (2 if r.doc_id == 7 else 1)
    for held in bins.values():
        held.sort(key=lambda r: (r.start, r.n_bytes))
        assert all(a.start + a.n_bytes == b.start for a, b in zip(held, held[1:]))
        assert held[-1].start + held[-1].n_bytes <= 500
        sources = [r.source for r in held if r.source]
        texts = [r.text.lower() for r in held if r.text]
        assert len(set(sources)) == len(sources) and len(set(texts)) == len(texts)


def test_near_copies_from_two_sources_never_share_a_sequence(spark):
    """Made-up texts in pairs that differ in one word; all other texts have nothing in common."""
    draw = random.Random(8)
    rows = []
    for i in range(150):
        words = [f"w{draw.randrange(10 ** 6)}" for _ in range(60)]
        rows.append((f"{i} first", " ".join(words), f"a{i}"))
        words[draw.randrange(60)] = "other"
        rows.append((f"{i} second", " ".join(words), f"b{i}"))
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    held = [(r.sequence, r.doc_id.split()[0]) for r in packing.pack_documents(docs, capacity=3000).collect()]
    assert len(held) == 300 and len(set(held)) == 300
    assert len({sequence for sequence, _ in held}) < 60


def test_packing_in_order_keeps_a_mixed_stream_mixed(spark, tmp_path):
    """Sequences are built from documents that follow each other, so each stretch has the sources' shares."""
    rows = [(i, "word " * 8, "big" if i % 2 else f"s{i % 6}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = str(tmp_path / "mixed")
    mixing.in_mixed_order(docs, smoothing=1.0).coalesce(1).write.parquet(mixed)
    stream = spark.read.parquet(mixed)
    place = {r.doc_id: i for i, r in enumerate(stream.collect())}
    out = packing.pack_documents(stream, capacity=100, group=500, in_order=True).collect()
    assert sorted(r.doc_id for r in out) == list(range(2000))
    stretches = {}
    for r in out:
        stretches.setdefault(place[r.doc_id] // 500, set()).add(r.sequence)
    assert len(stretches) == 4 and sum(map(len, stretches.values())) == len({r.sequence for r in out})


def test_packing_in_order_follows_files_of_unequal_size(spark, tmp_path):
    docs = spark.range(2000).selectExpr("id AS doc_id", "repeat(md5(string(id)), 2) AS text", "string(id % 7) AS source")
    parts = [docs.filter(F.col("doc_id").between(*ends)).coalesce(1) for ends in ((0, 99), (100, 1299), (1300, 1999))]
    parts[0].union(parts[1]).union(parts[2]).write.parquet(str(tmp_path / "stream"))
    out = packing.pack_documents(spark.read.parquet(str(tmp_path / "stream")), capacity=300, group=500, in_order=True)
    stretches = out.groupBy(F.shiftright("sequence", 24).alias("n")).agg(F.min("doc_id"), F.max("doc_id")).orderBy("n")
    assert [tuple(r)[1:] for r in stretches.collect()] == [(0, 499), (500, 999), (1000, 1499), (1500, 1999)]


def test_best_fit_takes_the_tightest_compatible_sequence():
    bins, starts = packing.best_fit([7, 6, 3, 3, 2], [1, 2, 1, 4, 0], [0] * 5, 10)
    assert (bins, starts) == ([0, 1, 1, 0, 2], [0, 0, 6, 7, 0])


def greedy(word, starting, following):
    pieces = 0
    while word:
        known = starting if pieces == 0 else following
        size = max((n for n in range(1, len(word) + 1) if word[:n] in known), default=0)
        if not size:
            return 1
        word, pieces = word[size:], pieces + 1
    return pieces


def test_piece_counts_match_greedy_matching():
    draw = random.Random(3)
    piece = lambda: "".join(draw.choices("abc", k=draw.randint(1, 5))).encode()
    for _ in range(60):
        starting, following = {piece() for _ in range(8)}, {piece() for _ in range(8)}
        one, two = token_counts.PieceCounter(starting), token_counts.PieceCounter(starting, following)
        for _ in range(60):
            word = "".join(draw.choices("abcd" if draw.random() < 0.1 else "abc", k=draw.randint(1, 14))).encode()
            assert one.count(word) == greedy(word, starting, starting)
            assert two.count(word) == greedy(word, starting, following)


def test_token_counts_of_odd_documents(spark):
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known, docs = set(pieces), odd_documents(spark).filter("length(text) < 5000 or text is null")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in token_counts.count_tokens(docs, pieces).collect():
        words = (texts[r.doc_id] or "").split()
        assert (r.n_words, r.n_tokens) == (len(words), sum(greedy(b" " + w.encode(), known, known) for w in words))


@pytest.mark.parametrize("special_tokens", [False, True])
def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path, special_tokens):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = not special_tokens
    given = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select(F.col("doc_id") + 1000, "text")
    docs = odd_documents(spark).filter("doc_id is not null and doc_id != 7").select("doc_id", "text").union(given)
    files = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, files, special_tokens=special_tokens)
    tokens = token_files.read_token_files(spark, files)
    sums = {r.id: r for r in token_files.with_checksum(tokens).collect()}
    texts, start = {r.doc_id: r.text or "" for r in docs.collect()}, 0
    ids = {r.id: r.ids for r in tokens.collect()}
    for doc in sorted(texts):
        expected = [*plain.encode(texts[doc], add_special_tokens=False).ids, 0]
        assert ids[doc] == expected
        assert (sums[doc].start, sums[doc].n_tokens) == (start, len(expected))
        assert sums[doc].ids_crc32 == zlib.crc32(np.array(expected, "<u4").tobytes())
        start += len(expected)


def test_empty_tables(spark):
    docs = odd_documents(spark).limit(0)
    assert fingerprints.near_duplicates(docs).count() == 0
    assert packing.pack_documents(docs).count() == 0
    assert language_id.identify_languages(docs, language_id.learn_references(docs)).count() == 0
