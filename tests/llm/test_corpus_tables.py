"""Quality rules, phrases and manifests of small made-up corpora, against brute-force versions."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskpulse.llm import merkle_manifest, phrases, repetition
from deskpulse.session import ship_package

# Columns named like those the operators use inside.
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, id string, count int, tree int, words string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: random words with cuts, odd spaces, repeats, nulls, an empty and a very long text.
    random.seed(7)
    texts = [" ".join(random.choice(["The", "cat", "sat", "on.", "a\n", "mat,", "É", "#1\t"]) for _ in range(random.randint(0, 90))) for _ in range(300)]
    texts += [None, "", " \n\t", "a", "\x1c b\x1cb", "same line here\nsame line here\n\n \n", "😀 " * 5000 + "end", texts[0], texts[0]]
    found = [(k if k % 50 else None, f"s{k % 3}" if k % 4 else None, ["en", "fr", None][k % 3], len(x or ""), x, "i", 1, 2, "w") for k, x in enumerate(texts)]
    return [*found, found[5], found[5]]


@pytest.fixture(scope="module")
def documents(spark, rows):
    ship_package(spark)
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def measured(text):
    """All repeats by comparing every pair of places."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    longest = np.zeros(len(words) + 1, int)
    common = np.zeros(len(words) + 1, int)
    for first in range(len(words) - 1, -1, -1):
        same = np.array([word == words[first] for word in words] + [False])
        common = np.where(same, np.append(common[1:], 0) + 1, 0)
        others = np.delete(common, first)
        longest[first] = others.max(initial=0)

    def covered(least):
        return len({place for start, size in enumerate(longest) if size >= least for place in range(start, start + size)})

    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), covered(3), covered(10), longest.max())


def test_measures_equal_a_comparison_of_all_places(documents, rows, nothing):
    got = repetition.quality_rules(documents).collect()
    short = [r for r in rows if len(r[4] or "") < 1000]
    assert Counter((r.doc_id, *r[1:8]) for r in got if r.n_words < 1000) == Counter((r[0], *measured(r[4])) for r in short)
    assert len(got) == len(rows)
    long = next(r for r in got if r.n_words == 5001)
    assert (long.n_repeat_words, long.longest_repeat, long.base_failed, long.kept) == (5000, 4999, True, False)
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and not (r.base_failed and r.kept)
    assert repetition.quality_rules(nothing).count() == 0


def test_texts_with_a_large_repeated_passage_are_not_kept(spark):
    # Made-up texts of words that differ, in which one passage comes again.
    own = [f"w{k}" for k in range(200)]
    texts = [own, own[:150] + own[:12], own[:100] + own[:45]]
    frame = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (r.base_failed, r.kept, r.longest_repeat) for r in repetition.quality_rules(frame).collect()}
    assert got == {0: (False, True, 0), 1: (False, True, 12), 2: (True, False, 45)}
    loose = repetition.quality_rules(frame, repetition.Limits(repeat_percent=100)).collect()
    assert [r.kept for r in sorted(loose)] == [True, True, False]


def mined(rows, least, best):
    counts, total = defaultdict(Counter), Counter()
    for _, _, lang, _, text, *_ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {x: a for x, a in found.items() if a >= least and len(x) > 1}
        ranked = []
        for x, a in frequent.items():
            if any(100 * b >= 80 * a and len(y) > len(x) and any(y[i : i + len(x)] == x for i in range(len(y))) for y, b in frequent.items()):
                continue
            score, cut = min((2_000_000 * a // (found[x[:k]] + found[x[k:]]), k) for k in range(1, len(x)))
            ranked.append((-score, -a, " ".join(x).encode(), found[x[:cut]], found[x[cut:]]))
        out += [(lang, k, x.decode(), -a, l, r, total[lang], -score) for k, (score, a, x, l, r) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("bits", [1 << 15, 1 << 31])
def test_phrases_equal_brute_force(documents, rows, nothing, monkeypatch, bits):
    # With the small table of bits, rare phrases pass the first count and must fall in the second.
    monkeypatch.setattr(phrases, "MOST_BITS", bits)
    got = sorted(tuple(r) for r in phrases.mine_phrases(documents, least=4, best=60).collect())
    assert got == mined(rows, 4, 60) and len(got) > 100
    assert phrases.mine_phrases(nothing).count() == 0


def test_rare_pairs_that_share_a_bit_stay_apart(spark):
    # Made-up words, most of them rare, so that many hashes meet in a small table.
    random.seed(3)
    texts = [" ".join(f"w{int(random.paretovariate(0.6)) % 5000}" for _ in range(400)) for _ in range(150)]
    found = [(k, None, "en", 0, x) for k, x in enumerate(texts)]
    frame = spark.createDataFrame([(x[2], x[4]) for x in found], "lang string, text string")
    assert sorted(tuple(r) for r in phrases.mine_phrases(frame, least=5, best=500).collect()) == mined(found, 5, 500)


def test_few_rare_hashes_pass_for_frequent_ones(spark):
    # Made-up words, each alone on its line and there twice.
    ship_package(spark)
    words = "\n".join(f"w{k}" for k in range(4000))
    table = phrases._frequent_bits(spark.createDataFrame([("en", words)] * 2, "lang string, text string"), least=2)
    known = phrases._Words("en", [words.encode()])
    assert phrases._marked(known.word_hashes[known.is_word], table).all()
    others = np.random.default_rng(1).integers(0, 1 << 64, 100_000, np.uint64)
    assert phrases._marked(others, table).mean() < 0.01


def test_a_language_without_frequent_words_has_no_phrases(spark):
    ship_package(spark)
    rows = [("en", "one two")] * 6 + [("fr", "trois quatre cinq")]
    got = [tuple(r) for r in phrases.mine_phrases(spark.createDataFrame(rows, "lang string, text string").coalesce(1), least=5).collect()]
    assert got == [("en", 1, "one two", 6, 6, 6, 12, 1_000_000)]


def test_scores_do_not_overflow(spark):
    counts = spark.createDataFrame([("en", 1, "a", 9 * 10**17), ("en", 1, "b", 9 * 10**17), ("en", 2, "a b", 9 * 10**17)], "lang string, size int, phrase string, count long")
    assert phrases._scored(counts.where("size > 1"), counts).first().score == 1_000_000


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def proved(leaves):
    """The root, and for each leaf the siblings left and right of its path."""
    proofs, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for k, place in enumerate(at):
            first = place // 16 * 16
            proofs[k].append(("".join(leaves[first:place]), "".join(leaves[place + 1 : first + 16])))
            at[k] = place // 16
        leaves = [sha(*leaves[k : k + 16]) for k in range(0, len(leaves), 16)]
    return leaves[0], proofs


@pytest.mark.parametrize("size", [1, 2, 16, 17, 256, 257, 4097])
def test_proofs_of_trees_of_any_size(spark, size):
    digests = [sha(str(k)) for k in range(size)]
    leaves = spark.createDataFrame([("t", k, x) for k, x in enumerate(digests)] + [("u", 1, "alone")], "tree string, id long, leaf string").repartition(3)
    rows, roots = merkle_manifest.prove_leaves(leaves)
    root, proofs = proved(digests)
    assert {r.tree: r.root for r in roots.collect()} == {"t": root, "u": "alone"}
    got = rows.where("tree = 't'").withColumn("folded", merkle_manifest.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert {r.id: [tuple(x) for x in r.proof] for r in got} == dict(enumerate(proofs)) and {r.folded for r in got} == {root}


def test_manifest_finds_changed_rows(documents, rows, nothing):
    def leaf(row):
        return sha(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:5]])

    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(((row[0] is not None, row[0] or 0), leaf(row)))
    order = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    subroots = [proved([x for _, x in sorted(groups[name])])[0] for name in order]
    got = merkle_manifest.check_manifest(documents).collect()
    assert Counter((r.doc_id, r.leaf) for r in got) == Counter((row[0], leaf(row)) for row in rows)
    assert {r.root for r in got} == {proved(subroots)[0]} and {r.subroot for r in got} == set(subroots)
    texts = {leaf(row): row[4] for row in rows}
    for r in got:
        changed = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and re.search("[A-Z]", texts[r.leaf] or "")
        assert r.verified == (r.folded_root == r.root) == (not changed)
    assert merkle_manifest.check_manifest(nothing).count() == 0
