"""Text operators on small made-up documents, against brute force, with odd rows throughout."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spendlake.llm.bag_minhash import signatures
from spendlake.llm.decontamination import BLOCK_WORDS, find_contamination
from spendlake.llm.exact_dedup import exact_duplicates
from spendlake.llm.line_dedup import remove_spread_lines
from spendlake.llm.near_dedup import near_duplicates
from spendlake.llm.packing import CAPACITY, assemble_sequences, evolve, pack_pieces, token_pieces
from spendlake.llm.quality import score_quality, train_quality
from spendlake.llm.token_counts import count_tokens
from spendlake.llm.toxicity import score_toxicity, train_toxicity

# "digest", "keep_id" and "score" clash with columns that the operators make on the way.
SCHEMA = "doc_id bigint, text string, lang string, source string, digest string, keep_id int, score double"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijk", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, near copies, shared lines, empty and very long ones."""
    rng = random.Random(3)
    base = [prose(rng, 120) for _ in range(12)]
    shared = prose(rng, 8)
    texts = [*base, *base[:4], base[0], None, None, "", "!!!", "!!!", "one two", "One, two.", "Ünï x 1é"]
    texts += [" ".join(t.split()[:k] + ["changed"] + t.split()[k + 1 :]) for t in base[:5] for k in (3, 60, 119)]
    texts += [f"{prose(rng, 30)}\n{shared}\n{prose(rng, 5)}" for _ in range(9)]
    texts += [prose(rng, 30_000), "a" * 50_000]
    return [(k, t, None if k % 5 == 0 else "en", None if k % 7 == 0 else f"s{k % 6}", "x", 1, 0.5) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, empty):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1] or ""].append(row[0])
    found = {r.doc_id: r for r in exact_duplicates(docs).collect()}
    assert len(found) == len(rows)
    for text, ids in groups.items():
        for k in ids:
            expected = (max(ids), len(ids), k == max(ids), hashlib.sha256(text.encode()).hexdigest())
            assert tuple(found[k])[1:] == expected
    assert exact_duplicates(empty).count() == 0


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    bags = {}
    for row in rows:
        words = WORD.findall((row[1] or "").lower())
        grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)] if len(words) >= 5 else [tuple(words)]
        bags[row[0]] = Counter(grams if words else [row[1] or ""])
    parent = {k: k for k in bags}

    def top(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in bags:
        for b in range(a):
            shared = sum((bags[a] & bags[b]).values())
            if shared >= 0.8 * (sum(bags[a].values()) + sum(bags[b].values()) - shared):
                parent[max(top(a), top(b))] = min(top(a), top(b))
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == {k: top(k) for k in bags}
    assert near_duplicates(empty).count() == 0


def test_partners_are_found_in_a_large_family_just_below_the_threshold(spark):
    """Invented texts from one template: partners have a similarity of 0.811, all others of 0.769."""
    common = " ".join(f"t{k}" for k in range(404))
    texts = [
        (n, " ".join([common, *(f"p{n // 2}x{k}" for k in range(12)), *(f"o{n}x{k}" for k in range(48))])) for n in range(200)
    ]
    table = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(4)
    assert {r.doc_id: r.class_id for r in near_duplicates(table).collect()} == {n: n - n % 2 for n in range(200)}


def test_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(1)
    one = {int(k): int(rng.integers(1, 9)) for k in rng.integers(0, 1 << 44, 300)}
    two = {k: n if rng.random() < 0.7 else int(rng.integers(1, 9)) for k, n in one.items() if rng.random() < 0.9}
    shared = sum(min(one[k], n) for k, n in two.items())
    exact = shared / (sum(one.values()) + sum(two.values()) - shared)

    def sign(bag):
        return signatures(np.zeros(len(bag), int), np.array(list(bag), np.uint64), np.array(list(bag.values())), 1, 20_000)

    assert abs((sign(one) == sign(two)).mean() - exact) < 0.015


def test_boilerplate_lines_go_except_their_first(docs, rows, empty):
    sites, ids, first = defaultdict(set), defaultdict(set), {}
    for row in rows:
        for at, line in enumerate((row[1] or "").split("\n")):
            if line.strip():
                sites[line.strip(" ")].add(row[3] or "")
                ids[line.strip(" ")].add(row[0])
                first.setdefault(line.strip(" "), (row[0], at))
    spread = {x for x in sites if len(sites[x]) >= 4 or len(x.split()) > 50 and len(ids[x]) > 1}
    cleaned = remove_spread_lines(docs, least_sites=4)
    assert cleaned.columns == [*docs.columns, "n_removed"]
    found = {r.doc_id: r for r in cleaned.collect()}
    assert len(found) == len(rows) and any(r.n_removed for r in found.values())
    for row in rows:
        lines = None if row[1] is None else row[1].split("\n")
        kept = lines and [x for k, x in enumerate(lines) if x.strip(" ") not in spread or first[x.strip(" ")] == (row[0], k)]
        assert found[row[0]].text == (None if lines is None else "\n".join(kept))
    assert remove_spread_lines(empty).count() == 0


def test_short_lines_and_other_line_ends_count(spark):
    """Invented pages of eight sites, of which half end their lines in the Windows way."""
    texts = [(k, f"Own {k}\r\nRead more\r\n" if k % 2 else f"Own {k}\nRead more\n", f"s{k}") for k in range(8)]
    found = remove_spread_lines(spark.createDataFrame(texts, "doc_id int, text string, source string")).collect()
    assert {r.doc_id: r.text for r in found} == {
        k: text if k == 0 else text.replace("Read more\r\n", "").replace("Read more\n", "") for k, text, _ in texts
    }


def test_long_lines_go_from_the_second_document_on(spark):
    """Invented lines of 50 and 51 words, all on one site."""
    short, long = " ".join(f"a{k}" for k in range(50)), " ".join(f"b{k}" for k in range(51))
    alone = long.upper()
    texts = [(1, f"{alone}\n{alone}"), (2, f"{short}\n{long}"), (3, f"{long} \nown\n{short}"), (4, long), (None, long)]
    table = spark.createDataFrame([(k, t, "s") for k, t in texts], "doc_id bigint, text string, source string")
    found = {r.doc_id: (r.text, r.n_removed) for r in remove_spread_lines(table).collect()}
    assert found == {1: (texts[0][1], 0), 2: (texts[1][1], 0), 3: (f"own\n{short}", 1), 4: ("", 1), None: (long, 0)}


def test_contamination_matches_every_window(spark, docs, rows, empty):
    long = rows[2][1].split()
    items = [(1, " ".join(long[20:45]).upper()), (2, "one two"), (3, None), (1, " ".join(long[20:45]).upper()), (None, "ünï X"), (4, "--")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    windows = defaultdict(set)
    for item, text in items:
        words = WORD.findall((text or "").translate(fold))
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[at : at + size])].add(item)
    found = {r.doc_id: r for r in find_contamination(docs, benchmark).collect()}
    for row in rows:
        words, hit, named = WORD.findall((row[1] or "").translate(fold)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    named |= {str(i) for i in items_here if i is not None}
        digest = hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()
        assert tuple(found[row[0]]) == (row[0], len(words), len(hit), len(named), digest, bool(hit))
    assert find_contamination(empty, benchmark).count() == 0
    assert find_contamination(docs, benchmark.limit(0)).filter("contaminated").count() == 0


def test_passages_of_very_long_texts_are_found_across_blocks(spark):
    # Invented words; the passage lies across a block's end, the short item at the very end.
    words = [f"w{k}" for k in range(3 * BLOCK_WORDS)]
    words[BLOCK_WORDS - 7 : BLOCK_WORDS + 8] = [f"p{k}" for k in range(15)]
    words[-2:] = ["last", "words"]
    items = spark.createDataFrame([(1, " ".join(f"p{k}" for k in range(15))), (2, "last words")], "item_id int, text string")
    found = find_contamination(spark.createDataFrame([(1, " ".join(words))], "doc_id int, text string"), items).first()
    assert (found.n_words, found.n_hit, found.n_items) == (len(words), 17, 2)


@pytest.fixture(scope="module")
def odd_texts(spark):
    """Made-up character salads that cross every rule of a tokenizer's split pattern."""
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "'s", "'LL", "a", "Bb", "Éc", "9", "½", "!", "<|endoftext|>", "\x1c", "\x85", "́", "中", "😀", "aaaaaa", "\t"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(2000)] + [None, "", "a" * 9000, " ".join(rng.choices("abcdefg", k=9000))]
    return texts, spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_token_counts_match_the_tokenizer(odd_texts, empty):
    texts, table = odd_texts
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for row in count_tokens(table, path).collect():
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids))
    assert count_tokens(empty, path).count() == 0


def test_packing_is_a_round_trip(odd_texts, empty):
    texts, table = odd_texts
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    packed = pack_pieces(token_pieces(table, path)).cache()
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in assemble_sequences(packed).collect()}
    pieces = defaultdict(dict)
    for row in packed.collect():
        pieces[row.doc_id][row.piece] = sequences[row.sequence_id][row.offset : row.offset + row.length]
    total = 0
    for k, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.concatenate([pieces[k][p] for p in sorted(pieces[k])]).tolist() == ids
        total += len(ids)
    assert sum(map(len, sequences.values())) == total and max(map(len, sequences.values())) <= CAPACITY
    assert len(sequences) == -(-total // CAPACITY)
    assert pack_pieces(token_pieces(empty, path)).count() == 0


def test_packings_stay_valid_where_the_bound_is_out_of_reach():
    sizes = np.random.default_rng(2).integers(1300, 2900, 400)
    bins = evolve(sizes, [], 1)
    assert np.bincount(bins, sizes).max() <= CAPACITY and set(bins) == set(range(bins.max() + 1))
    assert len(set(bins)) <= len(set(evolve(sizes, [np.arange(400)], 1)))


def test_toxicity_and_quality_learn_from_held_out_labels(spark):
    """Invented prose in which one word in twelve marks the toxic class, and junk symbols the bad one."""
    rng = random.Random(9)
    rows = []
    for k in range(900):
        words = prose(rng, 60).split()
        toxic, bad = k % 3 == 0, k % 4 == 0
        words = [("grumblefoo" if toxic and i % 12 == 0 else w) + ("$%" if bad else "") for i, w in enumerate(words)]
        rows.append((k, " ".join(words), "en", "s", int(toxic), int(not bad)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, toxic int, good int")
    odd = spark.createDataFrame([(5000, None, None, None), (5001, "", "", "")], "doc_id bigint, text string, lang string, source string")
    docs = table.select(*odd.columns).unionByName(odd)
    taught = table.filter("doc_id < 600")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, train_toxicity(docs, taught.selectExpr("doc_id", "toxic label"))).collect()}
    assert len(scores) == 902 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[k] >= 0.5) == (k % 3 == 0) for k in range(600, 900)]) > 0.95
    model = train_quality(docs, taught.selectExpr("doc_id", "good label"))
    quality = {r.doc_id: r.quality_score for r in score_quality(docs, model).collect()}
    assert np.mean([(quality[k] >= 0.5) == (k % 4 != 0) for k in range(600, 900)]) > 0.95
    nothing = taught.limit(0).selectExpr("doc_id", "good label")
    assert score_quality(docs, train_quality(docs, nothing)).filter("quality_score = 1").count() == 902
    assert {r.score for r in score_toxicity(docs, train_toxicity(docs, nothing)).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), (np.array([0]), np.array([1.0]))).count() == 0
