"""Corpus operators against brute force, on small tables with odd rows (all texts are made up)."""

import hashlib
import math
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from haulcast.llm import (
    context_tree,
    main_text,
    near_duplicates,
    phrase_fingerprint,
    quality_classifier,
    sequence_packing,
    source_mixing,
    texts,
    token_counts,
    vector_neighbours,
    warc_archive,
)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LONG = " ".join(f"word{k * k % 997}" for k in range(9000))
BASE = " ".join(f"term{k}" for k in range(60))
ROWS = [
    (1, BASE, "a"),
    (2, BASE.upper(), "a"),
    (3, BASE + " more", "b"),
    (4, LONG, "a"),
    (5, "", None),
    (6, None, "a"),
    (7, " \t\n", "b"),
    (8, "one two", "b"),
    (8, "one two", "b"),
    (None, BASE, "a"),
    (9, "naïve été  x <|endoftext|>  y", "c"),
]


@pytest.fixture()
def docs(spark):
    """Documents with nulls, repeated rows, a long text and a column whose name clashes with results."""
    texts.prepare(spark)
    return spark.createDataFrame([(*r, 0.5) for r in ROWS], "doc_id long, text string, source string, score double")


def words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))


def test_token_counts_and_packed_ids_are_the_tokenizers_own(spark, docs):
    encode = token_counts.load(TOKENIZER)
    ids = {(i, t): [*e.ids, 1] for (i, t, _), e in zip(ROWS, encode([t or "" for _, t, _ in ROWS]), strict=True)}
    got = token_counts.count_tokens(docs, TOKENIZER).collect()
    assert Counter((r.doc_id, r.n_tokens + 1) for r in got) == Counter((r[0], len(ids[r[:2]])) for r in ROWS)
    pieces = sequence_packing.pack(docs, TOKENIZER, window=64)
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in sequence_packing.sequences(pieces).collect()}
    assert all(len(whole[k]) == 64 for k in range(len(whole) - 1))
    stream = np.concatenate([whole[k] for k in range(len(whole))])
    assert len(stream) == sum(len(ids[r[:2]]) for r in ROWS)
    for r in pieces.collect():
        assert zlib.crc32(r.ids) == zlib.crc32(stream[r.sequence_id * 64 + r.offset :][: r.length].astype("<u4").tobytes())
        assert any(np.array_equal(np.frombuffer(r.ids, "<u4"), v[r.start : r.start + r.length]) for (i, _), v in ids.items() if i == r.doc_id)


def test_near_duplicates_link_by_shingles(docs):
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert {(1, 56, 1, True), (2, 56, 1, False), (3, 57, 1, False), (5, 0, 5, True), (6, 0, 6, True), (7, 0, 7, True), (8, 1, 8, True), (None, 56, None, True)} <= got


def test_near_duplicates_of_crowded_groups_match_brute_force(spark):
    texts.prepare(spark)
    rng = np.random.default_rng(1)
    made = []
    for k in range(150):
        own = BASE.split() + [f"tail{j}" for j in range(60)]
        for at in rng.integers(0, len(own), k % 7):
            own[at] = f"edit{k}-{at}"
        made.append((k, " ".join(own)))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for _, t in made]
    root = list(range(len(made)))
    for a in range(len(made)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = near_duplicates.near_duplicates(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(root))


def test_near_duplicates_find_very_short_copies(spark):
    texts.prepare(spark)
    made = [(2 * k + j, " ".join(f"w{k}x{i}" for i in range(7)) + " end" * j) for k in range(4000) for j in (0, 1)]  # 3 of 4 shingles in common
    got = near_duplicates.near_duplicates(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 for r in got)


def test_vectors_link_by_cosine(spark):
    texts.prepare(spark)
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.4]), (4, [0.6, 1.0]), (5, None), (6, [0.0, 0.0]), (7, [float("nan"), 1.0]), (8, [1.0, 0.0]), (9, []), (10, [None, 1.0])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_neighbours.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert got == {1: (3, 1), 2: (3, 1), 3: (3, 1), 8: (3, 1), 4: (0, 4), 5: (0, 5), 6: (0, 6), 7: (0, 7), 9: (0, 9), 10: (0, 10)}


def crowded_vectors(rows, pairs):
    """Made-up vectors at a cosine of about 0.8 to each other, the last ``pairs`` of them at 0.91 to the first ones."""
    rng = np.random.default_rng(5)
    own, other = rng.normal(size=(rows, 63)), rng.normal(size=(pairs, 63))
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    other -= (other * own[:pairs]).sum(axis=1, keepdims=True) * own[:pairs]
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    own = np.vstack([own, 0.55 * own[:pairs] + math.sqrt(1 - 0.55**2) * other])
    return np.hstack([np.full((len(own), 1), math.sqrt(0.8)), math.sqrt(0.2) * own])


def test_vector_links_equal_brute_force_in_crowded_tables(spark):
    texts.prepare(spark)
    rng = np.random.default_rng(6)
    near = rng.normal(size=64) + 0.05 * rng.normal(size=(300, 64))
    vectors = np.vstack([crowded_vectors(1500, 60), near, rng.normal(size=(400, 64))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    first = np.arange(len(unit))
    for _ in first:
        if (first == (least := np.where(linked, first, len(unit)).min(axis=1))).all():
            break
        first = least
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = sorted(vector_neighbours.link_vectors(table).collect())
    assert [(r.n_links, r.component_id) for r in got] == list(zip(linked.sum(axis=1) - 1, first, strict=True))
    assert vector_neighbours.link_vectors(table.limit(0)).count() == 0


def test_vector_passes_measure_what_they_find():
    rows, pairs = 5000, 400
    vectors = crowded_vectors(rows, pairs)
    batch = pa.RecordBatch.from_pydict({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    keys = np.stack(next(vector_neighbours._keys(iter([batch]), 0)).column("keys").to_numpy(zero_copy_only=False))
    met, expected = 0, 0.0
    for number in range(8):
        order = np.argsort(keys[:, number])
        kinds = {"width": np.full(len(order), 64, np.int32), "pass": np.full(len(order), number, np.int32), "key": keys[order, number]}
        ordered = pa.RecordBatch.from_pydict({"vec_id": order, "embedding": list(vectors[order]), **kinds})
        measured = []
        links = list(vector_neighbours._neighbours(iter([ordered.slice(0, 1700), ordered.slice(1700)]), 0, measured))
        found = {tuple(sorted(link)) for part in links for link in zip(part.column("a").to_pylist(), part.column("b").to_pylist(), strict=True)}
        met += sum((k, rows + k) in found for k in range(pairs)) / pairs
        sure = np.concatenate([m.column("sure").to_numpy() for m in measured])
        assert len(sure) == len(vectors) - 2 * vector_neighbours.WINDOW
        expected += np.mean(1 - np.exp(-sure))
    assert 0.1 < expected / 8 <= met / 8 + 0.03


def phrases(text):
    """The set of Lempel-Ziv phrases: each is the shortest stretch not met as a phrase before."""
    found, start, data = set(), 0, text.encode()
    for end in range(1, len(data) + 1):
        if data[start:end] not in found:
            found.add(data[start:end])
            start = end
    return found


def alike(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_fingerprints_follow_the_next_document(spark):
    texts.prepare(spark)
    rows = [(3, "abcdefgh" * 9), (1, "été à la mer " * 5), (2, None), (7, "x"), (8, LONG), *((2**60 + k, f"text {k} " * k) for k in range(8))]
    got = {r.doc_id: r for r in phrase_fingerprint.fingerprint_neighbours(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    order = sorted((i, t or "") for i, t in rows)
    for (i, text), (_, after) in zip(order, [*order[1:], order[0]], strict=True):
        cut = len(text) // 4
        assert got[i].edited_sha256 == hashlib.sha256((text[: len(text) - cut] + after[:cut]).encode()).hexdigest()
        assert got[i].near_next == pytest.approx(alike(phrases(text), phrases(after)), abs=0.12)
    assert phrase_fingerprint.Phrases(b"abcabcabc").grown(b"abd").ends == phrase_fingerprint.Phrases(b"abcabcabcabd").ends


def test_fingerprints_of_many_runs_keep_the_order(spark, monkeypatch):
    texts.prepare(spark)
    monkeypatch.setattr(phrase_fingerprint, "RUN_ROWS", 7)
    rows = [(2**60 + k, f"made up text {k}") for k in range(100)]
    rows += [(None, "no id"), (5, "twice"), (5, "twice")]
    got = phrase_fingerprint.fingerprint_neighbours(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    after = {r.doc_id: r.edited_sha256 for r in got}
    for key, text in rows[:99]:
        cut = len(text) // 4
        assert after[key] == hashlib.sha256((text[: len(text) - cut] + f"made up text {key - 2**60 + 1}"[:cut]).encode()).hexdigest()


def test_language_scores_match_counts_and_sum_to_one(docs):
    got = context_tree.score(docs, F.coalesce(F.col("doc_id") != 3, F.lit(True))).collect()
    counts = Counter(w for i, t, _ in ROWS if i != 3 for w in [*words(t), b"\n"])
    total, distinct = sum(counts.values()), len(counts)
    want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in [*words(ROWS[2][1]), b"\n"])
    mine = next(r for r in got if r.doc_id == 3)
    assert (mine.n_tokens, mine.n_known, mine.train_tokens) == (62, 61, total) and mine.base_score == pytest.approx(want)
    seen = np.where(np.arange(256) == 97, 5, np.where(np.arange(256) == 98, 2, 0))
    for before in (0, 1):
        keys = np.arange(256) << 8 * context_tree.DEPTH | before
        asked = [context_tree.packed(0, keys, seen * (before == 0), 4), context_tree.packed(1, keys ^ before, seen, 4)]
        found = context_tree.gram_logs(docs.sparkSession.createDataFrame(pa.Table.from_batches(asked))).collect()
        assert sum((10.0 ** context_tree.decoded_logs(r.logs)).sum() for r in found if r.block == 0) == pytest.approx(1)


def weighted(history, context):
    """Chance of a one by context-tree weighting: the mix over all depths, straight from its definition."""

    def log_kt(bits):
        a, b = bits.count(0), bits.count(1)
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def node(path, rows):
        own = log_kt([bit for _, bit in rows])
        if len(path) == context_tree.DEPTH:
            return own
        inner = sum(node((*path, c), [r for r in rows if r[0][len(path)] == c]) for c in sorted({r[0][len(path)] for r in rows}))
        return np.logaddexp(own, inner) - math.log(2)

    return math.exp(node((), [*history, (context, 1)]) - node((), history))


def test_language_scores_equal_the_definition(spark):
    texts.prepare(spark)
    rows = [(1, "abra cadabra"), (2, "abra cab"), (3, "bad cab"), (4, "")]  # made-up texts; 3 is held out
    got = {r.doc_id: r for r in context_tree.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") != 3).collect()}

    def steps(text):
        data = b"".join(w + b" " for w in text.encode().split()) + b"\n"
        for k, byte in enumerate(data):
            yield byte, tuple(reversed((b"\n" * context_tree.DEPTH + data[:k])[-context_tree.DEPTH :]))

    seen = {}
    for key, text in rows:
        for byte, context in steps(text) if key != 3 else ():
            for bit in range(8):
                seen.setdefault((bit, byte >> 8 - bit), []).append((context, byte >> 7 - bit & 1))
    for key, text in rows:
        total = 0.0
        for byte, context in steps(text):
            for bit in range(8):
                one = weighted(seen.get((bit, byte >> 8 - bit), []), context)
                total += math.log10(one if byte >> 7 - bit & 1 else 1 - one)
        assert got[key].score == pytest.approx(total, abs=1e-3)
        assert got[key].bits_per_byte == pytest.approx(-total / math.log10(2) / (len(b"".join(w + b" " for w in text.encode().split())) + 1), abs=1e-3)


def test_language_scores_keep_rare_contexts_of_large_corpora(spark):
    texts.prepare(spark)
    letters = np.random.default_rng(3).integers(97, 123, (2, 500_000), dtype=np.uint8)
    common, rare = letters[0].tobytes().decode(), letters[1, :300].tobytes().decode()
    rows = [*((k, common) for k in range(6)), *((k, rare) for k in range(6, 10))]  # made-up texts
    got = context_tree.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") != 9).where("doc_id = 9").first()
    assert got.score / len(rare) > -0.8


def test_archives_give_back_every_page(spark, scratch):
    texts.prepare(spark)
    rows = [(4, "u4", "<p>é</p>"), (2, "u2", "<p>é</p>"), (3, None, None), (5, "u\r\n5", "a\r\n\r\nWARC/1.1\r\n")]
    written = warc_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{scratch}/archives")
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.html) for r in warc_archive.read_archives(written).collect()}
    assert got == {2: ("response", None, 9, "<p>é</p>"), 4: ("revisit", 2, 9, None), 3: ("response", None, 0, ""), 5: ("response", None, 15, "a\r\n\r\nWARC/1.1\r\n")}


def test_main_text_leaves_boilerplate_out():
    page = (
        "<html><head><title>T</title></head><body><nav>Home News</nav><article><h1>A &amp; B</h1><p>First  line<br>goes on here.<p>Of."
        '<div class="ad">Buy this now</div><script>var x = "</p>";</script><p>Last.</p></article><div class=comments>So good</div><form>Mail</form></body>'
    )
    assert main_text.extract(page, main_text.Weights()) == "A & B\n\nFirst line goes on here.\n\nOf.\n\nLast."
    assert main_text.extract("", main_text.Weights()) == "" and main_text.extract("<p class='x", main_text.Weights()) == ""


def test_main_text_keeps_passages_whose_names_only_resemble_boilerplate():
    page = (
        '<article><p class="share-price">Up 3</p><section id="related-work"><h2 id="comments">Comments</h2>Prior</section>'
        '<p>if <math><mi>x</mi><mo>=</mo><mn>2</mn></math> then</p><div class="comment-list">First!</div></article>'
    )
    assert main_text.extract(page, main_text.Weights()) == "Up 3\n\nComments\n\nPrior\n\nif x=2 then"


def test_main_text_without_an_article_element_is_the_best_stretch(monkeypatch):
    links = "<div><div><a href=1>Home</a></div><div><a href=2>World news today</a></div></div>"
    page = f"<body>{links}<h1>Title</h1><p>{'Some words. ' * 20}</p><ul><li>An item</li></ul><p>End.</p>{links}<div>Copyright</div></body>"
    expected = f"Title\n\n{'Some words. ' * 20}".strip() + "\n\nAn item\n\nEnd."
    assert main_text.extract(page, main_text.Weights()) == expected
    monkeypatch.setattr(main_text, "best_stretch", lambda runs, weights: (0, len(runs) - 1))
    assert main_text.extract(page, main_text.Weights()) != expected


def test_main_text_of_deeply_nested_pages_takes_linear_time():
    start = time.process_time()
    for end in ("</div>", "</span>"):
        assert main_text.extract("<div>" * 50_000 + "deep" + end * 50_000, main_text.Weights()) == "deep"
    assert time.process_time() - start < 20


def test_main_text_learns_from_marked_pages(spark):
    texts.prepare(spark)
    marked = [(k, None, f'<body><div class="ticker">Prices {k} now</div><article><p class="lead">{"Long text. " * 9}{k}</p></article></body>', 1.0) for k in range(1, 31)]
    odd = [(40, "u", None, None), (41, "u", "", 1.0), (41, "u", "", 1.0), (None, "u", "<p>No id</p>", 1.0)]
    plain = [(50, "u", '<body><div class="ticker">Prices now</div><p>Short.</p><div class="ticker">More prices</div></body>', 1.0)]
    pages = spark.createDataFrame(marked + odd + plain, "page_id long, url string, html string, text double")
    weights = main_text.learn_weights(pages)
    assert weights.kinds[".ticker"] < 0 < weights.kinds[".lead"] and weights.tag < 0
    got = sorted(((r.page_id or -1, r.text, r.n_chars) for r in main_text.main_text(pages).collect()))
    assert got[0] == (-1, "No id", 5) and got[-1] == (50, "Short.", 6) and got[-4:-1] == [(40, "", 0), (41, "", 0), (41, "", 0)]
    assert len(got) == 35 and main_text.main_text(pages.limit(0)).isEmpty()


def test_mixing_repeats_by_the_rate(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "concat('text ', 1000 + id % 1000) AS text", "if(id % 4 = 0, 'small', 'large') AS source")
    mixed = source_mixing.mix(docs, {"small": 1.0, "large": 1.0})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["small"] == pytest.approx(2000, abs=200) and counts["large"] == pytest.approx(2000, abs=200)
    assert source_mixing.mix(docs.limit(0)).isEmpty()


def test_quality_on_held_out_labels(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    found = quality_classifier.quality_job(spark, f"{data_dir}/sf0.01").where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in found) >= 0.95 * len(found)


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).isEmpty()
    assert sequence_packing.pack(none, TOKENIZER).isEmpty()
    assert token_counts.count_tokens(none, TOKENIZER).isEmpty()
    assert context_tree.score(none, F.lit(True)).isEmpty()
    assert phrase_fingerprint.fingerprint_neighbours(none).isEmpty()
